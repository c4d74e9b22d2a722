"""Create a virome warehouse, load runs into it, and run its jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viromart.jobs import all_jobs
from viromart.operators.constraints import enforce, invalid_values
from viromart.plans.ingest.loader import load_runs
from viromart.plans.reports.standard import write_reports
from viromart.schema import SAMPLES, Table
from viromart.sources.formats import FILE_KINDS, LINE_KEY, STANDARD_LAYOUT, RunLayout
from viromart.sources.warehouse import create_warehouse, open_warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a load rejected any run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("viromart").setLevel(logging.INFO)
    return options.command(options) or 0


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("viromart").getOrCreate()


def _read_accessions(spark: SparkSession, path: str) -> DataFrame:
    """Read an accessions TSV and validate it against the sample dimension's constraints."""
    table = Table("accessions", (SAMPLES["sample_name"], SAMPLES["read_accession"]))
    accessions_df = spark.read.csv(path, sep="\t", header=True)
    enforce(invalid_values(accessions_df, table))
    return accessions_df


def _create(options: argparse.Namespace) -> None:
    """Create an empty warehouse."""
    create_warehouse(_get_spark_session(), options.warehouse)


def _load(options: argparse.Namespace) -> int:
    """Incrementally load new run folders into the warehouse."""
    spark = _get_spark_session()
    accessions_df = (
        _read_accessions(spark, options.accessions) if options.accessions else None
    )
    load_result = load_runs(
        spark,
        options.input_root,
        options.warehouse,
        options.dry_run,
        accessions=accessions_df,
        layout=RunLayout(summary=options.summary_file, annotation=options.gene_file),
        cohort_labels=dict(label.rsplit("=", 1) for label in options.cohort_label),
        run_id=options.run_id,
        retry=options.retry,
        reload=options.reload,
    )
    if load_result is None:
        return 0
    phases = [kind.phase for kind in FILE_KINDS]
    row_counts_df = (
        load_result.counts().groupBy("run_id").pivot("measure", phases).sum("row_count")
    )
    load_result.outcomes.join(row_counts_df, "run_id", "left").orderBy("run_id").show(
        MAX_DISPLAY_ROWS
    )
    load_result.problems.orderBy(*LINE_KEY).show(MAX_DISPLAY_ROWS)
    return int(not load_result.outcomes.where("status = 'rejected'").isEmpty())


def _reports(options: argparse.Namespace) -> None:
    """Write the six standard reports."""
    write_reports(_get_spark_session(), options.warehouse, options.output)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse's tables."""
    open_warehouse(_get_spark_session(), options.warehouse).register_views()
    _get_spark_session().sql(options.statement).show(MAX_DISPLAY_ROWS, truncate=False)


def _run(options: argparse.Namespace) -> None:
    """Run a job, and show or save its result."""
    result_df = all_jobs()[options.job](
        _get_spark_session(), options.warehouse, **dict(options.set)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _parameter(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` job parameter, decoding the value as JSON or keeping it as a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viromart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (_create, _load, _reports, _sql, _run, _jobs):
        command_parsers[command] = subparsers.add_parser(
            command.__name__[1:], help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)
        if command is not _jobs:
            command_parsers[command].add_argument(
                "warehouse", help="the warehouse's location"
            )

    add_load_arg = command_parsers[_load].add_argument
    add_load_arg(
        "input_root", help="a folder of run folders that are named by their id"
    )
    add_load_arg(
        "--dry-run", action="store_true", help="check everything and store nothing"
    )
    add_load_arg(
        "--run-id",
        type=int,
        help="take the input root itself as the folder of this run",
    )
    add_load_arg(
        "--retry",
        action="store_true",
        help="also take up runs that were rejected before",
    )
    add_load_arg(
        "--reload", action="store_true", help="also load runs that were seen before"
    )
    add_load_arg(
        "--accessions", metavar="TSV", help="a file of sample_name and read_accession"
    )
    add_load_arg("--summary-file", metavar="PATH", default=STANDARD_LAYOUT.summary)
    add_load_arg("--gene-file", metavar="PATH", default=STANDARD_LAYOUT.annotation)
    add_load_arg("--cohort-label", metavar="LABEL=COHORT", action="append", default=[])

    command_parsers[_reports].add_argument("output")
    command_parsers[_sql].add_argument("statement")

    add_run_arg = command_parsers[_run].add_argument
    add_run_arg("job", choices=all_jobs(), metavar="job")
    add_run_arg("--save", metavar="FOLDER", help="write the result as Parquet")
    add_run_arg(
        "--set", metavar="PARAMETER=VALUE", type=_parameter, action="append", default=[]
    )
    return parser
