"""Tests for restarts, replays and quarantine. Another module checks final tables against SQL."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    connect_duckdb,
    query,
    read_rows,
    settings,
    to_sorted_tuples,
    write_tables,
)
from viromart.portable_sql import portable_sql
from viromart.schema import COHORTS, MEASURES
from viromart.sources.formats import ANNOTATION, COVERAGE
from viromart.sources.landing import read_lines
from viromart.sources.snapshots import Transaction, Snapshot
from viromart.sources.warehouse import open_warehouse
from viromart.streaming.ingest import stream_gene_append, stream_metrics_upsert
from viromart.streaming.monitors import (
    maintain_delivery_counts,
    stream_delivery_monitor,
)
from viromart.streaming.reports import (
    LABEL_CHANGES,
    current_labels,
    maintain_differential,
    stream_abundance_ranking,
)
from viromart.streaming.sink import QUARANTINE_TABLE, apply_batch_idempotently


def expected(data_dir: str, job: str):
    return connect_duckdb(data_dir).sql(portable_sql(job)).to_arrow_table()


def test_batch_replay_is_idempotent(spark, tmp_path):
    def append(transaction, batch_df):
        transaction.append("numbers", batch_df)

    for batch_id in (0, 1, 1, 0):
        apply_batch_idempotently(str(tmp_path), append, spark.range(5), batch_id)
    snapshot = Snapshot.latest(spark, str(tmp_path))
    assert (snapshot.version, snapshot.read("numbers").count()) == (2, 10)


def test_state_recovers_from_crash_after_publish(spark, awkward, tmp_path, monkeypatch):
    coverage_df = read_lines(spark, awkward)[COVERAGE]
    input_path = f"{tmp_path}/inbox"
    output_path = f"{tmp_path}/monitor"
    coverage_df.where("line_no < 10").write.parquet(input_path)
    stream_df = spark.readStream.schema(coverage_df.schema).parquet(input_path)
    writer = maintain_delivery_counts(stream_df, output_path).trigger(availableNow=True)
    original_publish = Transaction.publish

    def publish_then_fail(transaction):
        original_publish(transaction)
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", publish_then_fail)
        writer.start().awaitTermination()

    coverage_df.where("line_no >= 10").write.parquet(input_path, mode="append")
    maintain_delivery_counts(stream_df, output_path).trigger(
        availableNow=True
    ).start().awaitTermination()
    counts_df = Snapshot.latest(spark, output_path).read("daily_counts")
    assert_same_rows(counts_df.toArrow(), expected(awkward, "stream_delivery_monitor"))


def test_daily_counts_use_utc_regardless_of_session_time_zone(spark, awkward):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        counts = stream_delivery_monitor(spark, awkward, batches=1).toArrow()
    assert_same_rows(counts, expected(awkward, "stream_delivery_monitor"))


def test_upsert_is_independent_of_batching_and_quarantines_invalid_lines(
    spark, awkward, tmp_path
):
    metrics_df = stream_metrics_upsert(spark, awkward, str(tmp_path), batches=5)
    assert_same_rows(metrics_df.toArrow(), expected(awkward, "stream_metrics_upsert"))

    key_columns = ["run_id", "file_sample", "line_no"]
    invalid_lines = query(awkward, "checked_lines").query(
        f"is_bad and table_name == '{COVERAGE.table}'"
    )
    quarantine_df = Snapshot.latest(spark, str(tmp_path)).read(QUARANTINE_TABLE)
    assert (
        to_sorted_tuples(quarantine_df, *key_columns)
        == sorted(invalid_lines[key_columns].itertuples(index=False, name=None))
        != []
    )
    with pytest.raises(FileExistsError):
        stream_metrics_upsert(spark, awkward, str(tmp_path))


def test_batches_append_deltas_and_compaction_preserves_labels(spark, small, tmp_path):
    warehouse = open_warehouse(spark, small)
    input_path = f"{tmp_path}/inbox"
    output_path = f"{tmp_path}/labels"

    def process_batch(facts_df) -> Snapshot:
        facts_df.write.parquet(input_path, mode="append")
        stream_df = spark.readStream.schema(facts_df.schema).parquet(input_path)
        writer = maintain_differential(stream_df, output_path, warehouse=warehouse)
        writer.trigger(availableNow=True).start().awaitTermination()
        return Snapshot.latest(spark, output_path)

    before = process_batch(warehouse.facts)
    after = process_batch(warehouse.facts.limit(1))
    assert before.read_unshared(LABEL_CHANGES.table, after).isEmpty()
    assert after.read_unshared(LABEL_CHANGES.table, before).count() == 1

    compacted = LABEL_CHANGES.compact(after)
    assert (
        compacted.read(LABEL_CHANGES.table).count()
        == before.read(LABEL_CHANGES.table).count()
    )
    assert to_sorted_tuples(current_labels(compacted, warehouse)) == to_sorted_tuples(
        current_labels(after, warehouse)
    )


def test_correction_promotes_lower_ranked_pair_into_top_n(spark, tmp_path):
    def make_coverage_row(sample: str, contig: int, rpkm: int, day: int) -> dict:
        return dict.fromkeys(MEASURES, "1") | dict(
            run_id=1,
            sample_name=sample,
            line_no=100 * day + contig,
            received_at=FIXED_TIMESTAMP + timedelta(days=day),
            contig_id=f"c{contig}",
            rpkm=str(rpkm),
        )

    contigs = range(1, 13)
    data_dir = write_tables(
        tmp_path,
        raw_manifest=[
            dict(run_id=1, line_no=n, sample_name=s) for n, s in enumerate(COHORTS)
        ],
        raw_votu_summary=[
            dict(run_id=1, line_no=n, contig_id=f"c{n}") for n in contigs
        ],
        raw_coverage=[
            *(
                make_coverage_row(sample, contig, rpkm=contig, day=0)
                for sample in COHORTS
                for contig in contigs
            ),
            make_coverage_row("ND", 12, rpkm=0, day=1),
        ],
    )
    cases_df = stream_abundance_ranking(spark, data_dir, batches=2).where(
        "cohort_type = 'ND'"
    )
    assert to_sorted_tuples(cases_df, "abundance_rank", "rpkm") == [
        (rank, 12 - rank) for rank in range(1, 11)
    ]


@pytest.mark.parametrize("data", ["awkward", "small"])
def test_appends_each_new_gene_once_from_a_valid_source_line(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_lines = query(data_dir, "good_lines").query(
        f"table_name == '{ANNOTATION.table}'"
    )
    result_df = stream_gene_append(spark, data_dir)
    candidates = [line | dict(line["cell"]) for line in valid_lines.to_dict("records")]
    candidate_rows = {
        tuple(line[column] for column in result_df.columns) for line in candidates
    }
    genes = read_rows(data_dir, "dim_gene_annotations")
    existing_keys = {(gene["contig_id"], gene["viral_gene_id"]) for gene in genes}
    appended_rows = to_sorted_tuples(result_df)
    assert (
        [row[:2] for row in appended_rows]
        == sorted({row[:2] for row in candidate_rows} - existing_keys)
        != []
    )
    assert set(appended_rows) <= candidate_rows
