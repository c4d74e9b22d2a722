"""Check that every job with an equivalent SQL query matches that query's result in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, connect_duckdb
from viromart.jobs import all_jobs
from viromart.portable_sql import portable_sql, list_sql_names

JOBS_WITH_SQL = [name for name in all_jobs() if name in list_sql_names()]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if name not in list_sql_names()]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Yield a future per selected case. Jobs run concurrently, as they mostly idle on tiny data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    # Keep the "awkward" dataset split across multiple tasks and files to mimic large tables.
    multi_partition_spark = spark.newSession()
    multi_partition_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    multi_partition_spark.conf.set("spark.sql.shuffle.partitions", "3")

    def run_job(job: str, data: str) -> pa.Table:
        return all_jobs()[job](
            multi_partition_spark if data == "awkward" else spark, data_dirs[data]
        ).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, job, data):
    expected = (
        connect_duckdb(request.getfixturevalue(data))
        .sql(portable_sql(job))
        .to_arrow_table()
    )
    assert_same_rows(results[job, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(results, job, data):
    assert results[job, data].result().num_rows == 0
