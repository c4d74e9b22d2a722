"""Test the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tests.support import settings
from viromart.jobs import all_jobs
from viromart.operators.joins import with_group_aggregates
from viromart.session import (
    run_concurrently,
    configure_session,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from viromart.sources import filesystem

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_pushes_down_detection_filter_and_prunes_columns(spark, small, capsys):
    plan = get_query_plan(all_jobs()["sample_alpha_diversity"](spark, small), capsys)
    assert (
        "GreaterThanOrEqual(covered_fraction,0.750000), GreaterThan(rpkm,0.0000)"
        in plan
    )
    assert (
        "struct<sample_id:bigint,covered_fraction:decimal(7,6),rpkm:decimal(12,4)>"
        in plan
    )


def test_group_aggregate_join_splits_skewed_partition(spark, capsys):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        joined_df = with_group_aggregates(df, ["key"], count("*").alias("rows"))
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_codegen_method_size_is_within_jit_limit(spark):
    session = spark.newSession()
    configure_session(session)
    assert int(session.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_materialize_writes_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_folders_created_within_it(spark, tmp_path):
    outer_path = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
    filesystem.remove_temp_folder(spark, str(tmp_path))
    assert filesystem.exists(spark, outer_path) and tmp_path.exists()
    assert not filesystem.exists(spark, scoped_path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
