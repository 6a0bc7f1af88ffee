"""Tests for intermediate result storage and concurrent step execution."""

from types import SimpleNamespace

import pytest

from martkit.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    run_concurrently,
)


def make_fake_cluster_session(**settings):
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.master": "yarn", **settings}, sparkContext=spark_context
    )


def test_shared_folder_is_read_from_cluster_config():
    session = make_fake_cluster_session(**{SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session())


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 // 0)
