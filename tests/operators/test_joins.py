"""Joins must preserve every row and distribute skewed keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from martkit.operators.joins import (
    MAX_BROADCAST_KEYS,
    dimension_lookup,
    join_groups,
    replace_groups,
    filter_by_keys,
    salted_lookup,
    hint_merge_join_if_large,
    skewed_lookup,
)
from tests.comparing import get_physical_plan, rows_of, settings, table

# Disable automatic broadcast joins and lower the partition skew threshold to a few kilobytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def test_lookup_distinguishes_unmatched_keys_from_null_attributes(spark):
    fact = table(spark, "id int, key int", [(1, 1), (2, 2), (3, 9), (4, None)])
    dimension = table(
        spark, "key int, name string", [(1, "a"), (2, None), (None, "never")]
    )
    assert rows_of(
        dimension_lookup(fact, dimension, "key", ["name"], found="found")
    ) == [
        (1, 1, "a", True),
        (2, 2, None, True),
        (3, 9, None, False),
        (4, None, None, False),
    ]


@pytest.mark.parametrize(
    "extra, strategy", [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_keys_with_small_size_estimate_are_broadcast_only_up_to_key_limit(
    spark, extra, strategy
):
    df = spark.range(-2, 2)
    keys = spark.range(MAX_BROADCAST_KEYS + extra)
    assert "BroadcastHashJoin" in get_physical_plan(df.join(keys, "id", "left_anti"))
    unmatched = df.join(hint_merge_join_if_large(keys), "id", "left_anti")
    assert rows_of(unmatched) == [(-2,), (-1,)]
    assert strategy in get_physical_plan(unmatched).split("Initial Plan")[0]


def test_salted_lookup_matches_unsalted_lookup(spark):
    fact = spark.range(200).selectExpr("id", "nullif(id % 4, 3) AS key")
    dimension = table(spark, "key bigint, name string", [(0, "a"), (1, None)])
    salted = salted_lookup(fact, dimension, "key", ["name"], salts=5)
    assert rows_of(salted) == rows_of(
        dimension_lookup(fact, dimension, "key", ["name"])
    )


def test_join_groups_is_null_safe_on_each_key_column(spark):
    keys = [(None, None), (None, "a"), ("a", None)]
    df = table(spark, "x string, y string", keys)
    groups = table(
        spark, "x string, y string, n int", [(*key, n) for n, key in enumerate(keys)]
    )
    assert rows_of(join_groups(df, groups, ["x", "y"])) == rows_of(groups)


def test_replace_groups_preserves_unmatched_groups(spark):
    current = table(spark, "key int, n int", [(None, 1), (None, 2), (1, 3)])
    replacements = table(spark, "key int, n int", [(None, 9)])
    assert rows_of(replace_groups(current, replacements, ["key"])) == [
        (None, 9),
        (1, 3),
    ]


def test_filter_by_keys_includes_min_and_max_keys(spark):
    keys = table(spark, "id bigint", [(2,), (2,), (7,), (None,)])
    assert rows_of(filter_by_keys(spark.range(10), keys, "id")) == [(2,), (7,)]


@pytest.mark.parametrize("joined_to", ["dimension", "own aggregate"])
def test_hot_key_triggers_adaptive_skew_join(spark, joined_to):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        if joined_to == "dimension":
            joined = dimension_lookup(
                df, spark.range(997).toDF("key"), "key", found="found"
            )
        else:
            joined = join_groups(
                df, df.groupBy("key").agg(count("*").alias("n")), ["key"]
            )
        assert len(joined.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_skewed_lookup_is_balanced_without_adaptive_execution(spark, hot_key):
    fact = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    dimension = spark.range(20_000).selectExpr(
        "nullif(id, 7) AS key", "nullif(id % 5, 1) AS kind"
    )
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = skewed_lookup(fact, dimension, "key", ["kind"], salt_by="id")
        assert rows_of(joined) == rows_of(
            dimension_lookup(fact, dimension, "key", ["kind"])
        )
        rows_per_partition = Counter(rows_of(joined.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < 1.1 * 30_000 / 8
