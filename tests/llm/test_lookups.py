"""Tests for salted skew joins and the Bloom filter that reduces shuffle volume."""

from pyspark.sql.functions import spark_partition_id

from martkit.llm import lookups
from tests.comparing import rows_of, settings


def test_salted_join_balances_partitions_and_matches_rows_to_groups(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, null, id div 2) AS key")
    groups_df = df.groupBy("key").count().filter("key IS NULL OR key > 10")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookups.join_skewed_groups(
            df, groups_df, "key", "count", salt_by="id"
        )
        result = (
            joined_df.withColumn("task", spark_partition_id()).toArrow().to_pydict()
        )
    group_sizes = dict(groups_df.collect())
    assert sorted(result["id"]) == list(range(30_000))
    assert result["count"] == [*map(group_sizes.get, result["key"])]
    assert max(map(result["task"].count, range(8))) < 1.2 * 30_000 / 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        df, df.filter("id % 100 = 0"), "id"
    )
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert (
        candidates_df.count() < 1_010
        and candidates_df.count() + unmatched_df.count() == 100_000
    )


def test_saturated_bloom_filter_matches_every_row(spark, monkeypatch):
    monkeypatch.setattr(lookups, "_SIEVE_ADDRESS_BITS", 1)
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        spark.range(50), spark.range(100, 5_000), "id"
    )
    assert rows_of(candidates_df) == rows_of(spark.range(50)) and unmatched_df.isEmpty()
