"""Profile the source tables to inform the choice of parsing patterns, keys and dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import profiling
from martkit.sources.tables import read_table

DIMENSION_CANDIDATES = (
    "shipment_id",
    "seller_id",
    "agreement",
    "transfer",
    "transfer_rate",
    "country",
    "country_rate",
    "amount",
)


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "shop_orders"
) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max values for every column."""
    return profiling.profile_columns(read_table(spark, data_dir, table))


def approx_profile_columns(
    spark: SparkSession, data_dir: str, table: str = "sale_feed"
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts, cheaply enough for every load."""
    return profiling.approx_profile_columns(read_table(spark, data_dir, table))


def frequent_key_profile(
    spark: SparkSession,
    data_dir: str,
    table: str = "sale_feed",
    columns: Sequence[str] = ("customer_id", "product_id", "sale_id"),
    min_share: float = 0.0075,
) -> DataFrame:
    """Find hot keys with an unusually large share of rows, such as guest accounts and defaults.

    The default `min_share` reports every key with at least 1% of the rows and none below 0.5%.
    """
    return profiling.frequent_values(
        read_table(spark, data_dir, table).select(*columns), min_share
    )


def format_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("quantity", "amount", "delivery_date"),
) -> DataFrame:
    """List the value formats in the feed's untyped columns and the first batch containing each."""
    formats = profiling.format_profile(
        read_table(spark, data_dir, "sale_feed"), columns, "batch_date"
    )
    return formats.withColumnRenamed("first_seen", "first_batch")


def duplicate_key_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    keys: Sequence[str] = ("l_orderkey", "l_linenumber"),
) -> DataFrame:
    """List duplicate candidate key values, distinguishing identical rows from conflicting ones."""
    return profiling.duplicate_keys(read_table(spark, data_dir, table), keys)


def dependency_profile(
    spark: SparkSession,
    data_dir: str,
    table: str = "legacy_shipping",
    columns: Sequence[str] = DIMENSION_CANDIDATES,
) -> DataFrame:
    """Profile functional dependencies between a wide table's columns to plan its dimensions."""
    return profiling.dependency_profile(
        read_table(spark, data_dir, table).select(*columns)
    )
