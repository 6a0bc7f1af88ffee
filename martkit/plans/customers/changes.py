"""Maintain the customer dimension from the account change data capture (CDC) feed.

The feed contains duplicates and rows that arrive weeks late, so changes are ordered by event time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from martkit.functions.dates import start_of
from martkit.functions.labels import first_matching_label
from martkit.functions.money import zero_if_null
from martkit.operators.joins import join_groups, find_missing_keys
from martkit.operators.versions import apply_changes, as_of_join, build_history
from martkit.plans.shop import table_path
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table

INSERT, UPDATE, DELETE = "I", "U", "D"
CHANGE_ORDER = ("changed_at", "update_id")
TRACKED_COLUMNS = ("segment", "city_id")


def merge_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the accounts and write `current_customers`."""
    accounts = read_table(spark, data_dir, "shoppers").select(
        "customer_id",
        "login",
        *TRACKED_COLUMNS,
        lit(None).cast("bigint").alias("update_id"),
    )
    merged = apply_changes(
        accounts,
        _read_changes(spark, data_dir),
        ["customer_id"],
        CHANGE_ORDER,
        [*TRACKED_COLUMNS, "update_id"],
        _is_delete(),
    )
    return write_table(merged, table_path(spark, output_dir, "current_customers"))


def customer_history_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 dimension from the CDC feed and write `customer_history`."""
    history = build_history(
        _read_changes(spark, data_dir),
        ["customer_id"],
        *CHANGE_ORDER,
        TRACKED_COLUMNS,
        _is_delete(),
    )
    return write_table(history, table_path(spark, output_dir, "customer_history"))


def orders_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's segment and city as of the order time.

    `origin` is the source of the values: an `update`, or else the `account` as first registered.
    The values are null if the account was already `deleted` or no version matches (`none`).
    """
    # Treat each account as its earliest change event to avoid a separate join on the customer.
    accounts = read_table(spark, data_dir, "shoppers").select(
        "customer_id",
        *TRACKED_COLUMNS,
        start_of(date.min).alias("changed_at"),
        lit(INSERT).alias("op"),
    )
    orders = read_table(spark, data_dir, "shop_orders")
    enriched_orders = as_of_join(
        orders.select("order_id", "customer_id", "order_ts"),
        _read_changes(spark, data_dir).unionByName(accounts, allowMissingColumns=True),
        ["customer_id"],
        "order_ts",
        CHANGE_ORDER,
        ["update_id", "op", *TRACKED_COLUMNS],
    )
    origin_rules = {
        "none": isnull("op"),
        "deleted": _is_delete(),
        "account": isnull("update_id"),
    }
    return enriched_orders.select(
        "order_id",
        "update_id",
        first_matching_label(origin_rules, "update").alias("origin"),
        *[when(~_is_delete(), col(name)).alias(name) for name in TRACKED_COLUMNS],
    )


def late_dimension_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add rows to `dim_customer` for customers whose sales arrive before their account.

    Each row is a placeholder until the customer's first CDC insert or update. Returns these
    late-arriving members; `early_records` counts their sale records received before that change.
    """
    shoppers = read_table(spark, data_dir, "shoppers")
    feed = read_table(spark, data_dir, "sale_feed")
    daily_counts = (
        join_groups(
            feed,
            find_missing_keys(feed, shoppers, "customer_id"),
            ["customer_id"],
            "left_semi",
        )
        .groupBy("customer_id", "batch_date")
        .agg(count_distinct("record_id").alias("records"))
    )
    attributes = struct(to_date("received_at").alias("completed_on"), *TRACKED_COLUMNS)
    first_changes = (
        _read_changes(spark, data_dir)
        .filter(~_is_delete())
        .groupBy("customer_id")
        .agg(min_by(attributes, struct("received_at", "update_id")).alias("first"))
        .select("customer_id", "first.*")
    )
    is_placeholder = isnull("completed_on")
    is_early = is_placeholder | (col("batch_date") < col("completed_on"))
    late_members = (
        daily_counts.join(first_changes, "customer_id", "left")
        .groupBy("customer_id", "completed_on", *TRACKED_COLUMNS)
        .agg(
            F.min("batch_date").alias("first_seen"),
            zero_if_null(F.sum(when(is_early, col("records")))).alias("early_records"),
        )
        .withColumn("is_placeholder", is_placeholder)
    )
    known_members = shoppers.select(
        "customer_id", "login", *TRACKED_COLUMNS, lit(False).alias("is_placeholder")
    )
    dimension = write_table(
        known_members.unionByName(late_members, allowMissingColumns=True),
        table_path(spark, output_dir, "dim_customer"),
    )
    return dimension.filter(isnotnull("first_seen")).select(
        "customer_id",
        "first_seen",
        "completed_on",
        *TRACKED_COLUMNS,
        "is_placeholder",
        "early_records",
    )


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "shopper_updates")
    return feed.filter(col("op").isin(INSERT, UPDATE, DELETE))


def _is_delete() -> Column:
    return col("op") == DELETE
