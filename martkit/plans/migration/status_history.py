"""Migrate order status from a column on the orders table to a history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, to_date

from martkit.operators.reconcile import reconcile_tables
from martkit.operators.versions import latest_per_key
from martkit.plans.shop import STATUS_VERSION
from martkit.sources.tables import read_table


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status log entry for each order, by event time rather than arrival time."""
    status_log = read_table(spark, data_dir, "order_status_log")
    entries = status_log.select("order_id", "log_id", "status", "changed_at")
    return latest_per_key(entries, ["order_id"], STATUS_VERSION)


def reconcile_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose status or date differs between the orders table and the status log.

    In the log, an order's status comes from its latest entry and its date from its earliest entry.
    """
    legacy_status = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "status", to_date("order_ts").alias("order_date")
    )
    logged_status = (
        read_table(spark, data_dir, "order_status_log")
        .groupBy("order_id")
        .agg(
            max_by("status", struct(*STATUS_VERSION)).alias("status"),
            to_date(F.min("changed_at")).alias("order_date"),
        )
    )
    return reconcile_tables(legacy_status, logged_status, ["order_id"]).select(
        "order_id",
        "difference",
        col("before.status").alias("old_status"),
        col("before.order_date").alias("old_date"),
        col("after.status").alias("new_status"),
        col("after.order_date").alias("new_date"),
    )
