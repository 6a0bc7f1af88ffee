"""End-of-day snapshots of open orders, rebuilt from the status history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    to_date,
)

from martkit.functions.dates import start_of
from martkit.functions.money import MONEY_TOTAL, zero_if_null
from martkit.operators.joins import dimension_lookup
from martkit.plans.shop import STATUS_VERSION, YEAR_END
from martkit.sources.tables import read_table

OPEN_STATUSES = ("new", "paid", "shipped")


def order_backlog_mart(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = YEAR_END,
) -> DataFrame:
    """Compute the end-of-day order count and total amount for each open status.

    To avoid exploding orders into one row per day, each order contributes +1 on the day it enters
    a status and -1 on the day it leaves. A running sum over the calendar gives the backlog.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    intervals = _get_open_status_intervals(
        read_table(spark, data_dir, "order_status_log"), first_day, last_day
    )
    boundary_events = array(
        struct(col("entered").alias("snapshot_date"), lit(1).alias("sign")),
        struct(col("left").alias("snapshot_date"), lit(-1).alias("sign")),
    )
    deltas = (
        dimension_lookup(intervals, orders, "order_id", ["amount"])
        .select("status", "amount", inline(boundary_events))
        .filter(isnotnull("snapshot_date"))
    )
    calendar = spark.range((last_day - first_day).days + 1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("snapshot_date"),
        explode(lit(list(OPEN_STATUSES))).alias("status"),
    )
    daily_deltas = (
        deltas.unionByName(calendar, allowMissingColumns=True)
        .groupBy("snapshot_date", "status")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("amount")).alias("amount"),
        )
    )
    running_window = Window.partitionBy("status").orderBy("snapshot_date")
    return daily_deltas.select(
        "snapshot_date",
        "status",
        zero_if_null(F.sum("orders").over(running_window)).alias("order_count"),
        zero_if_null(F.sum("amount").over(running_window))
        .cast(MONEY_TOTAL)
        .alias("backlog_amount"),
    )


def _get_open_status_intervals(
    status_log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the dates on which each order `entered` and `left` each open status."""
    entry_date = greatest(to_date("changed_at"), lit(first_day))
    end_of_day_statuses = (
        status_log.filter(col("changed_at") < start_of(last_day + timedelta(days=1)))
        .groupBy("order_id", entry_date.alias("entered"))
        .agg(max_by("status", struct(*STATUS_VERSION)).alias("status"))
    )
    # Each window partition has at most one row per day in the range, regardless of log size.
    order_window = Window.partitionBy("order_id").orderBy("entered")
    intervals = end_of_day_statuses.withColumn(
        "left", lead("entered").over(order_window)
    )
    return intervals.filter(col("status").isin(*OPEN_STATUSES))
