"""Point-in-time snapshots of RFM codes at past quarter ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from martkit.functions.money import MONEY_TOTAL, zero_if_null
from martkit.operators import rfm
from martkit.plans.rfm.metrics import filter_eligible_orders
from martkit.plans.shop import YEAR_END, read_closed_orders, table_path
from martkit.session import materialize
from martkit.sources.parquet import overwrite_partitions, write_table
from martkit.sources.tables import read_table

QUARTER_ENDS = (date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30), YEAR_END)


def rfm_quarterly_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter_ends: Sequence[date] = QUARTER_ENDS,
    only: date | None = None,
) -> DataFrame:
    """Backfill each registered shopper's current and previous RFM code at each quarter end.

    Writes `rfm_history`, partitioned by `as_of`. If `only` is set, just that quarter end is
    recomputed and all other partitions are left untouched.
    """
    dates = sorted(set(quarter_ends))
    if only is not None:
        if only not in dates:
            raise ValueError(f"{only} is not one of the quarter ends")
        dates = dates[: dates.index(only) + 1][-2:]
    metrics = materialize(_compute_metrics_as_of(spark, data_dir, dates), "rfm-metrics")
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    history = rfm.rfm_scores(metrics, by=["as_of"]).select(
        "as_of",
        "customer_id",
        "rfm_code",
        lag("rfm_code").over(customer_window).alias("previous_code"),
    )
    if only is not None:
        history = history.filter(col("as_of") == only)
    return overwrite_partitions(
        history, table_path(spark, output_dir, "rfm_history"), ["as_of"]
    )


def rfm_segment_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter_ends: Sequence[date] = QUARTER_ENDS,
) -> DataFrame:
    """Count customer transitions between named segments at each quarter end.

    Shoppers with no orders are `never_bought`, so a first purchase isn't counted as a reactivation.
    Writes `rfm_transitions`.
    """
    metrics = materialize(
        _compute_metrics_as_of(spark, data_dir, sorted(set(quarter_ends))),
        "rfm-metrics",
    )
    segments = rfm.rfm_scores(metrics, by=["as_of"]).withColumn(
        "to_segment", rfm.segment_name()
    )
    previous_segment = lag("to_segment").over(
        Window.partitionBy("customer_id").orderBy("as_of")
    )
    transitions = (
        segments.withColumn("from_segment", previous_segment)
        .filter(isnotnull("from_segment"))
        .groupBy("as_of", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
    return write_table(transitions, table_path(spark, output_dir, "rfm_transitions"))


def _compute_metrics_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Compute RFM metrics as of each of `dates`, with one scan and one shuffle of the orders."""

    def aggregate_metrics(as_of: date) -> Column:
        in_period = col("order_date") <= as_of
        return struct(
            F.max(when(in_period, col("order_date"))).alias("last_order_date"),
            count_if(in_period).alias("order_count"),
            F.sum(when(in_period, col("amount"))).alias("total_spend"),
        )

    orders = filter_eligible_orders(read_closed_orders(spark, data_dir), max(dates))
    totals = orders.groupBy("customer_id").agg(
        array(*map(aggregate_metrics, dates)).alias("totals")
    )
    totals_as_of = get("totals", "place")
    return (
        read_table(spark, data_dir, "shoppers")
        .join(totals, "customer_id", "left")
        .select("*", posexplode(lit(list(dates))).alias("place", "as_of"))
        .filter(isnull("registered_at") | (to_date("registered_at") <= col("as_of")))
        .select(
            "as_of",
            "customer_id",
            totals_as_of["last_order_date"].alias("last_order_date"),
            zero_if_null(totals_as_of["order_count"]).alias("order_count"),
            zero_if_null(totals_as_of["total_spend"])
            .cast(MONEY_TOTAL)
            .alias("total_spend"),
        )
    )
