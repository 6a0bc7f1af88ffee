"""Marts of approximate metrics, built from fixed-size, mergeable sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from martkit.functions.dates import dates_after, start_of
from martkit.functions.money import MONEY, from_cents
from martkit.operators.marts import MartSpec, build_period_mart
from martkit.operators.profiling import SKETCH_BITS
from martkit.plans.shop import open_warehouse
from martkit.sources.tables import read_table

DAILY_BUYERS = "daily_buyer_sketches"
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a worst-case rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096


def approx_distinct_buyers_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 7-day and 30-day windows.

    Each date's buyers are stored as a HyperLogLog sketch, and longer periods merge the sketches.
    If `since` is set, only orders from that date onward are read and earlier sketches are reused.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    orders = read_table(spark, data_dir, "shop_orders").filter(
        isnotnull("customer_id") & isnotnull("order_ts")
    )
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS)
    spec = MartSpec(
        "order_ts", "day", "order_date", [], {"orders": count("*"), "buyers": sketch}
    )
    if since is None or not warehouse.has(DAILY_BUYERS):
        sketches = build_period_mart(orders, spec)
    else:
        retained = warehouse.read(DAILY_BUYERS).filter(col("order_date") < since)
        sketches = build_period_mart(
            orders.filter(col("order_ts") >= start_of(since)), spec
        ).union(retained)
    stored_sketches = warehouse.write(DAILY_BUYERS, sketches)
    warehouse.publish()
    return estimate_active_buyers(stored_sketches)


def estimate_active_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers over trailing windows of `window_days`."""
    age_days = col("age")

    def estimate_buyers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age_days < days, col("buyers")))
        return hll_sketch_estimate(merged_sketch).alias(
            f"buyers_{days}_day{'s' * (days > 1)}"
        )

    window_ends = posexplode(dates_after("order_date", 0, max(window_days) - 1))
    return (
        sketches.select("orders", "buyers", window_ends.alias("age", "order_date"))
        .groupBy("order_date")
        .agg(
            F.sum(when(age_days == 0, col("orders"))).alias("order_count"),
            *map(estimate_buyers, window_days),
        )
        .filter(isnotnull("order_count"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts by month and channel."""
    orders = read_table(spark, data_dir, "shop_orders").filter(
        isnotnull("order_ts") & isnotnull("amount")
    )
    # Integer cents avoid precision loss on large values, so every estimate is an observed amount.
    sketch = kll_sketch_agg_bigint(
        (col("amount") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    measures = {"order_count": count("*")}
    for name, probability in AMOUNT_QUANTILES.items():
        cents = kll_sketch_get_quantile_bigint(sketch, lit(probability))
        measures[name] = from_cents(cents).cast(MONEY)
    return build_period_mart(
        orders, MartSpec("order_ts", "month", "order_month", ["channel"], measures)
    )
