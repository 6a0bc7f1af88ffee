"""Order eligibility rules and the recency, frequency and monetary metrics built on them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from martkit.functions.dates import start_of
from martkit.operators import rfm
from martkit.operators.versions import latest_per_key
from martkit.plans.shop import CLOSED, STATUS_VERSION, YEAR_END, read_closed_orders
from martkit.sources.tables import read_table

RFM_METRIC_COLUMNS = ("recency_days", "order_count", "total_spend")


def is_eligible_order(as_of: date | None = None) -> Column:
    """Return whether an order has a customer, a timestamp through `as_of` and an amount >= 0."""
    is_valid = isnotnull("customer_id") & isnotnull("order_ts") & (col("amount") >= 0)
    if as_of is None:
        return is_valid
    return is_valid & (col("order_ts") < start_of(as_of + timedelta(days=1)))


def filter_eligible_orders(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the orders that satisfy `is_eligible_order`, with a derived `order_date`."""
    return (
        orders.filter(is_eligible_order(as_of))
        .withColumn("order_date", to_date("order_ts"))
        .select("order_id", "customer_id", "order_date", "amount")
    )


def rfm_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    since: date | None = None,
) -> DataFrame:
    """Compute each shopper's last order date, recency, order count and spend from closed orders."""
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id")
    return rfm.rfm_metrics(
        shoppers,
        filter_eligible_orders(read_closed_orders(spark, data_dir), as_of),
        as_of,
        since,
    )


def rfm_metrics_from_status_log(
    spark: SparkSession, data_dir: str, year: int = YEAR_END.year
) -> DataFrame:
    """Compute one year's RFM metrics for a source that tracks order status in a history table.

    An order is closed if that is its latest logged status as of year end. The status column on
    the orders table is ignored.
    """
    as_of = date(year, 12, 31)
    status_log = read_table(spark, data_dir, "order_status_log")
    latest_statuses = latest_per_key(
        status_log.filter(col("changed_at") < start_of(date(year + 1, 1, 1))),
        ["order_id"],
        STATUS_VERSION,
    )
    orders = filter_eligible_orders(read_table(spark, data_dir, "shop_orders"), as_of)
    closed_orders = orders.join(
        latest_statuses.filter(col("status") == CLOSED), "order_id", "left_semi"
    )
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id")
    return rfm.rfm_metrics(shoppers, closed_orders, as_of, since=date(year, 1, 1))
