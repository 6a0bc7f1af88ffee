"""Per-customer window functions over orders, including the heavily skewed guest account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull

from martkit.functions import all_of
from martkit.functions.money import MONEY_TOTAL
from martkit.operators import windows
from martkit.operators.ranking import window_rank
from martkit.sources.tables import read_table

ORDER_SORT_COLUMNS = ("order_ts", "order_id")


def order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's orders by descending amount using the standard ranking functions."""
    rank_functions = {
        "row_no": "row_number",
        "amount_rank": "rank",
        "amount_dense_rank": "dense_rank",
        "relative_rank": "percent_rank",
        "cumulative_share": "cume_dist",
    }
    orders = _read_orders_with_required_values(spark, data_dir, "amount").drop(
        "order_ts"
    )
    return window_rank(
        orders, ["customer_id"], [-col("amount")], ["order_id"], rank_functions
    )


def order_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add values from the customer's previous, next, first, second and last orders to each row."""
    columns = {
        "previous_order_id": windows.lag("order_id"),
        "next_order_id": windows.lead("order_id"),
        "previous_ts": windows.lag("order_ts"),
        "first_amount": windows.nth_value("amount", 1),
        "second_amount": windows.nth_value("amount", 2),
        "last_amount": windows.last_value("amount"),
    }
    orders = _read_orders_with_required_values(spark, data_dir, "order_ts")
    return windows.window_columns(
        orders, ["customer_id"], ORDER_SORT_COLUMNS, columns
    ).select(
        "order_id",
        "customer_id",
        "previous_order_id",
        "next_order_id",
        datediff("order_ts", "previous_ts").alias("days_since_previous"),
        "first_amount",
        "second_amount",
        "last_amount",
    )


def order_spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's running, three-order average, 30-day and lifetime spend per order."""
    columns = {
        "running_spend": windows.running("sum", "amount"),
        "recent_spend": windows.moving(F.sum("amount"), rows=3),
        "recent_orders": windows.moving(count("amount"), rows=3),
        "spend_30_days": windows.trailing("sum", "amount", "order_ts", days=30),
        "lifetime_spend": windows.total("sum", "amount"),
    }
    orders = _read_orders_with_required_values(spark, data_dir, "order_ts", "amount")
    return windows.window_columns(
        orders, ["customer_id"], ORDER_SORT_COLUMNS, columns
    ).select(
        "order_id",
        "customer_id",
        col("running_spend").cast(MONEY_TOTAL),
        (col("recent_spend").cast("double") / col("recent_orders")).alias(
            "moving_average"
        ),
        col("spend_30_days").cast(MONEY_TOTAL),
        col("lifetime_spend").cast(MONEY_TOTAL),
    )


def _read_orders_with_required_values(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    valid_orders = orders.filter(
        all_of(map(isnotnull, ["customer_id", *required_columns]))
    )
    return valid_orders.select("order_id", "customer_id", "order_ts", "amount")
