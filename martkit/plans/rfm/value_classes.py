"""Classify customers and orders by global rank: ABC classes and deciles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from martkit.functions.labels import first_matching_label
from martkit.functions.money import MONEY_TOTAL, money_sum
from martkit.operators.ranking import ntile_scores
from martkit.operators.windows import row_number, running, total, window_columns
from martkit.plans.shop import read_closed_orders
from martkit.session import materialize
from martkit.sources.tables import read_table

# A customer gets the first class whose threshold (%) exceeds higher-ranked customers' spend share.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C by cumulative revenue share, highest spend first."""
    customer_spend = (
        read_closed_orders(spark, data_dir)
        .filter(isnotnull("customer_id") & (col("amount") > 0))
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("spend"))
    )
    ranked = window_columns(
        materialize(customer_spend, "customer-spend"),
        [],
        [-col("spend"), "customer_id"],
        {
            "spend_rank": row_number(),
            "cumulative_spend": running("sum", "spend"),
            "all_spend": total("sum", "spend"),
        },
    )
    preceding_spend = col("cumulative_spend") - col("spend")
    class_conditions = {
        label: preceding_spend * 100 < col("all_spend") * pct
        for label, pct in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "customer_id",
        "spend",
        "spend_rank",
        col("cumulative_spend").cast(MONEY_TOTAL),
        first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def order_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order with a non-null amount to an amount decile, for basket-size analysis."""
    orders = read_table(spark, data_dir, "shop_orders").filter(isnotnull("amount"))
    return ntile_scores(
        orders.select("order_id", "amount"), {"decile": "amount"}, "order_id", 10
    )
