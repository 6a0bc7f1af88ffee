"""RFM scores for wholesale customers, ranked within each market segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from martkit.functions.money import MONEY
from martkit.operators import rfm
from martkit.session import materialize
from martkit.sources.tables import read_table

FULFILLED = "F"
# Source prices are floating point. NaN and magnitudes at or above this limit are invalid.
PRICE_LIMIT = 1e15


def rfm_by_market_segment(
    spark: SparkSession, data_dir: str, as_of: date = date(2001, 8, 1)
) -> DataFrame:
    """Score every customer on their fulfilled orders, using quintiles per market segment."""
    customers = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("customer_id"), col("c_mktsegment").alias("segment")
    )
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(
            (col("o_orderstatus") == FULFILLED) & (F.abs("o_totalprice") < PRICE_LIMIT)
        )
        .select(
            col("o_custkey").alias("customer_id"),
            to_date("o_orderdate").alias("order_date"),
            col("o_totalprice").try_cast(MONEY).alias("amount"),
        )
    )
    metrics = rfm.rfm_metrics(customers, orders, as_of).drop("recency_days")
    return rfm.rfm_scores(materialize(metrics, "rfm-metrics"), by=["segment"]).drop(
        "rfm_code"
    )
