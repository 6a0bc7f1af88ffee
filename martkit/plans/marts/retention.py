"""Customer and cohort retention marts.

Both marts first aggregate to one row per customer and period, so window partitions contain a
customer's weeks or months rather than individual orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    months_between,
    when,
)

from martkit.functions.dates import period_start, start_of
from martkit.functions.money import money_sum
from martkit.functions.parsing import parse_amount
from martkit.operators.versions import latest_per_key
from martkit.plans.shop import (
    SALE_VERSION,
    YEAR_END,
    read_closed_orders,
    is_refund,
    read_sale_versions,
    table_path,
)
from martkit.sources.parquet import write_table


def customer_retention_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize new, returning and refunded customers per week from each sale's latest version.

    A customer is new in the week of their first purchase. Writes the `customer_retention` table.
    """
    versions = read_sale_versions(spark, data_dir).select(
        "sale_id",
        *SALE_VERSION,
        "customer_id",
        period_start("sold_at", "week").alias("week_start"),
        parse_amount("amount").alias("value"),
        is_refund().alias("refund"),
    )
    refund_flag = col("refund")
    amount = col("value")
    weekly_activity = (
        latest_per_key(versions, ["sale_id"], SALE_VERSION)
        .filter(isnotnull("week_start") & isnotnull("customer_id"))
        .groupBy("customer_id", "week_start")
        .agg(
            bool_or(~refund_flag).alias("bought"),
            bool_or(refund_flag).alias("refunded"),
            F.sum(when(~refund_flag, amount)).alias("spend"),
            F.sum(when(refund_flag, amount)).alias("refunds"),
        )
    )
    purchase_week = when(col("bought"), col("week_start"))
    first_purchase_week = F.min(purchase_week).over(Window.partitionBy("customer_id"))
    is_new = col("is_new")
    mart = (
        weekly_activity.withColumn("is_new", purchase_week == first_purchase_week)
        .groupBy("week_start")
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            count_if("refunded").alias("refunded_customers"),
            money_sum(when(is_new, col("spend"))).alias("new_revenue"),
            money_sum(when(~is_new, col("spend"))).alias("returning_revenue"),
            money_sum("refunds").alias("refunded_amount"),
        )
    )
    return write_table(mart, table_path(spark, output_dir, "customer_retention"))


def cohort_retention_mart(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_spend = (
        read_closed_orders(spark, data_dir)
        .filter(isnotnull("customer_id"))
        .filter(col("order_ts") < start_of(as_of + timedelta(days=1)))
        .groupBy("customer_id", period_start("order_ts", "month").alias("month"))
        .agg(F.sum("amount").alias("spend"))
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", cohort_age)
        .agg(count("*").alias("active_customers"), money_sum("spend").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )
