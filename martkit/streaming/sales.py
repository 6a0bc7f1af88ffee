"""Maintain the sale fact table and daily mart from duplicated, out-of-order increments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, when

from martkit.functions.money import money_sum
from martkit.functions.parsing import parse_amount
from martkit.operators.facts import FactTable
from martkit.operators.marts import MartSpec, adjust_totals, build_period_mart
from martkit.plans.loading.sale_marts import refresh_marts
from martkit.plans.loading.sales import load_sales
from martkit.plans.shop import SALE_FACT, SALE_VERSION, BatchRange, is_refund
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import load_available, read_increments

DAILY_MART = "daily_revenue"
# Each sale's current contribution to the daily mart, stored so a newer version can retract it.
COUNTED_SALES = FactTable("counted_sales", "sale_id", SALE_VERSION, "sale_date")


def stream_upsert_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each sale; a late-arriving older version never overwrites it.

    Writes to the same fact table as the batch loads and repairs, and refreshes its marts.
    """
    sales_stream = read_increments(spark, source_dir, "sale_feed", files_per_batch)

    def load_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        refresh_marts(
            warehouse, load_sales(warehouse, batch_df, BatchRange.spanning(batch_df))
        )

    fact_df = load_available(
        sales_stream, warehouse_dir, SALE_FACT.name, load_batch
    ).read(SALE_FACT.name)
    return fact_df.select(
        "sale_id",
        "record_id",
        "batch_date",
        "sold_at",
        "customer_id",
        "amount",
        "status",
    )


def stream_daily_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily sales, refunds and revenue, retracting superseded versions of each sale."""
    sales_stream = read_increments(
        spark, source_dir, "sale_feed", files_per_batch
    ).select(
        "sale_id",
        *SALE_VERSION,
        to_date("sold_at").alias("sale_date"),
        parse_amount("amount").alias("value"),
        is_refund().alias("refund"),
    )
    measures = {
        "sale_count": count("*"),
        "refund_count": count_if("refund"),
        "revenue": money_sum(when(~col("refund"), col("value"))),
    }
    spec = MartSpec("sale_date", "day", "sale_date", [], measures)

    def load_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        changes = COUNTED_SALES.upsert(warehouse, batch_df)
        additions = build_period_mart(changes.after, spec)
        retractions = build_period_mart(changes.before, spec)
        mart = adjust_totals(
            warehouse.get(DAILY_MART), additions, ["sale_date"], retractions
        )
        warehouse.write(DAILY_MART, mart)

    return load_available(sales_stream, warehouse_dir, DAILY_MART, load_batch).read(
        DAILY_MART
    )
