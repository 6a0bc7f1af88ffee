"""Streaming data quality metrics for each increment of the sale feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from martkit.functions.money import zero_if_null
from martkit.functions.parsing import parse_amount
from martkit.operators.joins import dimension_lookup, filter_by_keys
from martkit.operators.marts import adjust_totals
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import load_available, read_increments

METRICS, SEEN = "feed_defects", "seen_records"
DEFECTS = ("repeated_rows", "null_keys", "bad_amounts", "unknown_products")
# An increment raises an alert if any one defect affects more than this percentage of its rows.
ALERT_PERCENT = 10


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain defect counts and an alert per batch date, detecting duplicates across all history."""
    feed_df = read_increments(spark, source_dir, "sale_feed", files_per_batch).select(
        "batch_date",
        "record_id",
        "product_id",
        (isnull("sale_id") | isnull("customer_id")).alias("null_key"),
        parse_amount("amount").isNull().alias("bad_amount"),
    )

    def update_metrics(warehouse: Warehouse, batch_df: DataFrame) -> None:
        defects_df = _count_defects(
            batch_df, _store_unseen_records(warehouse, batch_df), products
        )
        metrics_df = adjust_totals(warehouse.get(METRICS), defects_df, ["batch_date"])
        exceeds_threshold = greatest(*DEFECTS) * 100 > col("row_count") * ALERT_PERCENT
        warehouse.write(METRICS, metrics_df.withColumn("alert", exceeds_threshold))
        warehouse.compact(SEEN)

    return load_available(feed_df, warehouse_dir, METRICS, update_metrics).read(METRICS)


def _store_unseen_records(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    records_df = batch_df.select("record_id", "batch_date").distinct()
    if warehouse.has(SEEN):
        seen_df = filter_by_keys(warehouse.read(SEEN), batch_df, "record_id")
        records_df = dimension_lookup(
            records_df, seen_df, "record_id", found="seen"
        ).filter("NOT seen")
    return warehouse.append(SEEN, records_df.drop("seen"))


def _count_defects(
    batch_df: DataFrame, new_records_df: DataFrame, products: DataFrame
) -> DataFrame:
    product_counts_df = batch_df.groupBy("batch_date", "product_id").agg(
        count("*").alias("rows"),
        count_if("null_key").alias("null_keys"),
        count_if("bad_amount").alias("bad_amounts"),
    )
    is_unknown_product = isnotnull("product_id") & ~col("known")
    new_record_counts_df = new_records_df.groupBy("batch_date").agg(
        count("*").alias("first_copies")
    )
    return (
        dimension_lookup(product_counts_df, products, "product_id", found="known")
        .unionByName(new_record_counts_df, allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - zero_if_null(F.sum("first_copies"))).alias(
                "repeated_rows"
            ),
            F.sum("null_keys").alias("null_keys"),
            F.sum("bad_amounts").alias("bad_amounts"),
            zero_if_null(F.sum(when(is_unknown_product, col("rows")))).alias(
                "unknown_products"
            ),
        )
    )
