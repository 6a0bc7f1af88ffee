"""Streaming ingestion of shopper activity into a raw landing table and an hourly mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from martkit.functions.dates import hour_start
from martkit.functions.money import zero_if_null
from martkit.operators.joins import salted_lookup
from martkit.operators.versions import latest_per_key
from martkit.plans.ingestion.activity_files import ACTIVITY_SCHEMA
from martkit.plans.shop import categories_by_sku
from martkit.session import get_shuffle_partitions
from martkit.sources.files import CORRUPT_LINE, LandingFolder
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import load_available, read_increments

RAW_LINES = "raw_activity"
HOURLY_MART = "hourly_activity"
MART_KEY = ("hour_start", "action", "category")
# Salt buckets per SKU, which spread its rows across tasks if products is too large to broadcast.
SKU_SALTS = 64


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest data lines from files that arrived since the last run and return the full raw table.

    Lines are stored unchanged, along with their source file name and ingestion run number.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_counter_key = f"{RAW_LINES}_runs"
    run_no = warehouse.progress[run_counter_key] = (
        warehouse.progress.get(run_counter_key, 0) + 1
    )
    warehouse.publish()
    lines_df = (
        LandingFolder(spark, landing_dir)
        .read_stream(files_per_batch)
        .filter(ACTIVITY_SCHEMA.is_data(col("line")))
        .select("file_name", lit(run_no).alias("run_no"), "line")
    )

    def append_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.extend(RAW_LINES, batch_df)

    return load_available(lines_df, warehouse_dir, RAW_LINES, append_batch).read(
        RAW_LINES
    )


def summarise_files(raw_lines_df: DataFrame) -> DataFrame:
    """Return total and distinct line counts per file and ingestion run."""
    return raw_lines_df.groupBy("file_name", "run_no").agg(
        count("*").alias("line_count"), count_distinct("line").alias("distinct_lines")
    )


def stream_activity_mart(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    warehouse_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally aggregate a stream of raw activity lines by hour, action and product category.

    The streaming aggregation keeps one state row per mart row. `state_partitions` is fixed on the
    first run and defaults to the session's shuffle partition count.
    """
    lines_df = read_increments(
        spark, source_dir, "landing_lines", files_per_batch
    ).select("line_text")
    events_df = ACTIVITY_SCHEMA.parse(lines_df, "line_text").filter(
        isnull(CORRUPT_LINE)
    )
    totals_df = (
        salted_lookup(
            events_df, categories_by_sku(products), "sku", ["category"], SKU_SALTS
        )
        .withColumn("hour_start", hour_start("occurred_at"))
        .groupBy(*MART_KEY)
        .agg(
            count("*").alias("line_count"),
            zero_if_null(F.sum("quantity")).alias("quantity"),
        )
    )

    def upsert_batch(warehouse: Warehouse, updated_df: DataFrame) -> None:
        if warehouse.has(HOURLY_MART):
            # A group's line count only increases, so the highest count identifies the latest row.
            combined_df = warehouse.read(HOURLY_MART).unionByName(updated_df)
            updated_df = latest_per_key(combined_df, MART_KEY, ["line_count"])
        warehouse.write(HOURLY_MART, updated_df)

    num_partitions = state_partitions or get_shuffle_partitions(spark)
    return load_available(
        totals_df, warehouse_dir, HOURLY_MART, upsert_batch, num_partitions
    ).read(HOURLY_MART)
