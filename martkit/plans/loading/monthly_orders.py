"""Order tables partitioned by month. Orders with a null timestamp go to the null partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from martkit.functions.dates import period_start, start_of
from martkit.plans.shop import CLOSED
from martkit.sources.parquet import overwrite_partitions, write_table
from martkit.sources.tables import read_table

PARTITION_COLUMNS = ("order_month",)
ARCHIVE_COLUMNS = (
    "order_id",
    *PARTITION_COLUMNS,
    "customer_id",
    "order_ts",
    "status",
    "amount",
    "note",
)


def archive_history(
    spark: SparkSession, data_dir: str, target: str, before: date
) -> DataFrame:
    """Overwrite the order archive at `target` with the orders placed earlier than `before`."""
    orders = _read_orders_with_month(spark, data_dir).filter(
        col("order_ts") < start_of(before)
    )
    return write_table(
        orders.select(*ARCHIVE_COLUMNS), target, "overwrite", PARTITION_COLUMNS
    )


def archive_remainder(
    spark: SparkSession, data_dir: str, target: str, since: date
) -> DataFrame:
    """Append orders placed on or after `since`, or with a null timestamp, to the archive."""
    should_append = (col("order_ts") >= start_of(since)) | isnull("order_ts")
    orders = _read_orders_with_month(spark, data_dir).filter(should_append)
    return write_table(
        orders.select(*ARCHIVE_COLUMNS), target, "append", PARTITION_COLUMNS
    )


def load_all_months(
    spark: SparkSession, data_dir: str, target: str, load_no: int = 1
) -> DataFrame:
    """Overwrite the table at `target` with the status and amount of every order."""
    orders = _build_load_batch(_read_orders_with_month(spark, data_dir), load_no)
    return write_table(orders, target, "overwrite", PARTITION_COLUMNS)


def reload_closed_months(
    spark: SparkSession, data_dir: str, target: str, since: date, load_no: int
) -> DataFrame:
    """Overwrite the monthly partitions from `since` onward with their closed orders.

    Partitions with no closed orders are left unchanged.
    """
    if since.day != 1:
        raise ValueError(
            "a reload replaces whole months, so it must start on the first of one"
        )
    should_reload = (col("order_ts") >= start_of(since)) & (col("status") == CLOSED)
    batch_df = _read_orders_with_month(spark, data_dir).filter(should_reload)
    return overwrite_partitions(
        _build_load_batch(batch_df, load_no), target, PARTITION_COLUMNS
    )


def _build_load_batch(orders: DataFrame, load_no: int) -> DataFrame:
    return orders.select(
        "order_id",
        *PARTITION_COLUMNS,
        "status",
        "amount",
        lit(load_no).alias("load_no")
    )


def _read_orders_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.withColumn("order_month", period_start("order_ts", "month"))
