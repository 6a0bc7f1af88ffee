"""Daily incremental load of the sale feed into a city dimension, a fact table and daily marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from martkit.functions.parsing import parse_amount, parse_date, parse_integer
from martkit.operators.prepare import Field, prepare_rows
from martkit.plans.loading.sale_marts import (
    CATEGORY_MART,
    CITY_MART,
    refresh_marts,
    update_products,
)
from martkit.plans.loading.sales import NO_TIME, STRICT_REJECT_RULES, load_sales
from martkit.plans.shop import (
    DEFAULT_SALE_STATUS,
    RUNS,
    SALE_FACT,
    YEAR_END,
    BatchRange,
    open_warehouse,
)
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

SALE_FIELDS = (
    Field("record_id"),
    Field("sale_id"),
    Field("sale_date", "date", source="sold_at"),
    Field("quantity", parse_integer),
    Field("amount", parse_amount),
    Field("delivery_date", parse_date),
    Field("status", default=DEFAULT_SALE_STATUS),
)


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's string columns to their target types, listing failed casts for each row."""
    feed = read_table(spark, data_dir, "sale_feed")
    return prepare_rows(feed, SALE_FIELDS, where=isnotnull("sale_id"))


def etl_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[BatchRange] = RUNS,
) -> DataFrame:
    """Load each batch date range in order, and return the daily city mart.

    A scheduler passes only the range that is due. Runs share no state except the stored warehouse.
    """
    location = open_warehouse(spark, warehouse_dir).location
    feed = read_table(spark, data_dir, "sale_feed")
    for batches in runs:
        load_increment(feed, Warehouse(spark, location), batches)
    return Warehouse(spark, location).read(CITY_MART)


def load_increment(feed: DataFrame, warehouse: Warehouse, batches: BatchRange) -> None:
    """Stage raw feed rows, quarantine rejects, and publish dimension, fact and marts atomically.

    The load is idempotent, so runs may be replayed and may overlap.
    """
    refresh_marts(
        warehouse, load_sales(warehouse, feed, batches, STRICT_REJECT_RULES), CITY_MART
    )
    warehouse.publish()


def refresh_category_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = YEAR_END,
) -> DataFrame:
    """Incrementally refresh the daily category mart with batches from `start_date` onwards.

    In a new warehouse, the mart is first built from the earlier batches. Only dates affected by
    the increment are `recomputed`; all others are carried over from the stored mart.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    products = read_table(spark, data_dir, "products")
    feed = read_table(spark, data_dir, "sale_feed")
    backfill_ranges = (
        [] if warehouse.has(CATEGORY_MART) else [BatchRange(end=start_date)]
    )
    for batches in (*backfill_ranges, BatchRange(start=start_date)):
        changes = load_sales(warehouse, feed, batches, [NO_TIME])
        refresh_marts(
            warehouse, changes, CATEGORY_MART, update_products(warehouse, products)
        )
        warehouse.publish()
    return warehouse.read(CATEGORY_MART).drop("run_no")


def follow_product_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[BatchRange] = RUNS,
) -> DataFrame:
    """Apply the product updates received in each date range, and return the category mart.

    A category change applies to all of a product's sales (SCD Type 1), and only those sale dates
    are recomputed. `run_no` is the run that last computed a date; a replayed run keeps its number.
    In a new warehouse, the first run also loads the whole feed.
    """
    location = open_warehouse(spark, warehouse_dir).location
    products = read_table(spark, data_dir, "products")
    updates = read_table(spark, data_dir, "product_updates")
    for date_range in runs:
        warehouse = Warehouse(spark, location)
        if warehouse.has(SALE_FACT.name):
            changes = SALE_FACT.unchanged(warehouse)
        else:
            feed = read_table(spark, data_dir, "sale_feed")
            changes = load_sales(warehouse, feed, reject=[NO_TIME])
        changed_products = update_products(
            warehouse, products, updates.filter(date_range.covers("received_at"))
        )
        completed_runs = sum(
            name.startswith("product_updates ") for name in warehouse.progress
        )
        run_no = warehouse.progress.setdefault(
            f"product_updates {date_range}", completed_runs + 1
        )
        refresh_marts(warehouse, changes, CATEGORY_MART, changed_products, run_no)
        warehouse.publish()
    return Warehouse(spark, location).read(CATEGORY_MART).drop("recomputed")
