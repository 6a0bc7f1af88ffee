"""Loads with pre- and post-load data quality checks, so bad batches never reach a mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.loading.sale_marts import (
    REVENUE_MART,
    WEEKLY_MART,
    validate_and_publish,
    refresh_marts,
    update_products,
)
from martkit.plans.loading.sales import STRICT_REJECT_RULES, load_sales
from martkit.plans.quality.feed_gates import (
    FEED_QUALITY_GATE,
    build_missing_customer_check,
    build_loadability_checks,
)
from martkit.plans.shop import RUNS, BatchRange, open_warehouse
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse


def checked_etl_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[BatchRange] = RUNS,
) -> DataFrame:
    """Load each batch date range through the quality gate, and return the weekly category mart.

    Blocked batches are quarantined, and any sale they would correct keeps its previous version.
    Raises if the fact table and mart do not reconcile after a run; readers still see the prior run.
    """
    location = open_warehouse(spark, warehouse_dir).location
    feed = read_table(spark, data_dir, "sale_feed")
    products = read_table(spark, data_dir, "products")
    for batches in runs:
        load_checked_increment(feed, products, Warehouse(spark, location), batches)
    return Warehouse(spark, location).read(WEEKLY_MART)


def load_checked_increment(
    feed: DataFrame, products: DataFrame, warehouse: Warehouse, batches: BatchRange
) -> None:
    """Validate the batches, upsert the fact table, refresh the marts, audit both, then publish."""
    accepted_parts = FEED_QUALITY_GATE.admit(
        warehouse, feed.filter(batches.holds()), build_loadability_checks()
    )
    warehouse.publish()
    changes = load_sales(
        warehouse, warehouse.read(FEED_QUALITY_GATE.target, accepted_parts), batches
    )
    refresh_marts(warehouse, changes, WEEKLY_MART, update_products(warehouse, products))
    validate_and_publish(warehouse, f"load {batches}")


def load_new_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: BatchRange = BatchRange(),
) -> DataFrame:
    """Validate and load any `batches` not yet checked, and return the daily revenue mart.

    A batch is permanently blocked if over 20% of its sales have no customer. Rows in other
    batches are quarantined if they lack a sale id, a timestamp or a parseable amount.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    feed = read_table(spark, data_dir, "sale_feed").filter(batches.holds())
    accepted_parts = FEED_QUALITY_GATE.admit(
        warehouse,
        FEED_QUALITY_GATE.unseen(warehouse, feed),
        [build_missing_customer_check()],
    )
    changes = load_sales(
        warehouse,
        warehouse.read(FEED_QUALITY_GATE.target, accepted_parts),
        batches,
        STRICT_REJECT_RULES,
    )
    refresh_marts(warehouse, changes, REVENUE_MART)
    validate_and_publish(warehouse, f"load {batches}")
    return warehouse.read(REVENUE_MART)
