"""Operational drills for load interruption, retries and release expiration.

Load idempotency also depends on the file system and its commit protocol. Run these against any new
storage backend before enabling scheduler retries on it.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.loading import monthly_orders
from martkit.plans.loading.journal import run_journalled_load
from martkit.plans.loading.published import expire_releases, revenue_by_release
from martkit.plans.loading.sale_marts import REVENUE_MART, refresh_marts
from martkit.plans.loading.sales import STRICT_REJECT_RULES, load_sales
from martkit.plans.shop import (
    SALE_FACT,
    YEAR_END,
    BatchRange,
    open_warehouse,
    table_path,
)
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

MONTHLY_CUTOFFS = (date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1), YEAR_END)


class LoadInterruptedError(RuntimeError):
    """Raised to simulate a failure partway through a load."""


def etl_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_in_run: int = 2,
) -> DataFrame:
    """Interrupt a run between its fact and mart writes, restart the load, and return the journal.

    The warehouse directory is the only state shared between the two attempts.
    """
    location = open_warehouse(spark, warehouse_dir).location

    def inject_failure(run_no: int) -> None:
        if run_no == stop_in_run:
            raise LoadInterruptedError(
                f"run {run_no} was stopped after writing its fact"
            )

    with suppress(LoadInterruptedError):
        run_journalled_load(spark, data_dir, location, after_fact=inject_failure)
    return run_journalled_load(spark, data_dir, location).drop("batches")


def expire_old_releases(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
    keep: int = 2,
) -> DataFrame:
    """Load the feed in runs split at `cutoffs`, expiring all but `keep` releases before the last.

    Every run compacts the fact table, leaving superseded weekly partitions to delete. Returns daily
    revenue for each remaining release.
    """
    location = open_warehouse(spark, warehouse_dir).location
    feed = read_table(spark, data_dir, "sale_feed")
    for start, end in pairwise([None, *cutoffs, None]):
        if end is None:
            expire_releases(spark, location, keep)
        warehouse = Warehouse(spark, location)
        changes = load_sales(
            warehouse, feed, BatchRange(start, end), STRICT_REJECT_RULES
        )
        SALE_FACT.compact(warehouse)
        refresh_marts(warehouse, changes, REVENUE_MART)
        warehouse.publish()
    return revenue_by_release(spark, location)


def archive_with_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive orders before `cutoff` twice, then append the rest. Each must appear exactly once."""
    target = table_path(spark, output_dir, "order_archive")
    for _ in range(2):
        monthly_orders.archive_history(spark, data_dir, target, before=cutoff)
    return monthly_orders.archive_remainder(spark, data_dir, target, since=cutoff)


def reload_with_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2024, 11, 1),
) -> DataFrame:
    """Load all orders, then reload the months from `since` twice. Other months must not change."""
    target = table_path(spark, output_dir, "monthly_orders")
    monthly_orders.load_all_months(spark, data_dir, target, load_no=1)
    monthly_orders.reload_closed_months(spark, data_dir, target, since, load_no=2)
    return monthly_orders.reload_closed_months(
        spark, data_dir, target, since, load_no=2
    )
