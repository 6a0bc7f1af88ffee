"""Queries and storage maintenance for published warehouse releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martkit.operators.checks import union_all
from martkit.operators.marts import build_period_mart
from martkit.plans.loading.sale_marts import REVENUE_MART, build_mart_specs
from martkit.plans.shop import SALE_FACT
from martkit.session import create_small_dataframe
from martkit.sources import expiry, releases
from martkit.sources.warehouse import Warehouse


def read_published(
    spark: SparkSession, warehouse_dir: str, table: str, release_no: int | None = None
) -> DataFrame:
    """Read a table, such as a quarantine or log table, from a release (the latest by default)."""
    return Warehouse(spark, warehouse_dir, release_no).read(table)


def revenue_by_release(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute daily sale counts and revenue from the fact table of every readable release."""
    release_numbers = releases.list_readable_releases(spark, warehouse_dir)
    snapshots = [
        Warehouse(spark, warehouse_dir, release_no) for release_no in release_numbers
    ]
    spec = build_mart_specs()[REVENUE_MART]
    marts = [
        build_period_mart(snapshot.read(SALE_FACT.name), spec).select(
            lit(snapshot.release_no).alias("release_no"), "*"
        )
        for snapshot in snapshots
        if snapshot.has(SALE_FACT.name)
    ]
    if not marts:
        raise releases.ReleaseError(
            f"no release of {warehouse_dir} holds {SALE_FACT.name}"
        )
    return union_all(marts)


def compact_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact the sale fact table by merging incremental patches into its weekly partitions.

    This speeds up reads without changing any rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    SALE_FACT.compact(warehouse)
    warehouse.publish()
    return warehouse.read(SALE_FACT.name)


def expire_releases(spark: SparkSession, warehouse_dir: str, keep: int) -> DataFrame:
    """Expire all but the latest `keep` releases and return the directories no longer referenced.

    Directories written by the current application are removed and flagged as `deleted`. Those from
    earlier applications are only listed, for cleanup with external storage tools. Must not be
    called while a load is running on the warehouse.
    """
    deleted_by_dir = expiry.expire_releases(spark, warehouse_dir, keep)
    return create_small_dataframe(
        spark, "folder string, deleted boolean", deleted_by_dir.items()
    )
