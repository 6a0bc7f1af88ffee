"""Post-load corrections to the sale fact table: upserts, row repairs and batch rollbacks."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from martkit.functions.labels import first_matching_label
from martkit.operators.checks import union_all
from martkit.operators.versions import latest_per_key, upsert_rows
from martkit.plans.loading.checked import load_new_batches
from martkit.plans.loading.sale_marts import (
    REVENUE_MART,
    validate_and_publish,
    refresh_marts,
)
from martkit.plans.loading.sales import (
    BAD_AMOUNT,
    load_sales,
    repair_amounts,
    withdraw_batches,
)
from martkit.plans.shop import (
    BACKFILL,
    SALE_FACT,
    SALE_VERSION,
    BatchRange,
    open_warehouse,
    read_sale_versions,
)
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

SNAPSHOT = "sale_snapshot"

FAULTY_WEEK = BatchRange(date(2024, 11, 18), date(2024, 11, 25))


def upsert_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = BACKFILL.end,
) -> DataFrame:
    """Upsert batches from `start_date` onwards into the sale snapshot and return the new snapshot.

    In a new warehouse, the snapshot is first built from the earlier batches. The current snapshot
    stays readable until the new one is complete.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    value_columns = ("sold_at", "customer_id", "amount", "status")
    sales = read_sale_versions(spark, data_dir).select(
        "sale_id", *SALE_VERSION, *value_columns
    )
    if not warehouse.has(SNAPSHOT):
        historical_sales = sales.filter(BatchRange(end=start_date).holds())
        warehouse.write(
            SNAPSHOT, latest_per_key(historical_sales, ["sale_id"], SALE_VERSION)
        )
        warehouse.publish()
    current = warehouse.read(SNAPSHOT).drop("outcome")
    updates = sales.filter(BatchRange(start=start_date).holds())
    snapshot = warehouse.write(
        SNAPSHOT, upsert_rows(current, updates, ["sale_id"], SALE_VERSION)
    )
    warehouse.publish()
    return snapshot.select("sale_id", "record_id", *value_columns, "outcome")


def reprocess_quarantined_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair quarantined amounts that use decimal commas, and return the affected sales.

    The marts are refreshed and published with the fact table. In a new warehouse, the feed is first
    split into the fact and quarantine tables.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.has(SALE_FACT.name):
        load_sales(
            warehouse, read_table(spark, data_dir, "sale_feed"), reject=[BAD_AMOUNT]
        )
        warehouse.publish()
    changes = repair_amounts(warehouse)
    refresh_marts(warehouse, changes)
    validate_and_publish(warehouse, f"repair after release {warehouse.release_no}")
    replaced = changes.before.select(
        "sale_id", col("record_id").alias("replaced_record_id")
    )
    return changes.after.select("sale_id", "record_id", "amount").join(
        replaced, "sale_id", "left"
    )


def withdraw_bad_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: BatchRange = FAULTY_WEEK,
) -> DataFrame:
    """Roll back `batches` from the fact table as if never loaded, and return the affected sales.

    The marts are refreshed and published with the fact table. Withdrawn dates are persisted, so no
    later load, repair or withdrawal restores their rows. In a new warehouse, the whole feed is
    loaded first.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.has(SALE_FACT.name):
        load_sales(warehouse, read_table(spark, data_dir, "sale_feed"))
        warehouse.publish()
    changes = withdraw_batches(warehouse, batches)
    refresh_marts(warehouse, changes)
    validate_and_publish(warehouse, f"withdraw {batches}")
    outcome = first_matching_label({"removed": isnull("record_id")}, "restored").alias(
        "outcome"
    )
    amount = col("amount_text").alias("amount")
    return (
        changes.before.select("sale_id", col("record_id").alias("withdrawn_record_id"))
        .join(changes.after, "sale_id", "left")
        .select(
            "sale_id", "withdrawn_record_id", outcome, "record_id", "sold_at", amount
        )
    )


def load_and_repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    initial_batches: BatchRange = BACKFILL,
    bad_batches: BatchRange = FAULTY_WEEK,
) -> DataFrame:
    """Load `initial_batches`, repair quarantined rows, withdraw `bad_batches`, then load the rest.

    The four stages are separate jobs on one warehouse. Returns the daily revenue mart after each.
    """
    location = open_warehouse(spark, warehouse_dir).location
    stages = (
        partial(load_new_batches, batches=initial_batches),
        reprocess_quarantined_rows,
        partial(withdraw_bad_batches, batches=bad_batches),
        load_new_batches,
    )
    marts = []
    for stage_no, stage in enumerate(stages, 1):
        stage(spark, data_dir, location)
        published_mart = Warehouse(spark, location).read(REVENUE_MART)
        marts.append(published_mart.select(lit(stage_no).alias("stage"), "*"))
    return union_all(marts)
