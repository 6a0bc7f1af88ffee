"""Incrementally maintain customer RFM metrics from a stream of order status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martkit.functions.money import money_sum
from martkit.operators.facts import FactChanges, FactTable
from martkit.operators.joins import join_groups, filter_by_keys, filter_by_key_range
from martkit.operators.rfm import aggregate_customer_totals
from martkit.operators.versions import latest_per_key
from martkit.plans.rfm.metrics import filter_eligible_orders
from martkit.plans.shop import CLOSED, STATUS_VERSION
from martkit.session import materialize
from martkit.sources.patches import compute_patch
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import load_available, read_increments

METRICS = "live_rfm_metrics"
ORDER_STATES = FactTable(
    "order_states", "order_id", STATUS_VERSION, "order_date", period="quarter"
)


def stream_rfm_metrics(
    spark: SparkSession,
    source_dir: str,
    orders: DataFrame,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the last order date, count and spend of each customer's currently closed orders."""
    status_stream = read_increments(
        spark, source_dir, "order_status_log", files_per_batch
    ).select("order_id", *STATUS_VERSION, (col("status") == CLOSED).alias("closed"))

    def load_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        latest_statuses = materialize(
            latest_per_key(batch_df, ["order_id"], STATUS_VERSION), "order-states"
        )
        eligible_orders = filter_eligible_orders(
            filter_by_key_range(orders, latest_statuses, "order_id")
        )
        changes = ORDER_STATES.upsert(
            warehouse, latest_statuses.join(eligible_orders, "order_id")
        )
        closed_orders = warehouse.read(ORDER_STATES.name).filter("closed")
        if warehouse.has(METRICS):
            warehouse.fold_patches(METRICS)
            patch = _patch(warehouse.read(METRICS), changes, closed_orders)
            warehouse.patch(METRICS, "customer_id", patch)
        else:
            warehouse.write(METRICS, aggregate_customer_totals(closed_orders))

    return load_available(status_stream, warehouse_dir, METRICS, load_batch).read(
        METRICS
    )


def _patch(
    metrics: DataFrame, changes: FactChanges, closed_orders: DataFrame
) -> DataFrame:
    """Compute the metrics patch for customers with an order that changed to or from `closed`.

    Newly closed orders are added to the stored metrics. A maximum date can't be retracted
    incrementally, so the few customers with a reopened order are fully recomputed. The stored
    orders are read only in that case.
    """
    closed_before, closed_after = (
        df.filter("closed") for df in (changes.before, changes.after)
    )
    customers_to_recompute = (
        closed_before.join(closed_after, "order_id", "left_anti")
        .select("customer_id")
        .distinct()
    )
    customers_to_recompute = materialize(customers_to_recompute, "reopened-customers")
    newly_closed_totals = materialize(
        aggregate_customer_totals(
            closed_after.join(closed_before, "order_id", "left_anti")
        ),
        "newly-closed",
    )
    stored_metrics = filter_by_keys(
        metrics,
        newly_closed_totals.select("customer_id").union(customers_to_recompute),
        "customer_id",
    )
    incremented_metrics = (
        stored_metrics.unionByName(newly_closed_totals)
        .join(customers_to_recompute, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(
            F.max("last_order_date").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
            money_sum("total_spend").alias("total_spend"),
        )
    )
    recomputed_metrics = aggregate_customer_totals(
        join_groups(closed_orders, customers_to_recompute, ["customer_id"], "left_semi")
    )
    return compute_patch(
        stored_metrics,
        incremented_metrics.unionByName(recomputed_metrics),
        "customer_id",
    )
