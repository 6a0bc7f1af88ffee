"""The RFM mart: every shopper scored from 1 to 5 on recency, frequency and monetary value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    to_date,
    try_divide,
    when,
)

from martkit.functions.labels import all_matching_labels
from martkit.functions.money import money_sum
from martkit.operators import rfm
from martkit.operators.checks import (
    RuleCheck,
    expect_no_rows,
    quality_report,
    raise_on_errors,
    union_all,
)
from martkit.operators.joins import dimension_lookup
from martkit.operators.reconcile import reconcile_multisets
from martkit.plans.rfm.metrics import is_eligible_order, rfm_metrics
from martkit.plans.shop import YEAR_END, read_closed_orders, open_warehouse, table_path
from martkit.session import materialize, run_concurrently
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table

MART, QUARANTINE = "rfm_mart", "rfm_quarantine"


def rfm_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Validate the closed orders, score every shopper, and publish the mart.

    Writes scores to `rfm_mart` and invalid closed orders, with reasons, to `rfm_quarantine`. Both
    replace their previous versions only after the written mart passes its quality checks.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id")
    orders = read_closed_orders(spark, data_dir)
    totals = materialize(_aggregate_customer_totals(orders, as_of), "customer-totals")
    metrics = rfm.rfm_metrics_from_totals(shoppers, totals, as_of)
    mart, _ = run_concurrently(
        spark,
        lambda: warehouse.write(
            MART, rfm.rfm_scores(materialize(metrics, "rfm-metrics"))
        ),
        lambda: warehouse.write(
            QUARANTINE, _find_invalid_orders(orders, totals, shoppers)
        ),
    )
    raise_on_errors(_build_mart_report(mart, shoppers))
    warehouse.publish()
    return mart


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Summarise customers, orders, spend and spend share per RFM cell for campaign planning."""
    metrics = materialize(rfm_metrics(spark, data_dir, as_of), "rfm-metrics")
    grand_total = metrics.select(F.sum("total_spend").cast("double")).scalar()
    grouped_by_score = rfm.rfm_scores(metrics).groupBy(*rfm.SCORES)
    return grouped_by_score.agg(
        count("*").alias("customer_count"),
        F.sum("order_count").alias("order_count"),
        money_sum("total_spend").alias("total_spend"),
        avg("recency_days").alias("avg_recency_days"),
    ).withColumn(
        "spend_share", try_divide(col("total_spend").cast("double"), grand_total)
    )


def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Score shoppers by approximate quintile thresholds, so that ties get the same score.

    Writes the thresholds to `rfm_thresholds` so `score_by_thresholds` can apply them to other data.
    """
    metrics = materialize(
        rfm_metrics(spark, data_dir, as_of).drop("recency_days"), "rfm-metrics"
    )
    path = table_path(spark, output_dir, "rfm_thresholds")
    return rfm.score_by_thresholds(
        metrics, write_table(rfm.score_thresholds(metrics), path)
    )


def _aggregate_customer_totals(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate eligible orders per customer, keeping customers with only ineligible orders."""
    is_eligible = is_eligible_order(as_of)
    return orders.groupBy("customer_id").agg(
        F.max(when(is_eligible, to_date("order_ts"))).alias("last_order_date"),
        count_if(is_eligible).alias("order_count"),
        money_sum(when(is_eligible, col("amount"))).alias("total_spend"),
    )


def _find_invalid_orders(
    orders: DataFrame, totals: DataFrame, shoppers: DataFrame
) -> DataFrame:
    reasons = {
        "no_time": isnull("order_ts"),
        "no_amount": isnull("amount"),
        "negative_amount": col("amount") < 0,
        "no_customer": isnull("customer_id"),
        "unknown_customer": col("is_stranger"),
    }
    orders_to_check = orders.select("order_id", "customer_id", "order_ts", "amount")
    unknown_customers = (
        totals.select("customer_id").dropna().join(shoppers, "customer_id", "left_anti")
    )
    unknown_customers = materialize(unknown_customers, "unknown-customers")
    return (
        dimension_lookup(
            orders_to_check, unknown_customers, "customer_id", found="is_stranger"
        )
        .select(*orders_to_check.columns, all_matching_labels(reasons).alias("reasons"))
        .filter(size("reasons") > 0)
    )


def _build_mart_report(mart: DataFrame, shoppers: DataFrame) -> DataFrame:
    range_checks = [
        RuleCheck(
            f"{score}_in_range", isnotnull(score) & col(score).between(1, rfm.BUCKETS)
        )
        for score in rfm.SCORES
    ]
    mismatches = reconcile_multisets(shoppers, mart.select("customer_id"))
    return union_all(
        [
            quality_report(mart, range_checks),
            expect_no_rows("one_row_per_shopper", mismatches),
        ]
    )
