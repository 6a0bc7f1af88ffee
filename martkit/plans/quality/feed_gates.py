"""Quality gates that quarantine invalid batches and rows from the sale feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, size, to_date

from martkit.functions.labels import all_matching_labels
from martkit.functions.parsing import parse_amount
from martkit.operators.checks import (
    WARN,
    ControlTotal,
    ForeignKeyCheck,
    RuleCheck,
    UniqueCheck,
    ValueCheck,
    not_null,
    run_sql_checks,
    raise_on_errors,
)
from martkit.operators.gate import QualityGate
from martkit.operators.joins import dimension_lookup, find_missing_keys
from martkit.operators.suggestions import learn_rules, backtest_rules
from martkit.plans.shop import BACKFILL, BatchRange, open_warehouse, table_path
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table

FEED_QUALITY_GATE = QualityGate(
    "batch_date", "sale_batches", quarantine="blocked_batches", log="batch_checks"
)
CLEAN, REFUSED = "clean_sales", "refused_sales"
FEED_IDENTIFIERS = ("record_id", "sale_id", "customer_id", "product_id")

_ROW_COUNT_RECONCILIATION_CHECK = ValueCheck(
    "clean_and_refused_add_up",
    "SELECT (SELECT count(*) FROM clean) + (SELECT count(*) FROM refused)",
    ControlTotal("SELECT count(DISTINCT record_id) FROM feed"),
)


def build_loadability_checks() -> list[RuleCheck]:
    """Return the checks a batch must pass for its sales to be identified and aggregated."""
    is_parseable = parse_amount("amount").isNotNull()
    return [
        not_null("sale_id"),
        RuleCheck("amount_mostly_readable", is_parseable, tolerated_percent=10),
    ]


def build_missing_customer_check() -> RuleCheck:
    """Return a check that fails if over 20% of customer ids are null, indicating a bad export."""
    return RuleCheck(
        "customer_mostly_filled", isnotnull("customer_id"), tolerated_percent=20
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: BatchRange = BatchRange(),
) -> DataFrame:
    """Validate each feed batch and load it in full, unchanged, unless an error-level check fails.

    Returns the check log for these batches, with each batch's current row count in the target.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    products = read_table(spark, data_dir, "products")
    checks = [
        *build_loadability_checks(),
        build_missing_customer_check(),
        UniqueCheck("record_unique", ["record_id"], WARN),
        ForeignKeyCheck("product_exists", ["product_id"], products, WARN),
    ]
    feed = read_table(spark, data_dir, "sale_feed")
    FEED_QUALITY_GATE.admit(warehouse, feed.filter(batches.holds()), checks)
    warehouse.publish()
    check_log = warehouse.read(FEED_QUALITY_GATE.log).filter(batches.holds())
    target = warehouse.read(FEED_QUALITY_GATE.target).filter(batches.holds())
    loaded_counts = target.groupBy("batch_date").agg(count("*").alias("loaded_rows"))
    return check_log.join(loaded_counts, "batch_date", "left").fillna(
        {"loaded_rows": 0}
    )


def quarantine_feed_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed and split it into `clean_sales` and `refused_sales`.

    Rejected records list all their rejection reasons. The tables are published only if their
    combined row count matches the number of distinct record ids in the feed.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    feed = read_table(spark, data_dir, "sale_feed")
    unknown_customers = find_missing_keys(
        feed, read_table(spark, data_dir, "shoppers"), "customer_id"
    )
    products = read_table(spark, data_dir, "products")
    records = (
        feed.groupBy(*feed.columns)
        .agg(count("*").alias("copies"))
        .transform(
            dimension_lookup, unknown_customers, "customer_id", found="is_stranger"
        )
        .transform(dimension_lookup, products, "product_id", found="in_products")
        .withColumn("value", parse_amount("amount"))
    )
    reasons = {
        "no_sale_id": isnull("sale_id"),
        "no_time": isnull("sold_at"),
        "future_sale": to_date("sold_at") > col("batch_date"),
        "unknown_customer": col("is_stranger"),
        "unknown_product": isnotnull("product_id") & ~col("in_products"),
        "bad_amount": isnull("value"),
        "negative_amount": col("value") < 0,
    }
    checked = records.select(
        *feed.columns, "copies", all_matching_labels(reasons).alias("reasons")
    )
    valid, rejected = warehouse.write_split(
        checked, size("reasons") == 0, CLEAN, REFUSED
    )
    tables = {"feed": feed, "clean": valid, "refused": rejected}
    raise_on_errors(run_sql_checks(spark, tables, [_ROW_COUNT_RECONCILIATION_CHECK]))
    warehouse.publish()
    return rejected.select("record_id", "batch_date", "amount", "copies", "reasons")


def suggest_quality_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_from: date = BACKFILL.end,
) -> DataFrame:
    """Infer candidate rules from batches before `trial_from` and backtest them on the rest.

    Writes one row per rule to `suggested_rules`, with its SQL condition, tolerated failure rate per
    batch, and verdict. `select_validated_checks` converts that table into quality gate checks.
    """
    feed = read_table(spark, data_dir, "sale_feed")
    is_training = BatchRange(end=trial_from).holds()
    rules = learn_rules(feed.filter(is_training), "batch_date", FEED_IDENTIFIERS)
    backtest_results = backtest_rules(feed, rules, "batch_date", is_training)
    return write_table(
        backtest_results, table_path(spark, output_dir, "suggested_rules")
    )
