"""Audit the shop's source tables before building marts on them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit

from martkit.functions import all_of
from martkit.functions.labels import first_matching_label
from martkit.functions.money import WIDE_MONEY_TOTAL, line_amount, zero_if_null
from martkit.operators.checks import (
    WARN,
    ForeignKeyCheck,
    RuleCheck,
    UniqueCheck,
    not_null,
    quality_report,
    union_all,
)
from martkit.operators.joins import join_groups
from martkit.operators.profiling import orphan_keys
from martkit.operators.ranking import exact_quantiles
from martkit.operators.windows import lag, window_columns
from martkit.plans.shop import ORDER_STATUSES, STATUS_VERSION, table_path
from martkit.session import materialize
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table, read_tables

# (child table, key column, parent table); the key column has the same name in both tables.
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shoppers"),
    ("sale_feed", "customer_id", "shoppers"),
    ("order_positions", "order_id", "shop_orders"),
    ("order_status_log", "order_id", "shop_orders"),
    ("legacy_shipping", "order_id", "shop_orders"),
    ("order_positions", "product_id", "products"),
    ("sale_feed", "product_id", "products"),
    ("shoppers", "city_id", "cities"),
)

# Initial order status and the allowed transitions from each status.
FIRST_STATUS = "new"
NEXT_STATUSES = {
    "new": ("paid", "cancelled"),
    "paid": ("shipped", "cancelled"),
    "shipped": ("closed",),
}


def source_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check orders and order lines for nulls, duplicates, and rule and foreign key violations.

    All checks run even if some fail. The report overwrites `source_quality_report`.
    """
    shoppers, orders, positions, products = (
        read_table(spark, data_dir, name)
        for name in ("shoppers", "shop_orders", "order_positions", "products")
    )
    amount = col("amount")
    order_checks = [
        not_null("customer_id"),
        not_null("order_ts"),
        not_null("amount"),
        RuleCheck("amount_not_negative", amount >= 0),
        ForeignKeyCheck("customer_exists", ["customer_id"], shoppers),
        RuleCheck("status_known", col("status").isin(*ORDER_STATUSES), WARN),
        RuleCheck(
            "payment_adds_up", amount == col("payment") + col("bonus_payment"), WARN
        ),
    ]
    position_checks = [
        ForeignKeyCheck("order_exists", ["order_id"], orders),
        ForeignKeyCheck("product_exists", ["product_id"], products),
        RuleCheck("discount_in_range", col("discount").between(0, col("price")), WARN),
        UniqueCheck("position_unique", ["order_id", "product_id"], WARN),
    ]
    report = union_all(
        [
            quality_report(orders, order_checks),
            quality_report(positions, position_checks),
        ]
    )
    return write_table(report, table_path(spark, output_dir, "source_quality_report"))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values with the row count for each."""
    table_names = [
        name for child, _, parent in FOREIGN_KEYS for name in (child, parent)
    ]
    tables = read_tables(spark, data_dir, table_names)
    return union_all(
        orphan_keys(tables[child], tables[parent], column).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose total differs from the sum of their lines or cannot be compared with it."""
    line_total = line_amount("price", "discount", "quantity")
    line_summary = (
        read_table(spark, data_dir, "order_positions")
        .groupBy("order_id")
        .agg(
            count("*").alias("position_count"),
            F.sum(line_total).cast(WIDE_MONEY_TOTAL).alias("positions_total"),
            bool_or(line_total.isNull()).alias("has_incomplete"),
        )
    )
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "is_order", lit(True)
    )
    amount_diff = (col("amount") - col("positions_total")).cast(WIDE_MONEY_TOTAL)
    violations = {
        "no_order": isnull("is_order"),
        "no_positions": isnull("position_count"),
        "incomplete": isnull("amount") | col("has_incomplete"),
        "mismatch": amount_diff != 0,
    }
    comparison = orders.join(line_summary, "order_id", "full").select(
        "order_id",
        first_matching_label(violations).alias("problem"),
        zero_if_null("position_count").alias("position_count"),
        "amount",
        "positions_total",
        amount_diff.alias("gap"),
    )
    return comparison.filter(isnotnull("problem"))


def status_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid initial statuses, repeated statuses and invalid transitions in the log."""
    status_log = window_columns(
        read_table(spark, data_dir, "order_status_log"),
        ["order_id"],
        STATUS_VERSION,
        {"previous_status": lag("status")},
    )
    status = col("status")
    prev_status = col("previous_status")
    is_invalid_transition = all_of(
        (prev_status != source) | ~status.isin(*allowed)
        for source, allowed in NEXT_STATUSES.items()
    )
    violations = {
        "bad_start": prev_status.isNull() & (status != FIRST_STATUS),
        "repeated": status == prev_status,
        "bad_step": prev_status.isNotNull() & is_invalid_transition,
    }
    return status_log.select(
        "log_id",
        "order_id",
        "previous_status",
        "status",
        first_matching_label(violations).alias("problem"),
    ).filter(isnotnull("problem"))


def price_outlier_check(
    spark: SparkSession, data_dir: str, iqr_multiplier: int = 3, min_positions: int = 8
) -> DataFrame:
    """Find order lines with outlier prices, using each product's interquartile range (IQR).

    A price is an outlier if it is more than `iqr_multiplier` IQRs below Q1 or above Q3. Products
    with fewer than `min_positions` priced lines have too little data and are skipped.
    """
    positions = read_table(spark, data_dir, "order_positions").filter(
        isnotnull("product_id")
    )
    quartiles = exact_quantiles(
        positions, ["product_id"], "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    ).filter(col("value_count") >= min_positions)
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    outlier_side = first_matching_label(
        {"low": price < q1 - margin, "high": price > q3 + margin}
    )
    return (
        join_groups(positions, materialize(quartiles, "quartiles"), ["product_id"])
        .select(
            "position_id", "product_id", "price", "q1", "q3", outlier_side.alias("side")
        )
        .filter(isnotnull("side"))
    )
