"""Data quality checks for database-style constraints that the source tables do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.functions.text import is_full_match
from martkit.operators import checks
from martkit.operators.checks import (
    WARN,
    ForeignKeyCheck,
    RuleCheck,
    TableCheck,
    UniqueCheck,
)
from martkit.operators.joins import dimension_lookup
from martkit.plans.migration.packed_fields import AGREEMENT, TRANSFER
from martkit.sources.tables import read_table

REQUIRED_COLUMNS = {
    "shoppers": ("email", "city_id", "segment", "registered_at"),
    "order_positions": ("product_id", "quantity", "price"),
    "legacy_shipping": ("order_id", "seller_id", "amount", "state", "state_ts"),
}
BUSINESS_KEYS = {
    "shoppers": ("login",),
    "products": ("sku",),
    "order_status_log": ("order_id", "status", "changed_at"),
    "legacy_shipping": ("shipment_id", "state", "state_ts"),
    "sale_feed": ("record_id",),
}
SHIPMENT_STATES = ("booked", "packed", "in_transit", "delivered", "returned")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column required by the revised data model."""
    suites = {
        table: list(map(checks.not_null, cols))
        for table, cols in REQUIRED_COLUMNS.items()
    }
    return _build_report_by_table(spark, data_dir, suites)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by business key in each table."""
    suites = {
        table: [UniqueCheck("business_key_unique", key)]
        for table, key in BUSINESS_KEYS.items()
    }
    return _build_report_by_table(spark, data_dir, suites)


def check_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legacy shipping rows that violate range, accepted-value, format or sum rules."""
    rules = [
        RuleCheck("amount_positive", col("amount") > 0),
        RuleCheck("state_known", col("state").isin(*SHIPMENT_STATES)),
        RuleCheck("rates_below_amount", col("transfer_rate") + col("country_rate") < 1),
        RuleCheck(
            "transfer_well_formed", is_full_match("transfer", TRANSFER.pattern), WARN
        ),
        RuleCheck(
            "agreement_well_formed", is_full_match("agreement", AGREEMENT.pattern), WARN
        ),
    ]
    return _build_report_by_table(spark, data_dir, {"legacy_shipping": rules})


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipping and status rows that reference an unknown order or order-customer pair."""
    orders = read_table(spark, data_dir, "shop_orders")
    order_exists = ForeignKeyCheck("order_exists", ["order_id"], orders)
    same_customer = ForeignKeyCheck(
        "order_of_customer", ["order_id", "customer_id"], orders, WARN
    )
    suites = {
        "legacy_shipping": [order_exists, same_customer],
        "order_status_log": [order_exists],
    }
    return _build_report_by_table(spark, data_dir, suites)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check type on the wholesale tables and return a combined report."""
    customers, orders, items = (
        read_table(spark, data_dir, table)
        for table in ("customer", "orders", "lineitem")
    )
    order_dates = orders.withColumnRenamed("o_orderkey", "l_orderkey")
    enriched_items = dimension_lookup(
        items, order_dates, "l_orderkey", ["o_orderdate"], "has_order"
    )
    order_checks = [
        checks.not_null("o_totalprice"),
        UniqueCheck("order_unique", ["o_orderkey"]),
        ForeignKeyCheck(
            "order_has_customer", ["o_custkey"], customers, parent_keys=["c_custkey"]
        ),
        ForeignKeyCheck(
            "order_has_items", ["o_orderkey"], items, WARN, parent_keys=["l_orderkey"]
        ),
    ]
    item_checks = [
        RuleCheck("item_has_order", col("has_order")),
        RuleCheck("shipped_after_order", col("l_shipdate") >= col("o_orderdate"), WARN),
    ]
    suites = [
        (customers, [RuleCheck("balance_not_negative", col("c_acctbal") >= 0, WARN)]),
        (orders, order_checks),
        (items, [UniqueCheck("item_unique", ["l_orderkey", "l_linenumber"])]),
        (enriched_items, item_checks),
    ]
    return checks.union_all(checks.quality_report(df, suite) for df, suite in suites)


def _build_report_by_table(
    spark: SparkSession, data_dir: str, suites: Mapping[str, Sequence[TableCheck]]
) -> DataFrame:
    return checks.union_all(
        checks.quality_report(read_table(spark, data_dir, table), suite).select(
            lit(table).alias("table_name"), "*"
        )
        for table, suite in suites.items()
    )
