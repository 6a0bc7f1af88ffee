"""Data quality checks that analysts define in SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.checks import (
    WARN,
    ControlTotal,
    SqlCheck,
    ValueCheck,
    run_sql_checks,
)
from martkit.sources.tables import read_tables

_ORDERS_OF_2020 = """shop_orders
    WHERE order_ts >= TIMESTAMP_NTZ '2020-01-01' AND order_ts < TIMESTAMP_NTZ '2021-01-01'"""

ORDER_CHECKS = (
    SqlCheck("has_orders", "SELECT count(*) FROM shop_orders"),
    SqlCheck(
        "enough_buyers", "SELECT count(DISTINCT customer_id) > 10 FROM shop_orders"
    ),
    SqlCheck("amounts_sound", "SELECT sum(amount), min(amount) >= 0 FROM shop_orders"),
    SqlCheck("single_channel", "SELECT DISTINCT channel FROM shop_orders", WARN),
    SqlCheck("orders_in_2020", f"SELECT count(*) FROM {_ORDERS_OF_2020}", WARN),
    SqlCheck("revenue_in_2020", f"SELECT sum(amount) FROM {_ORDERS_OF_2020}", WARN),
    SqlCheck(
        "channels_in_2020", f"SELECT DISTINCT channel FROM {_ORDERS_OF_2020}", WARN
    ),
)

VALUE_CHECKS = (
    ValueCheck(
        "null_customers",
        "SELECT count(*) FROM shop_orders WHERE customer_id IS NULL",
        0,
    ),
    ValueCheck(
        "order_total",
        "SELECT coalesce(sum(amount), 0) FROM shop_orders",
        ControlTotal(
            "SELECT coalesce(sum(payment), 0) + coalesce(sum(bonus_payment), 0) FROM shop_orders"
        ),
        tolerance=0.05,
    ),
    ValueCheck(
        "logged_orders",
        "SELECT count(DISTINCT order_id) FROM order_status_log",
        ControlTotal("SELECT count(*) FROM shop_orders"),
        tolerance=0.001,
    ),
    ValueCheck("last_batch", "SELECT max(batch_date) FROM sale_feed", "2024-12-31"),
    ValueCheck(
        "only_status",
        "SELECT DISTINCT status FROM sale_feed WHERE status IS NOT NULL",
        "shipped",
    ),
)


def check_sql(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[SqlCheck] = ORDER_CHECKS,
    tables: Sequence[str] = ("shop_orders",),
) -> DataFrame:
    """Run SQL checks. Each passes only if its query returns exactly one row of truthy values."""
    return run_sql_checks(spark, read_tables(spark, data_dir, tables), checks)


def check_value(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[ValueCheck] = VALUE_CHECKS,
    tables: Sequence[str] = ("shop_orders", "order_status_log", "sale_feed"),
) -> DataFrame:
    """Compare each query's scalar result with an expected value or a control total."""
    return run_sql_checks(spark, read_tables(spark, data_dir, tables), checks)
