"""A scheduled load step written as a parameterized SQL script."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.sql import sql_transform
from martkit.plans.shop import CLOSED, table_path
from martkit.sources.tables import read_tables

MONTH_TO_DATE_SCRIPT = (
    """
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:staging)
        (order_id bigint, order_date date, channel string, amount decimal(18,2))
    USING parquet LOCATION :location
    """,
    """
    INSERT OVERWRITE IDENTIFIER(:staging)
    SELECT order_id, to_date(order_ts), channel, coalesce(amount, 0)
    FROM shop_orders
    WHERE status = :status
      AND order_ts >= CAST(trunc(:load_date, 'month') AS timestamp_ntz)
      AND order_ts < CAST(date_add(:load_date, 1) AS timestamp_ntz)
    """,
    """
    SELECT channel,
           :load_date AS load_date,
           count_if(order_date = :load_date) AS day_orders,
           sum(if(order_date = :load_date, amount, 0)) AS day_revenue,
           count(*) AS month_orders,
           sum(amount) AS month_revenue
    FROM IDENTIFIER(:staging)
    GROUP BY channel
    """,
)


def month_to_date_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_date: date = date(2024, 11, 29),
    status: str = CLOSED,
) -> DataFrame:
    """Overwrite `staged_month` with the month's orders through `load_date`; total by channel."""
    location = table_path(spark, output_dir, "staged_month")
    # Derive the catalog table name from the location so loads into different paths can't collide.
    staging_table = f"staged_month_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    parameters = {
        "staging": staging_table,
        "location": location,
        "load_date": load_date,
        "status": status,
    }
    tables = read_tables(spark, data_dir, ["shop_orders"])
    return sql_transform(spark, MONTH_TO_DATE_SCRIPT, tables, parameters)
