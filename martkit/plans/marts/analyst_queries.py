"""Reports that analysts maintain as SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.sql import cte_query
from martkit.sources.tables import read_tables

ABOVE_AVERAGE_BUYERS_SQL = """
    WITH spend AS (
        SELECT customer_id, sum(amount) AS spend
        FROM shop_orders
        WHERE status = 'closed' AND amount IS NOT NULL
        GROUP BY customer_id
    ), buyers AS (
        SELECT customer_id, city_id, spend
        FROM spend JOIN shoppers USING (customer_id)
    ), city_totals AS (
        SELECT city_id, count(*) AS city_buyers, CAST(sum(spend) AS decimal(28,2)) AS city_spend
        FROM buyers
        GROUP BY city_id
    )
    SELECT customer_id, buyers.city_id, spend, city_buyers, city_spend
    FROM buyers JOIN city_totals ON buyers.city_id <=> city_totals.city_id
    WHERE spend * city_buyers > city_spend
"""


def run_query(
    spark: SparkSession, data_dir: str, sql: str, tables: Sequence[str]
) -> DataFrame:
    """Run a SQL query, with any number of CTEs, against the given source tables."""
    return cte_query(spark, sql, read_tables(spark, data_dir, tables))


def above_average_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who spend more than the average buyer in their city."""
    return run_query(
        spark, data_dir, ABOVE_AVERAGE_BUYERS_SQL, ["shoppers", "shop_orders"]
    )
