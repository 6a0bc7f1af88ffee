"""Detect inconsistencies in the denormalized rate columns of the legacy shipping table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.operators.checks import union_all
from martkit.operators.profiling import dependency_violations
from martkit.sources.tables import read_table

# Maps each rate column to the column it should functionally depend on.
RATES = {"transfer_rate": "transfer", "country_rate": "country"}


def rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy shipping rows with a null or inconsistent rate, along with the most common rate.

    If left uncorrected, each such rate becomes a separate dimension member during the migration.
    """
    legacy = read_table(spark, data_dir, "legacy_shipping")
    return union_all(
        dependency_violations(legacy, determinant, rate_column).select(
            "row_id",
            lit(rate_column).alias("column_name"),
            col(determinant).alias("rate_of"),
            col(rate_column).alias("found_rate"),
            col("usual").alias("usual_rate"),
        )
        for rate_column, determinant in RATES.items()
    )
