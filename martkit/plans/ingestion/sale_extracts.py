"""Read JSON extracts of the sale feed, whose schema changed upstream in October 2024."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.plans.shop import DEFAULT_SALE_STATUS
from martkit.sources.files import read_evolved_json

CURRENT_SCHEMA = """
    record_id bigint, batch_date date, sale_id bigint, sold_at timestamp_ntz, amount string,
    status string"""
LEGACY_COLUMN_NAMES = {"amount": "payment_amount"}
DEFAULTS = {"status": DEFAULT_SALE_STATUS}


def read_sale_extracts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read both schema versions into one DataFrame; malformed lines are kept in `corrupt_line`."""
    schema = StructType.fromDDL(CURRENT_SCHEMA)
    return read_evolved_json(spark, extract_dir, schema, LEGACY_COLUMN_NAMES, DEFAULTS)
