"""Delivery address dimension. It grows with the business, so it is never assumed to be small."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.functions.dates import start_of
from martkit.operators.dimensions import Dimension, build_fact, extract_dimension
from martkit.plans.shop import open_warehouse
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

ADDRESS_DIMENSION = Dimension("dim_address", "address_id", ("country", "address"))
SERVICE_DIMENSION = Dimension("dim_service", "service_id", ("priority", "transfer"))


def build_address_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    initial_load_cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Load addresses from shipping rows before the cutoff, then load the rest incrementally."""
    location = open_warehouse(spark, warehouse_dir).location
    legacy = read_table(spark, data_dir, "legacy_shipping")
    initial_rows = legacy.filter(col("state_ts") < start_of(initial_load_cutoff))
    load_addresses(initial_rows, Warehouse(spark, location), load_no=1)
    return load_addresses(legacy, Warehouse(spark, location), load_no=2)


def load_addresses(df: DataFrame, warehouse: Warehouse, load_no: int) -> DataFrame:
    """Append new addresses from `df` to the dimension. Existing members are never rewritten."""
    new_members = extract_dimension(
        df, ADDRESS_DIMENSION, warehouse.get(ADDRESS_DIMENSION.name)
    )
    warehouse.append(
        ADDRESS_DIMENSION.name, new_members.withColumn("load_no", lit(load_no))
    )
    warehouse.publish()
    return warehouse.read(ADDRESS_DIMENSION.name)


def build_shipping_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the service and address attributes of legacy shipping rows with surrogate keys.

    Both dimensions are written to the warehouse so that the keys can be resolved.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    legacy = read_table(spark, data_dir, "legacy_shipping")
    dimension_tables = {
        dimension: warehouse.write(dimension.name, extract_dimension(legacy, dimension))
        for dimension in (SERVICE_DIMENSION, ADDRESS_DIMENSION)
    }
    warehouse.publish()
    return build_fact(legacy, dimension_tables).select(
        "row_id",
        "shipment_id",
        "state",
        "state_ts",
        "amount",
        "service_id",
        "address_id",
    )
