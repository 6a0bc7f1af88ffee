"""The source tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

SCHEMAS = {
    "cities": "city_id bigint, city_name string, region_name string, country string",
    "products": """
        product_id bigint, sku string, product_name string, category string, brand string,
        list_price decimal(18,2)""",
    "product_updates": """
        update_id bigint, product_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,
        category string, brand string, list_price decimal(18,2)""",
    "shoppers": """
        customer_id bigint, login string, full_name string, email string, phone string,
        birth_date date, city_id bigint, segment string, registered_at timestamp_ntz,
        merged_into bigint""",
    "shopper_updates": """
        update_id bigint, customer_id bigint, op string, changed_at timestamp_ntz,
        received_at timestamp_ntz, segment string, city_id bigint""",
    "shop_orders": """
        order_id bigint, customer_id bigint, order_ts timestamp_ntz, status string, channel string,
        amount decimal(18,2), payment decimal(18,2), bonus_payment decimal(18,2),
        promo_codes string, note string""",
    "order_positions": """
        position_id bigint, order_id bigint, product_id bigint, quantity int, price decimal(18,2),
        discount decimal(18,2)""",
    "order_status_log": "log_id bigint, order_id bigint, status string, changed_at timestamp_ntz",
    "legacy_shipping": """
        row_id bigint, shipment_id bigint, order_id bigint, customer_id bigint, seller_id bigint,
        priority string, transfer string, transfer_rate decimal(6,4), country string,
        country_rate decimal(6,4), agreement string, address string, amount decimal(18,2),
        planned_ts timestamp_ntz, state string, state_ts timestamp_ntz""",
    "sale_feed": """
        record_id bigint, batch_date date, sale_id bigint, sold_at timestamp_ntz,
        customer_id bigint, product_id bigint, city_name string, quantity string, amount string,
        delivery_date string, status string""",
    "api_responses": """
        response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string""",
    "file_manifest": "file_name string, sender string, business_date date, due_at timestamp_ntz",
    "landing_lines": "line_id bigint, file_name string, arrived_at timestamp_ntz, line_text string",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}


class SchemaError(ValueError):
    """A table has no declared schema, is missing a declared column or has a type mismatch."""


def get_declared_schema(table: str) -> StructType:
    """Return the expected schema for `table`."""
    if table not in SCHEMAS:
        raise SchemaError(
            f"no schema is declared for {table}, only for {sorted(SCHEMAS)}"
        )
    return StructType.fromDDL(SCHEMAS[table])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a folder, with its declared schema.

    Spark would fill a missing column with nulls, so the stored schema is validated first.
    Undeclared columns are ignored.
    """
    path = f"{data_dir}/{table}.parquet"
    declared_schema = get_declared_schema(table)
    stored_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    errors = []
    for field in declared_schema:
        if field.name not in stored_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(stored_types[field.name], field.dataType):
            actual = stored_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return spark.read.schema(declared_schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read each distinct table once and return the DataFrames keyed by table name."""
    return {
        table: read_table(spark, data_dir, table) for table in dict.fromkeys(tables)
    }


def _is_compatible_type(stored_type: DataType, declared_type: DataType) -> bool:
    return stored_type == declared_type or (stored_type, declared_type) == (
        TimestampType(),
        TimestampNTZType(),
    )
