"""Parse legacy string columns that pack multiple values into one field."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.patterns import regex_extract, split_to_rows
from martkit.sources.tables import read_table


@dataclass(frozen=True)
class PackedField:
    """A packed column's regex pattern, with the output name and type of each capture group."""

    column: str
    pattern: str
    fields: Mapping[str, str]

    def unpack(self, df: DataFrame) -> DataFrame:
        """Add the parsed fields alongside the raw column. Non-matching values produce nulls."""
        return regex_extract(df, self.column, self.pattern, self.fields)


TRANSFER = PackedField(
    "transfer",
    "([a-z]+):([a-z]+)",
    {"transfer_type": "string", "transfer_mode": "string"},
)
AGREEMENT = PackedField(
    "agreement",
    r"(AG-[0-9]+):([0-9]\.[0-9]{1,4})",
    {"agreement_number": "string", "commission": "decimal(6,4)"},
)
PRIORITY = PackedField(
    "priority",
    "([0-9])-([A-Z ]+)",
    {"priority_level": "int", "priority_label": "string"},
)
ADDRESS = PackedField(
    "address",
    "([0-9]{6}), ([^,]+), ([^,]+) ([0-9]+)(?:, apt ([0-9]+))?",
    {
        "postcode": "string",
        "city": "string",
        "street": "string",
        "house": "int",
        "apartment": "int",
    },
)
PROMO_SEPARATOR = "[;,|]"


def unpack_shipping_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the address and priority of each legacy shipping row into typed columns."""
    legacy = read_table(spark, data_dir, "legacy_shipping")
    unpacked = legacy.transform(ADDRESS.unpack).transform(PRIORITY.unpack)
    return unpacked.select("row_id", *ADDRESS.fields, *PRIORITY.fields)


def split_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-to-promo-code bridge table. Orders with no codes get `code_no` 0."""
    orders = read_table(spark, data_dir, "shop_orders")
    codes = split_to_rows(
        orders, "promo_codes", PROMO_SEPARATOR, out="code", number="code_no"
    )
    return codes.select("order_id", "code_no", "code")
