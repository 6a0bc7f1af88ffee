"""Typed access to JSON documents without implicit type coercion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from martkit.functions import ColumnOrName, as_column

# JSON allows duplicate object keys, but Spark's parser accepts them only with this setting.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by its checksum, which must then be the second element.
    With `ALLOW_DUPLICATE_KEYS_CONF` set on the session, a duplicate key takes its last value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(
        concat(lit("["), as_column(text), lit(","), checksum, lit("]"))
    )
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == checksum
    return when(is_single_value, try_variant_get(wrapped, "$[0]", "variant"))


def json_field(document: ColumnOrName, name: str, data_type: str) -> Column:
    """Extract a `string`, `bigint` or `boolean` field, or null if missing or of another type."""
    value = try_variant_get(document, f"$['{name}']", "variant")
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def json_array(document: ColumnOrName, name: str) -> Column:
    """Extract a field as an array of variants, or null if it is missing or not an array."""
    return try_variant_get(document, f"$['{name}']", "array<variant>")
