"""Strict parsers for text fields.

Spark's casts are lenient: they accept `1.005` as money, as well as `1e3` and `2024-1-5`. Each
parser here accepts a single format and returns null for anything else, so an upstream format change
fails data quality checks instead of corrupting metrics. The parsers never raise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.money import MONEY
from martkit.functions.text import is_full_match

# Field formats agreed with upstream data producers.
COUNT_FORMAT = "[0-9]{1,9}"
INTEGER_FORMAT = "-?[0-9]{1,9}"
AMOUNT_FORMAT = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
DATE_FORMAT = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_FORMAT = DATE_FORMAT + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count of one to nine digits, with no sign or spaces."""
    return _cast_if_matches(text, COUNT_FORMAT, "int")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), INTEGER_FORMAT, "int")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with up to two digits after the decimal point, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), AMOUNT_FORMAT, MONEY)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), DATE_FORMAT, "date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp formatted exactly as yyyy-MM-dd HH:mm:ss, with no time zone."""
    return _cast_if_matches(text, TIME_FORMAT, "timestamp_ntz")
