"""Column expressions for document text. Null text is always treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    split,
    transform,
)

from martkit.functions import ColumnOrName, as_column

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{_ASCII_WHITESPACE}]+"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 sequences, which Spark strings can contain, with U+FFFD."""
    return make_valid_utf8(empty_if_null(text))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast `text` to binary."""
    return empty_if_null(text).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(empty_if_null(text), lit(WORD)).cast("bigint")


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate `text` to its first `count` words, preserving the original whitespace."""
    spaced_words = split(
        empty_if_null(text), f"(?<=[^{_ASCII_WHITESPACE}])(?=[{_ASCII_WHITESPACE}])"
    )
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]
