"""Regex operations on string columns. Patterns use Java syntax, and nulls propagate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
)

from martkit.functions.money import zero_if_null
from martkit.functions.text import null_if_empty, anchor_pattern


def regex_match(
    rows: DataFrame, column: str, pattern: str, out: str, anywhere: bool = False
) -> DataFrame:
    """Flag rows where `column` fully matches `pattern`, or contains it if `anywhere` is set."""
    return rows.withColumn(
        out, col(column).rlike(pattern if anywhere else anchor_pattern(pattern))
    )


def regex_extract(
    rows: DataFrame, column: str, pattern: str, fields: Mapping[str, str]
) -> DataFrame:
    """Extract the capture groups of a full match into `fields`, an ordered name-to-type mapping.

    All fields are null if there is no match. A missing, empty or uncastable group nulls only its
    own field.
    """
    return rows.withColumns(
        {
            name: null_if_empty(
                regexp_extract(column, anchor_pattern(pattern), group)
            ).try_cast(data_type)
            for group, (name, data_type) in enumerate(fields.items(), start=1)
        }
    )


def regex_replace(
    rows: DataFrame,
    column: str,
    replacements: Mapping[str, str],
    out: str | None = None,
) -> DataFrame:
    """Replace all matches of each pattern in order; `$1` refers to the first capture group."""
    text = col(column)
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return rows.withColumn(out or column, text)


def split_to_columns(
    rows: DataFrame, column: str, pattern: str, out_columns: Sequence[str]
) -> DataFrame:
    """Split a delimited string into `out_columns`.

    The last column holds the remainder, and missing values are null.
    """
    tokens = split(column, pattern, len(out_columns))
    return rows.withColumns(
        {name: get(tokens, index) for index, name in enumerate(out_columns)}
    )


def split_to_rows(
    rows: DataFrame, column: str, pattern: str, out: str, number: str
) -> DataFrame:
    """Explode a delimited string into one row per trimmed, non-empty token, numbered from 1.

    Rows with no tokens are kept, with number 0 and a null token.
    """
    tokens = array_remove(
        transform(split(column, pattern), lambda token: trim(token)), ""
    )
    exploded = rows.select("*", posexplode_outer(tokens).alias(number, out))
    return exploded.withColumn(number, zero_if_null(col(number) + 1))
