"""Text matching and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim

from martkit.functions import ColumnOrName, as_column


def anchor_pattern(pattern: str) -> str:
    """Anchor a Java regex to the whole string; `$` alone would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`, or null for null input."""
    return as_column(text).rlike(anchor_pattern(pattern))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(text), lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits from `text`."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase `text` for comparing user-entered values."""
    return lower(trim(text))


def shape_of(text: ColumnOrName) -> Column:
    """Return a format mask for `text`: runs of ASCII digits become 9 and runs of letters A."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")
