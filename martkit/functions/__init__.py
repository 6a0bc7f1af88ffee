"""Column expressions that use only Spark built-ins and are independent of the session time zone."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical AND."""
    return reduce(lambda left, right: left & right, conditions)


def materialize_once(value: Column) -> Column:
    """Wrap `value` in a single-element explode so the optimizer can't inline and re-evaluate it."""
    return explode(array(value))
