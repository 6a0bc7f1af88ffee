"""Label rows by the conditions they match. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or `otherwise` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions in order, or an empty array if none match."""
    empty = array().cast("array<string>")
    label_arrays = [
        when(cond, lit([label])).otherwise(empty) for label, cond in conditions.items()
    ]
    return concat(empty, *label_arrays)
