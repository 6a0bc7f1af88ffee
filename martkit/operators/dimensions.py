"""Normalize a wide table into fact and dimension tables, and denormalize it again."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martkit.functions.money import zero_if_null
from martkit.operators.joins import dimension_lookup, join_groups
from martkit.operators.windows import row_number, window_columns
from martkit.session import materialize


@dataclass(frozen=True)
class Dimension:
    """A table that maps each `natural_key` value to a surrogate key. Null is a valid key value."""

    name: str
    id_column: str
    natural_key: tuple[str, ...]


def extract_dimension(
    rows: DataFrame, dimension: Dimension, existing: DataFrame | None = None
) -> DataFrame:
    """Return the new dimension members in `rows`, ready to append to `existing`.

    Surrogate keys are consecutive, starting at 1 or after the existing maximum, in ascending natural
    key order with nulls first. They depend only on the data, so reruns are deterministic.
    """
    key_cols = list(dimension.natural_key)
    members_df = rows.select(*key_cols).distinct()
    max_id = lit(0)
    if existing is not None:
        members_df = join_groups(
            members_df, existing.select(*key_cols), key_cols, "left_anti"
        )
        max_id = zero_if_null(existing.select(F.max(dimension.id_column)).scalar())
    numbered_df = window_columns(
        materialize(members_df, dimension.name), [], key_cols, {"_no": row_number()}
    )
    return numbered_df.select(
        (max_id + col("_no")).alias(dimension.id_column), *key_cols
    )


def natural_keys(
    rows: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Return the distinct natural keys of each dimension, using a single scan of `rows`."""
    columns = list(
        dict.fromkeys(name for dim in dimensions for name in dim.natural_key)
    )
    grouped = rows.groupingSets(
        [dimension.natural_key for dimension in dimensions], *columns
    )
    keys_df = materialize(
        grouped.agg(F.grouping_id().alias("_left_out")), "natural-keys"
    )

    def select_keys(key_cols: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in key_cols
        )
        return keys_df.filter(col("_left_out") == grouping_id).select(*key_cols)

    return {dimension: select_keys(dimension.natural_key) for dimension in dimensions}


def build_fact(rows: DataFrame, members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Replace each dimension's natural key with its surrogate key, preserving all rows."""
    for dimension, dim_df in members.items():
        key_cols = dimension.natural_key
        rows = join_groups(
            rows, dim_df.select(*key_cols, dimension.id_column), key_cols, "left"
        ).drop(*key_cols)
    return rows


def restore_attributes(
    fact_df: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace each surrogate key with its natural key. This is the inverse of `build_fact`."""
    for dimension, dim_df in members.items():
        fact_df = dimension_lookup(
            fact_df, dim_df, dimension.id_column, dimension.natural_key
        )
        fact_df = fact_df.drop(dimension.id_column)
    return fact_df
