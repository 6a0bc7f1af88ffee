"""Split hot (skewed) groups into ordered slices so a window over one group can run in parallel.

A slice number is an order-preserving salt: every row of slice 3 sorts before every row of slice 4.
A window can then be evaluated within each slice and adjusted using one summary row per slice.

Slice boundaries come from a bounded sample. They affect only load balancing, never the results.
They are embedded in the query plan as literals, so a retried task assigns each row to the same
slice, and the data needs no checkpoint and only one shuffle.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, IntegralType

from martkit.functions import ColumnOrName, as_column, materialize_once
from martkit.operators.joins import join_groups
from martkit.session import get_shuffle_partitions

SLICE = "_slice"
MIN_ROWS_SETTING = "spark.martkit.minSliceRows"

# Caps the sample size and all broadcast data, regardless of table size.
MAX_SLICES = 16_384

_DEFAULT_MIN_ROWS = 1_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_WITH_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedGroups:
    """`rows` tagged with slice numbers; `hot_rows` is the subset in split groups, if any."""

    rows: DataFrame
    hot_rows: DataFrame | None
    keys: Sequence[str]
    order_by: Sequence[Column]

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify one slice of one group."""
        return [*self.keys, SLICE]

    def within_slice(self) -> WindowSpec:
        """Return an ordered window over the rows of each slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order_by)

    def across_slices(self, backwards: bool = False) -> WindowSpec:
        """Return a per-group window ordered by slice. Summaries only: at most MAX_SLICES rows."""
        return Window.partitionBy(*self.keys).orderBy(
            desc(SLICE) if backwards else SLICE
        )

    def attach(
        self, df: DataFrame, summary: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Broadcast-join a summary with a fixed row count per hot slice; other rows get nulls."""
        return join_groups(df, broadcast(summary), [*self.slice_keys, *also_on], "left")


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key that orders by `columns` ascending, nulls first."""
    return struct(
        *[as_column(column).alias(f"c{i}") for i, column in enumerate(columns)]
    )


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def entire(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def slice_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> SlicedGroups:
    """Split groups large enough to cause task skew into slices; other groups get slice 0.

    `df` is read several times and must return the same rows each time, so materialize an expensive
    or non-deterministic input first.
    """
    sort_columns = [as_column(column) for column in order_by]
    key = sort_key([*partition_by, *sort_columns])
    group_hash = xxhash64(lit(0), *partition_by)
    boundaries = _sample_hot_group_boundaries(
        df.select(key.alias("key"), group_hash.alias("group"))
    )
    if not boundaries:
        return SlicedGroups(
            df.withColumn(SLICE, lit(0)), None, partition_by, sort_columns
        )
    is_hot = group_hash.isin(sorted({hot_hash for hot_hash, _ in boundaries}))
    flagged = df.withColumns({"_key": when(is_hot, key), "_hot": is_hot})
    sliced = _assign_slices(flagged, [key_json for _, key_json in boundaries]).drop(
        "_key"
    )
    hot_rows = sliced.filter(col("_hot") & _may_be_hot(df, partition_by, boundaries))
    return SlicedGroups(
        sliced.drop("_hot"), hot_rows.drop("_hot"), partition_by, sort_columns
    )


def _may_be_hot(
    df: DataFrame, keys: Sequence[str], boundaries: Sequence[tuple[int, str]]
) -> Column:
    """Build a pushdown predicate on the raw key columns so Parquet can skip non-hot groups."""
    boundary_keys = [json.loads(key_json) for _, key_json in boundaries]
    predicate = lit(True)
    for i, name in enumerate(keys):
        if isinstance(data_type := df.schema[name].dataType, (IntegralType, DateType)):
            values = {boundary_key.get(f"c{i}") for boundary_key in boundary_keys}
            is_hot_value = col(name).isin(
                [lit(value).cast(data_type) for value in sorted(values - {None})]
            )
            predicate &= is_hot_value | isnull(name) if None in values else is_hot_value
    return predicate


def _sample_hot_group_boundaries(keys_df: DataFrame) -> list[tuple[int, str]]:
    """Sample evenly spaced boundaries as (group hash, key JSON), for groups with at least two."""
    spark = keys_df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, None) or _DEFAULT_MIN_ROWS)
    row_count = keys_df.count()
    target_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    num_slices = min(target_slices, row_count // min_rows, MAX_SLICES)
    if num_slices < 3:
        return []
    sample = keys_df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )

    def get_boundary(slice_index: Column) -> Column:
        return get(
            "keys", (size("keys") * slice_index.cast("bigint") / num_slices).cast("int")
        )

    boundaries = (
        sample.agg(sort_array(collect_list(struct("key", "group"))).alias("keys"))
        .filter(size("keys") > 0)
        .select(inline(transform(sequence(lit(1), lit(num_slices - 1)), get_boundary)))
        .select("group", to_json("key", _WITH_MICROSECONDS))
        .collect()
    )
    boundary_counts = Counter(group_hash for group_hash, _ in boundaries)
    return [
        (group_hash, key_json)
        for group_hash, key_json in boundaries
        if boundary_counts[group_hash] > 1
    ]


def _assign_slices(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Set each row's slice to the number of sorted `boundaries` <= its key, or 0 for a null key.

    This is a binary search that runs in generated code. Each step determines one bit of the slice
    number by comparing the key with the midpoint of the remaining range.
    """
    boundary_schema = ArrayType(df.schema["_key"].dataType)
    df = df.withColumn(SLICE, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints_json = ",".join(boundaries[2**power - 1 :: 2 ** (power + 1)])
        midpoint = get(
            from_json(lit(f"[{midpoints_json}]"), boundary_schema, _WITH_MICROSECONDS),
            SLICE,
        )
        bit = when(midpoint <= col("_key"), 1).otherwise(0)
        df = df.withColumn(SLICE, materialize_once(2 * col(SLICE) + bit))
    return df
