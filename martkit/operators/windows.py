"""Skew-tolerant window functions.

Spark runs each window partition in a single task, so one guest account with a third of all orders
would dominate the runtime. These operators return the same results as their SQL equivalents, but
split such hot groups into slices (see `slices`). Without hot groups they run as plain windows.

Ordering is ascending with nulls first; negate a numeric column to sort descending.

    window_columns(orders, ["customer_id"], ["order_ts", "order_id"], {
        "previous_order_id": lag("order_id"),
        "running_spend": running("sum", "amount"),
    })
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from martkit.functions import ColumnOrName, as_column
from martkit.operators.slices import (
    SLICE,
    SlicedGroups,
    earlier,
    entire,
    slice_groups,
    so_far,
)
from martkit.session import materialize

_IS_OVERLAP_ROW = "_borrowed"

# Maps each aggregate to its Spark function and a function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class RowFrame:
    """Reads a fixed number of rows `before`/`after` the current row or at a group `start`/`end`."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0
    start: int = 0
    end: int = 0


@dataclass(frozen=True)
class CumulativeFrame:
    """Aggregates from the group's first row through the current row, or over the whole group."""

    aggregate: str
    value: Column
    whole_group: bool


@dataclass(frozen=True)
class TrailingDaysFrame:
    """Aggregates over the current row's date and the preceding `days` - 1 calendar days."""

    aggregate: str
    value: Column
    day_number: Column
    days: int


WindowColumn = RowFrame | CumulativeFrame | TrailingDaysFrame


def lag(value: ColumnOrName, offset: int = 1) -> RowFrame:
    """Return the value `offset` rows before the current row."""
    return RowFrame(F.lag(value, offset).over, before=offset)


def lead(value: ColumnOrName, offset: int = 1) -> RowFrame:
    """Return the value `offset` rows after the current row."""
    return RowFrame(F.lead(value, offset).over, after=offset)


def nth_value(value: ColumnOrName, position: int) -> RowFrame:
    """Return the value at the 1-based `position` in the group, without skipping nulls."""
    return RowFrame(
        lambda window: F.nth_value(value, position).over(entire(window)), start=position
    )


def last_value(value: ColumnOrName) -> RowFrame:
    """Return the value in the group's last row, without skipping nulls."""
    return RowFrame(lambda window: F.last_value(value).over(entire(window)), end=1)


def moving(aggregate: Column, rows: int) -> RowFrame:
    """Apply any aggregate expression over the current row and up to `rows` - 1 preceding rows."""
    return RowFrame(
        lambda window: aggregate.over(window.rowsBetween(1 - rows, 0)), before=rows - 1
    )


def running(aggregate: str, value: ColumnOrName) -> CumulativeFrame:
    """Compute the `sum`, `min` or `max` from the group's first row through the current row."""
    return CumulativeFrame(aggregate, as_column(value), whole_group=False)


def total(aggregate: str, value: ColumnOrName) -> CumulativeFrame:
    """Compute the `sum`, `min` or `max` over the whole group."""
    return CumulativeFrame(aggregate, as_column(value), whole_group=True)


def row_number() -> CumulativeFrame:
    """Return the 1-based row number within the group, as a bigint."""
    return running("sum", lit(1))


def trailing(
    aggregate: str, value: ColumnOrName, time_column: ColumnOrName, days: int
) -> TrailingDaysFrame:
    """Compute the `sum`, `min` or `max` over `days` calendar days.

    The window's sort order must start with `time_column`.
    """
    return TrailingDaysFrame(
        aggregate, as_column(value), unix_date(to_date(time_column)), days
    )


def window_columns(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    """Add the named window columns in one shuffle. `order_by` must have no ties within a group."""
    groups = slice_groups(rows, partition_by, order_by)
    frame = groups.rows.withColumn(_IS_OVERLAP_ROW, lit(False))
    totals = _aggregate_hot_slices(groups, columns)
    window_exprs = {}
    for spec_type, prepare in (
        (RowFrame, _prepare_offset_columns),
        (CumulativeFrame, partial(_prepare_cumulative_columns, totals)),
        (TrailingDaysFrame, partial(_prepare_trailing_columns, totals)),
    ):
        if specs := {
            name: spec for name, spec in columns.items() if isinstance(spec, spec_type)
        }:
            frame, prepared_exprs = prepare(groups, frame, specs)
            window_exprs.update(prepared_exprs)
    return (
        frame.withColumns(window_exprs)
        .filter(~col(_IS_OVERLAP_ROW))
        .select(*rows.columns, *columns)
    )


def _aggregate_hot_slices(
    groups: SlicedGroups, columns: Mapping[str, WindowColumn]
) -> DataFrame | None:
    """Compute partial aggregates per hot slice, and per day for trailing windows, in one pass."""
    specs = {
        name: spec for name, spec in columns.items() if not isinstance(spec, RowFrame)
    }
    if groups.hot_rows is None or not specs:
        return None
    day_columns, agg_exprs = [], []
    for name, spec in specs.items():
        aggregate, _ = _AGGREGATES[spec.aggregate]
        agg_exprs.append(aggregate(spec.value).alias(f"_{name}_carried"))
        if isinstance(spec, TrailingDaysFrame):
            day_columns.append(spec.day_number.alias(f"_{name}_day"))
    totals = groups.hot_rows.groupBy(*groups.slice_keys, *day_columns).agg(*agg_exprs)
    is_reused = day_columns and len(specs) > 1
    return materialize(totals, "slice-totals") if is_reused else totals


def _null_if_borrowed(value: Column) -> Column:
    return when(~col(_IS_OVERLAP_ROW), value)


def _prepare_offset_columns(
    groups: SlicedGroups, frame: DataFrame, columns: Mapping[str, RowFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Pad each slice with overlap rows from other slices, then apply Spark's window functions."""
    if groups.hot_rows is not None:
        frame = frame.unionByName(_borrowed_rows(groups, list(columns.values())))
    return frame, {
        name: spec.over(groups.within_slice()) for name, spec in columns.items()
    }


def _borrowed_rows(groups: SlicedGroups, specs: Sequence[RowFrame]) -> DataFrame:
    before = max(spec.before for spec in specs)
    after = max(spec.after for spec in specs)
    start = max(spec.start for spec in specs)
    end = max(spec.end for spec in specs)
    boundary_rows = _get_slice_boundary_rows(groups, max(before, after, start, end))
    group_window = Window.partitionBy(*groups.keys).orderBy(*groups.order_by)
    boundary_rows = boundary_rows.withColumn("_place", dense_rank().over(group_window))
    boundary_rows = boundary_rows.dropDuplicates([*groups.keys, "_place"])
    is_at_start = col("_place") <= start
    is_at_end = col("_place") > F.max("_place").over(entire(group_window)) - end
    first_target_slice = when(
        is_at_end, F.min(SLICE).over(entire(group_window))
    ).otherwise(F.min(SLICE).over(group_window.rowsBetween(-after, 0)))
    last_target_slice = when(
        is_at_start, F.max(SLICE).over(entire(group_window))
    ).otherwise(F.max(SLICE).over(group_window.rowsBetween(0, before)))
    target_slices = array_remove(
        sequence(first_target_slice, last_target_slice), col(SLICE)
    )
    return (
        boundary_rows.withColumn("_readers", target_slices)
        .withColumn(SLICE, explode("_readers"))
        .select(*groups.rows.columns, lit(True).alias(_IS_OVERLAP_ROW))
    )


def _get_slice_boundary_rows(groups: SlicedGroups, num_rows: int) -> DataFrame:
    """Return the first and last `num_rows` rows of each hot slice in one pass.

    Rows are ranked in both directions, and each task shuffles only its local top N per direction.
    """
    is_descending = col("_backwards")
    sort_columns = [when(~is_descending, column) for column in groups.order_by]
    sort_columns += [when(is_descending, column).desc() for column in groups.order_by]
    rank = F.row_number().over(
        Window.partitionBy(*groups.slice_keys, is_descending).orderBy(*sort_columns)
    )
    with_direction = groups.hot_rows.withColumn(
        "_backwards", explode(lit([False, True]))
    )
    ranked = with_direction.withColumn("_place", rank)
    return ranked.filter(col("_place") <= num_rows).drop("_backwards", "_place")


def _prepare_cumulative_columns(
    totals: DataFrame,
    groups: SlicedGroups,
    frame: DataFrame,
    columns: Mapping[str, CumulativeFrame],
) -> tuple[DataFrame, dict[str, Column]]:
    """Aggregate within each slice, then merge in partial results from the group's other slices."""
    window_exprs, slice_aggs, carry_exprs = {}, [], []
    for name, spec in columns.items():
        aggregate, combine = _AGGREGATES[spec.aggregate]
        local_bounds, carry_bounds = (
            (entire, entire) if spec.whole_group else (so_far, earlier)
        )
        window_exprs[name] = aggregate(_null_if_borrowed(spec.value)).over(
            local_bounds(groups.within_slice())
        )
        if groups.hot_rows is not None:
            carry_column = f"_{name}_carried"
            slice_aggs.append(aggregate(carry_column).alias(carry_column))
            carry_exprs.append(
                aggregate(carry_column)
                .over(carry_bounds(groups.across_slices()))
                .alias(carry_column)
            )
            window_exprs[name] = (coalesce if spec.whole_group else combine)(
                col(carry_column), window_exprs[name]
            )
    if groups.hot_rows is not None:
        summary = totals.groupBy(*groups.slice_keys).agg(*slice_aggs)
        frame = groups.attach(frame, summary.select(*groups.slice_keys, *carry_exprs))
    return frame, window_exprs


def _prepare_trailing_columns(
    totals: DataFrame,
    groups: SlicedGroups,
    frame: DataFrame,
    columns: Mapping[str, TrailingDaysFrame],
) -> tuple[DataFrame, dict[str, Column]]:
    """Compute trailing aggregates per slice, using daily totals where a window spans slices.

    Only a slice's first `days` days and its last day can depend on rows in other slices.
    """
    window_exprs = {}
    for name, spec in columns.items():
        aggregate, _ = _AGGREGATES[spec.aggregate]
        day_column = f"_{name}_day"
        carry_column = f"_{name}_carried"
        trailing_window = Window.orderBy(day_column).rangeBetween(1 - spec.days, 0)
        frame = frame.withColumn(day_column, spec.day_number)
        window_exprs[name] = aggregate(_null_if_borrowed(spec.value)).over(
            trailing_window.partitionBy(*groups.slice_keys)
        )
        if groups.hot_rows is None:
            continue
        slice_window = Window.partitionBy(*groups.slice_keys)
        is_interior_day = (
            col(day_column) >= F.min(day_column).over(slice_window) + spec.days
        ) & (col(day_column) < F.max(day_column).over(slice_window))
        boundary_days = (
            totals.groupBy(*groups.slice_keys, day_column)
            .agg(aggregate(carry_column).alias(carry_column))
            .withColumn(
                carry_column,
                aggregate(carry_column).over(trailing_window.partitionBy(*groups.keys)),
            )
            .withColumn("_inner", coalesce(is_interior_day, lit(False)))
            .filter(~col("_inner"))
            .drop("_inner")
        )
        frame = groups.attach(frame, boundary_days, also_on=[day_column])
        window_exprs[name] = coalesce(carry_column, window_exprs[name])
    return frame, window_exprs
