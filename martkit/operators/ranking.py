"""Ranks, ntiles and exact quantiles for groups of any size.

Sort order is ascending with nulls first; negate a numeric column to sort descending.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    exists,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from martkit.functions import ColumnOrName
from martkit.functions.money import zero_if_null
from martkit.operators.joins import join_groups
from martkit.operators.slices import (
    SlicedGroups,
    earlier,
    entire,
    slice_groups,
    so_far,
    sort_key,
)
from martkit.operators.windows import running, total, window_columns
from martkit.session import materialize

_SLICE_POSITION = (
    "_rows_before",
    "_values_before",
    "_head_start",
    "_tail_end",
    "_group_size",
)


def window_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tie_break: Sequence[ColumnOrName],
    ranks: Mapping[str, str],
) -> DataFrame:
    """Add the columns in `ranks`, which maps output names to SQL ranking functions.

    Supports `row_number`, `rank`, `dense_rank`, `percent_rank` and `cume_dist`.
    `tie_break` gives a total ordering. It affects only `row_number`, and allows even a run of
    tied values to be split across tasks.
    """
    groups = slice_groups(df, partition_by, [*order_by, *tie_break])
    if groups.hot_rows is None:
        sliced_df = groups.rows.withColumns(
            dict.fromkeys(_SLICE_POSITION, lit(None).cast("bigint"))
        )
    else:
        sliced_df = groups.attach(
            groups.rows, _slice_positions(groups, sort_key(order_by))
        )
    rank_window = Window.partitionBy(*groups.slice_keys).orderBy(*order_by)
    sliced_df = sliced_df.withColumns(
        {
            "_row": row_number().over(groups.within_slice()),
            "_size": count("*").over(entire(groups.within_slice())),
            "_rank": F.rank().over(rank_window),
            "_dense_rank": dense_rank().over(rank_window),
            "_through": count("*").over(rank_window),
        }
    )
    offset = zero_if_null("_rows_before")
    group_size = coalesce("_group_size", "_size")
    in_head = col("_rank") == 1
    in_tail = col("_through") == col("_size")
    rank = coalesce(when(in_head, col("_head_start") + 1), offset + col("_rank"))
    cumulative_count = coalesce(
        when(in_tail, col("_tail_end")), offset + col("_through")
    )
    rank_exprs = {
        "row_number": offset + col("_row"),
        "rank": rank,
        "dense_rank": zero_if_null("_values_before") + col("_dense_rank"),
        "percent_rank": zero_if_null(try_divide(rank - 1, group_size - 1)),
        "cume_dist": cumulative_count / group_size,
    }
    return sliced_df.select(
        *df.columns, *[rank_exprs[func].alias(name) for name, func in ranks.items()]
    )


def _slice_positions(groups: SlicedGroups, sort_value: Column) -> DataFrame:
    """Compute the offsets of each slice within its hot group.

    A slice's first run of ties (its head) may start in an earlier slice, and its last (its tail)
    may end in a later one. `_head_start` and `_tail_end` are the row offsets of those boundaries.
    """
    runs = groups.hot_rows.groupBy(*groups.slice_keys, sort_value.alias("_value")).agg(
        count("*").alias("_length")
    )
    slices = runs.groupBy(*groups.slice_keys).agg(
        F.sum("_length").alias("_rows"),
        count("*").alias("_values"),
        F.min(struct("_value", "_length")).alias("_head"),
        F.max(struct("_value", "_length")).alias("_tail"),
    )
    asc_window = groups.across_slices()
    desc_window = groups.across_slices(backwards=True)
    slices = slices.withColumns(
        {
            "_rows_before": zero_if_null(F.sum("_rows").over(earlier(asc_window))),
            "_group_size": F.sum("_rows").over(entire(asc_window)),
            "_continued": lag("_tail._value")
            .over(asc_window)
            .eqNullSafe(col("_head._value")),
            "_continues": lead("_head._value")
            .over(asc_window)
            .eqNullSafe(col("_tail._value")),
        }
    )
    ties_previous = col("_continued")
    ties_next = col("_continues")
    is_single_run = col("_values") == 1
    start = col("_rows_before")
    end = col("_rows_before") + col("_rows")
    tail_start = when(~(is_single_run & ties_previous), end - col("_tail._length"))
    head_end = when(~(is_single_run & ties_next), start + col("_head._length"))
    new_value_count = col("_values") - ties_previous.cast("int")
    positions = {
        "_values_before": F.sum(new_value_count).over(so_far(asc_window))
        - col("_values"),
        "_head_start": when(ties_previous, F.max(tail_start).over(earlier(asc_window))),
        "_tail_end": when(ties_next, F.min(head_end).over(earlier(desc_window))),
    }
    return slices.withColumns(positions).select(*groups.slice_keys, *_SLICE_POSITION)


def select_rows_at_positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    get_positions: Callable[[Column], Column],
) -> DataFrame:
    """Select the rows at the given 1-based positions in each group's total ordering.

    `get_positions` maps a group's size to an array of positions. For hot groups, only slices that
    contain a requested position are shuffled and sorted.
    """
    groups = slice_groups(df, partition_by, order_by)
    sliced_df = groups.rows
    position = row_number().over(groups.within_slice())
    group_size = count("*").over(entire(groups.within_slice()))
    if groups.hot_rows is not None:
        slice_sizes = groups.hot_rows.groupBy(*groups.slice_keys).agg(
            count("*").alias("_rows")
        )
        slice_sizes = slice_sizes.withColumns(
            {
                "_before": zero_if_null(
                    F.sum("_rows").over(earlier(groups.across_slices()))
                ),
                "_total": F.sum("_rows").over(entire(groups.across_slices())),
            }
        )
        contains_position = exists(
            get_positions(col("_total")),
            lambda pos: (pos - col("_before")).between(1, col("_rows")),
        )
        sliced_df = groups.attach(
            sliced_df, slice_sizes.withColumn("_wanted", contains_position)
        )
        sliced_df = sliced_df.filter(coalesce("_wanted", lit(True)))
        position = zero_if_null("_before") + position
        group_size = coalesce("_total", group_size)
    numbered_df = sliced_df.withColumns(
        {"_place": position.cast("bigint"), "_size": group_size}
    )
    is_requested = array_contains(get_positions(col("_size")), col("_place"))
    return numbered_df.filter(is_requested).select(*df.columns)


def ntile_scores(
    df: DataFrame,
    scores: Mapping[str, str],
    tie_break: str,
    buckets: int = 5,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an `ntile(buckets)` column per entry in `scores`, a map of output names to sort columns.

    Avoids a full sort by selecting the exact bucket boundaries for all scores at once, then
    comparing each row with its group's boundaries. `tie_break` must be unique.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    bounds = materialize(
        _bucket_upper_bounds(df, scores, tie_break, buckets, partition_by),
        "bucket-ends",
    )
    if partition_by:
        with_bounds = join_groups(df, bounds, partition_by)
    else:
        with_bounds = df.withColumn("_ends", bounds.scalar())

    def assign_bucket(name: str, column: str) -> Column:
        key = sort_key([column, tie_break])
        score_bounds = col("_ends")[name]
        cases = [when(key > get(score_bounds, n - 2), n) for n in range(buckets, 1, -1)]
        return coalesce(*cases, lit(1)).alias(name)

    return with_bounds.select(
        *df.columns, *[assign_bucket(name, column) for name, column in scores.items()]
    )


def _bucket_upper_bounds(
    df: DataFrame,
    scores: Mapping[str, str],
    tie_break: str,
    buckets: int,
    partition_by: Sequence[str],
) -> DataFrame:
    """Return one row per group, with each bucket's maximum sort key per score in `_ends`."""

    def get_end_positions(group_size: Column) -> Column:
        base_size = call_function("div", group_size, lit(buckets))
        remainder = group_size % buckets
        return array(
            *[base_size * n + least(remainder, lit(n)) for n in range(1, buckets + 1)]
        )

    def build_score_row(score: str) -> Column:
        score_cols = [
            when(lit(name == score), col(column)).alias(name)
            for name, column in scores.items()
        ]
        return struct(lit(score).alias("_score"), *score_cols)

    def collect_bounds(score: str) -> Column:
        bound = when(col("_score") == score, sort_key([score, tie_break]))
        return sort_array(collect_list(bound)).alias(score)

    # Stack the scores so each forms its own group, with the other score columns set to null.
    stacked = df.select(
        *partition_by, tie_break, inline(array(*map(build_score_row, scores)))
    )
    boundary_rows = select_rows_at_positions(
        stacked, [*partition_by, "_score"], [*scores, tie_break], get_end_positions
    )
    return boundary_rows.groupBy(*partition_by).agg(
        struct(*map(collect_bounds, scores)).alias("_ends")
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return `value_count` and exact nearest-rank quantiles for each group.

    Quantile q is the ceil(q * n)-th smallest non-null value.
    """
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*group_by, column)
        .agg(count("*").alias("_rows"))
    )
    cumulative_counts = window_columns(
        materialize(value_counts, "value-counts"),
        group_by,
        [column],
        {"_through": running("sum", "_rows"), "value_count": total("sum", "_rows")},
    )

    def quantile(q: Fraction) -> Column:
        meets_rank = col("_through") * q.denominator >= col("value_count") * q.numerator
        return F.min(when(meets_rank, col(column)))

    return cumulative_counts.groupBy(*group_by, "value_count").agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )
