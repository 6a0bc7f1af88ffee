"""Distributed prefix sums over arbitrarily large groups, ordered by a hash."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from martkit.operators.joins import join_groups
from martkit.operators.slices import so_far
from martkit.session import get_shuffle_partitions


def with_offsets(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    weight: Column,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add an `offset` column with the exclusive prefix sum of `weight` within each group.

    The first column of `order_by` must be a 64-bit hash. Its leading bits split each group into
    equal-width buckets, several per shuffle partition, without sampling. Each bucket is sorted
    independently and offset by the totals of the preceding buckets. The columns of
    `group_attributes` are joined onto the rows along with those totals. `df` is read twice, so
    materialize it first.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    bucket_key = struct(
        group_col, shiftright(order_by[0], 64 - bucket_bits).alias("range")
    )
    bucketed = df.withColumns({"_cell": bucket_key, "_weight": weight})
    totals = bucketed.groupBy("_cell").agg(F.sum("_weight").alias("_weight"))
    totals = totals.withColumn(group_col, col("_cell")[group_col])
    group_window = Window.partitionBy(group_col).orderBy("_cell.range")
    bucket_window = Window.partitionBy("_cell").orderBy(*order_by)
    start, local_offset = (
        F.sum("_weight").over(so_far(w)) - col("_weight")
        for w in (group_window, bucket_window)
    )
    bucket_starts = totals.select("_cell", group_col, start.alias("_start"))
    if group_attributes is not None:
        bucket_starts = join_groups(bucket_starts, group_attributes, [group_col])
    joined = bucketed.join(bucket_starts.drop(group_col), "_cell")
    return joined.withColumn("offset", col("_start") + local_offset).drop(
        "_cell", "_weight", "_start"
    )
