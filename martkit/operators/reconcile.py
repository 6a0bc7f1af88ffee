"""Reconcile two tables that are expected to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from martkit.functions.labels import first_matching_label


def reconcile_tables(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is `missing`, `extra` or `changed` in `after`.

    Both tables must be unique on `keys`; comparisons are null-safe. The `before` and `after`
    structs hold each side's non-key columns, and are null if the key is absent from that side.
    """
    value_columns = [name for name in before.columns if name not in keys]

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("_key"), struct(*value_columns).alias(name)
        )

    joined = pack_columns(before, "before").join(
        pack_columns(after, "after"), "_key", "full"
    )
    difference = first_matching_label(
        {"missing": isnull("after"), "extra": isnull("before")}, "changed"
    )
    return joined.filter(~col("before").eqNullSafe(col("after"))).select(
        "_key.*", difference.alias("difference"), "before", "after"
    )


def reconcile_multisets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare tables without a key, returning each distinct row whose count differs.

    Both sides are counted in a single aggregation, which avoids join fan-out on duplicate rows.
    """
    is_before = col("_is_before")
    combined = before.withColumn("_is_before", lit(True)).unionByName(
        after.withColumn("_is_before", lit(False))
    )
    counts = combined.groupBy(*before.columns).agg(
        count_if(is_before).alias("before_count"),
        count_if(~is_before).alias("after_count"),
    )
    difference = first_matching_label(
        {"missing": col("before_count") > col("after_count")}, "extra"
    )
    return counts.filter(col("before_count") != col("after_count")).select(
        *before.columns, difference.alias("difference"), "before_count", "after_count"
    )
