"""Merge-on-read patches: row-level changes stored alongside a table and applied at read time.

A patch has one row per changed key, containing the table's columns, the row's new partition
(null for a delete) and its previous partition (null for an insert).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

ENTERS = "_enters"
LEAVES = "_leaves"
NUMBER = "_patch_no"
PATCH_COLUMNS = f"{ENTERS} string, {LEAVES} string, {NUMBER} bigint"

# Partition name used for an unpartitioned table.
WHOLE_TABLE_PARTITION = "all"


def compute_patch(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Diff two versions of rows in an unpartitioned table into a patch, omitting unchanged rows."""
    value_columns = [name for name in before_df.columns if name != key]
    old_df = before_df.select(key, struct(*value_columns).alias("_old"))
    new_df = after_df.select(key, struct(*value_columns).alias("_new"))
    changed_df = old_df.join(new_df, key, "full").filter(
        ~col("_old").eqNullSafe(col("_new"))
    )
    return changed_df.select(
        key,
        "_new.*",
        when(isnotnull("_new"), WHOLE_TABLE_PARTITION).alias(ENTERS),
        when(isnotnull("_old"), WHOLE_TABLE_PARTITION).alias(LEAVES),
    )


def apply_patches(
    base_df: DataFrame,
    patches_df: DataFrame,
    key: str,
    parts: Collection[str],
    has_multiple_patches: bool,
) -> DataFrame:
    """Merge patches into the base rows of partitions `parts`, using the latest change per key."""
    superseded_keys_df = patches_df.filter(isnotnull(LEAVES)).select(key)
    if has_multiple_patches:
        latest_row = max_by(struct(*base_df.columns, ENTERS), NUMBER).alias("_row")
        patches_df = patches_df.groupBy(key).agg(latest_row).select("_row.*")
    upserts_df = patches_df.filter(col(ENTERS).isin(sorted(parts))).select(
        *base_df.columns
    )
    return upserts_df.unionByName(base_df.join(superseded_keys_df, key, "left_anti"))
