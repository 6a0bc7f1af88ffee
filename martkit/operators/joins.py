"""Equi-joins that handle skewed join keys.

Spark broadcasts a side if it is small enough; otherwise it shuffles and relies on adaptive query
execution (AQE) to split skewed partitions. Where skew is expected, `skewed_lookup` salts hot keys
regardless of session settings. Broadcast hints are used only for hot keys and their dimension rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martkit.session import materialize

# A key is hot if it has more than 1/MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 4_096
_SAMPLE_FRACTION = 0.01

# A broadcast hash table with this many ids takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def hint_merge_join_if_large(keys_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to the materialized `keys_df` if it is too large to broadcast.

    Spark estimates size from compressed files, so it could broadcast tens of millions of ids as a
    hash table that every task holds in full and cannot spill. The row count is used instead.
    """
    return keys_df.hint("merge") if keys_df.count() > MAX_BROADCAST_KEYS else keys_df


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `groups`, which is unique on `keys`, using null-safe equality.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    shuffle, which prevents AQE from splitting skewed partitions. Joining on a struct gives each
    side its own shuffle. Materialize the aggregate first if it is likely to be small: otherwise
    Spark estimates its size from its input and shuffles `rows` before the actual size is known.
    """
    value_columns = [name for name in groups.columns if name not in keys]
    keyed_df = groups.select(struct(*keys).alias("_group"), *value_columns)
    return rows.join(keyed_df, struct(*keys) == col("_group"), how).drop("_group")


def dimension_lookup(
    fact: DataFrame,
    dimension: DataFrame,
    on: str,
    columns: Sequence[str] = (),
    found: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Enrich `fact` with `columns` from a dimension that is unique on `on`.

    The default left join preserves the row count. `found` names a flag column that distinguishes
    an unmatched key from a match with null attributes.
    """
    lookup_df = dimension.select(on, *columns)
    if found is None:
        return fact.join(lookup_df, on, how).select(*fact.columns, *columns)
    joined = fact.join(lookup_df.withColumn(found, lit(True)), on, how)
    return joined.select(*fact.columns, *columns, isnotnull(found).alias(found))


def skewed_lookup(
    fact: DataFrame, dimension: DataFrame, on: str, columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Like `dimension_lookup`, but salt hot keys by `salt_by` to distribute them across tasks.

    Null and unmatched keys can also be hot. Detecting hot keys costs one extra scan of the `on`
    column. Detection uses sampling, which affects partitioning but not the result.
    """
    sample = fact.select(on).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(on).agg(count("*").alias("_n"))
    is_hot = col("_n") > counts.select(F.sum("_n") / MAX_HOT_KEYS).scalar()
    hot_keys = materialize(counts.filter(is_hot).select(on), f"hot-{on}")
    lookup_df = dimension.select(on, *columns).filter(isnotnull(on))
    hot_matches = lookup_df.join(broadcast(hot_keys), on, "left_semi")
    return join_with_hot_keys(
        fact, lookup_df, hot_keys.join(broadcast(hot_matches), on, "left"), on, salt_by
    )


def join_with_hot_keys(
    rows: DataFrame, groups: DataFrame, hot_groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join `rows` to `groups`, which is unique on `key`, using null-safe equality.

    `hot_groups` has the same columns for at most MAX_HOT_KEYS keys and is broadcast. Rows that
    match it are salted by `salt_by` so they do not skew the join for the remaining keys.
    """
    value_columns = [name for name in groups.columns if name != key]

    def salted_key(salt: Column) -> Column:
        return struct(key, salt.cast("bigint").alias("salt"))

    def join_salted(
        left: DataFrame, salt: Column, right: DataFrame, name: str
    ) -> DataFrame:
        keyed_df = right.select(
            salted_key(lit(0)).alias("_address"), struct(*value_columns).alias(name)
        )
        return left.join(keyed_df, salted_key(salt) == col("_address"), "left").drop(
            "_address"
        )

    joined = join_salted(rows, lit(0), broadcast(hot_groups), "_hot")
    salt = when(isnull("_hot"), 0).otherwise(xxhash64(salt_by))
    joined = join_salted(
        joined.withColumn("_salt", salt), col("_salt"), groups, "_other"
    )
    matched = coalesce("_hot", "_other")
    return joined.select(
        *rows.columns, *[matched[name].alias(name) for name in value_columns]
    )


def salted_lookup(
    fact: DataFrame, dimension: DataFrame, on: str, columns: Sequence[str], salts: int
) -> DataFrame:
    """Like `dimension_lookup`, but salted for stateful streams, where AQE cannot handle skew.

    Each dimension row is replicated `salts` times, and fact rows are hashed across the replicas.
    """
    salted_dim = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    salted_dim = materialize(
        salted_dim.select(on, "_salt", *columns), "salted-dimension"
    )
    salted_fact = fact.withColumn("_salt", pmod(F.hash(*fact.columns), lit(salts)))
    return salted_fact.join(salted_dim, [on, "_salt"], "left").select(
        *fact.columns, *columns
    )


def find_missing_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Materialize and return the distinct non-null values of `key` missing from `parent`.

    The result is usually much smaller than the parent. Materializing exposes its actual size, so
    Spark can broadcast it and flag orphans without shuffling `rows`.
    """
    child_keys = rows.select(key).filter(isnotnull(key)).distinct()
    return materialize(
        child_keys.join(parent.select(key), key, "left_anti"), f"unknown-{key}"
    )


def filter_by_key_range(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored `table` to the range between the min and max `key` in `keys_df`.

    The predicate is pushed down to the scan. When keys increase over time, this lets the Parquet
    reader skip most historical data.
    """
    min_key, max_key = (
        keys_df.select(agg_func(key)).scalar() for agg_func in (F.min, F.max)
    )
    return table.filter(col(key).between(min_key, max_key))


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored `table` to rows whose `key` appears in `keys_df`."""
    distinct_keys = keys_df.select(key).distinct()
    return (
        filter_by_key_range(table, keys_df, key)
        .join(distinct_keys, key, "left_semi")
        .select(*table.columns)
    )


def replace_groups(
    current: DataFrame | None, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `rows` plus the rows of `current` whose `keys` do not appear in `rows`."""
    if current is None:
        return rows
    return rows.unionByName(
        join_groups(current, rows.select(*keys).distinct(), keys, "left_anti")
    )
