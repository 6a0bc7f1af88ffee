"""Profile a table's columns, keys and formats. Each profile pre-aggregates before shuffling."""

from collections.abc import Callable, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from martkit.functions.money import zero_if_null
from martkit.functions.text import shape_of
from martkit.operators.joins import join_groups
from martkit.session import materialize

# HLL sketches with 2**14 registers use at most 16 kB and have a standard error of 0.8%.
SKETCH_BITS = 14
_MERGE_BUCKETS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max as strings."""

    def build_stats(name: str) -> list[Column]:
        data_type = df.schema[name].dataType
        return [
            *_counts(name),
            _as_text(F.min(name), data_type).alias("min_value"),
            _as_text(F.max(name), data_type).alias("max_value"),
        ]

    # Computed separately: string min/max would turn this hash aggregate into a sort aggregate.
    distinct = _aggregate_per_column(
        df, lambda name: [count_distinct(name).alias("distinct_count")]
    )
    count_columns = ("row_count", "null_count", "distinct_count")
    profile = _aggregate_per_column(df, build_stats).join(distinct, "column_name")
    return profile.select("column_name", *count_columns, "min_value", "max_value")


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count in one scan."""

    def build_stats(name: str) -> list[Column]:
        # Hash first to support all data types and empty strings, which the sketch would skip.
        hashed = when(isnotnull(name), xxhash64(name))
        return [*_counts(name), hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch")]

    def merge_stats(name: str) -> list[Column]:
        row_count = F.sum(col(name)["row_count"])
        null_count = F.sum(col(name)["null_count"])
        estimate = hll_sketch_estimate(hll_union_agg(col(name)["sketch"]))
        return [
            zero_if_null(row_count).alias("row_count"),
            zero_if_null(null_count).alias("null_count"),
            least(estimate, row_count - null_count).alias("distinct_estimate"),
        ]

    return _aggregate_per_column(_aggregate_per_bucket(df, build_stats), merge_stats)


def frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return each column's non-null values estimated to occur in at least `min_share` of rows.

    A single scan builds a fixed-size sketch per column. The estimation error is below a tenth of
    `min_share` times the row count. All columns must have the same type.
    """
    num_candidates = int(1 / min_share) + 2
    max_tracked = lit(40 * num_candidates)

    def build_stats(name: str) -> list[Column]:
        sketch = call_function("approx_top_k_accumulate", col(name), max_tracked)
        return [*_counts(name), sketch.alias("sketch")]

    merged_sketch = call_function(
        "approx_top_k_combine", col("figures.sketch"), max_tracked
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(num_candidates))
    return (
        _aggregate_per_bucket(df, build_stats)
        .unpivot([], df.columns, "column_name", "figures")
        .groupBy("column_name")
        .agg(
            F.sum("figures.row_count").alias("row_count"), merged_sketch.alias("sketch")
        )
        .select(
            "column_name", "row_count", inline(top_k).alias("key_value", "row_estimate")
        )
        .filter(
            isnotnull("key_value")
            & (col("row_estimate") >= col("row_count") * min_share)
        )
        .drop("row_count")
    )


def format_profile(df: DataFrame, columns: Sequence[str], seen_at: str) -> DataFrame:
    """Return the row count, earliest `seen_at` and minimum value per string column and format."""
    value_counts = (
        df.unpivot([seen_at], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"), F.min(seen_at).alias("first_seen"))
    )
    return value_counts.groupBy("column_name", shape_of("value").alias("shape")).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_seen").alias("first_seen"),
        F.min("value").alias("example"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, flagged as `conflicting` if their rows are not all identical."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        row_counts.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            (F.sum("_copies") - 1).alias("surplus_rows"),
            count("*").alias("distinct_rows"),
            (count("*") > 1).alias("conflicting"),
        )
        .filter(col("row_count") > 1)
    )


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of `key` missing from `parent`, with their row counts."""
    key_counts = (
        child.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent.select(key), key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def dependency_profile(df: DataFrame) -> DataFrame:
    """Measure functional dependency violations for each ordered pair of columns.

    `violating_rows` is the minimum number of rows to remove for the dependency to hold. Null counts
    as a value. Identical rows are aggregated first, and each column pair is counted once for both
    directions.
    """
    columns = df.columns

    def make_pair(left: Column | int, right: Column | int, **values: Column) -> Column:
        fields = {"left": lit(left), "right": lit(right), **values}
        return struct(*[value.alias(name) for name, value in fields.items()])

    unordered_pairs = [
        make_pair(
            left, right, left_value=col(columns[left]), right_value=col(columns[right])
        )
        for left, right in combinations(range(len(columns)), 2)
    ]
    ordered_pairs = array(
        make_pair(col("left"), col("right"), value=col("left_value")),
        make_pair(col("right"), col("left"), value=col("right_value")),
    )
    violations_per_value = (
        df.groupBy(*columns)
        .agg(count("*").alias("_rows"))
        .withColumns({name: col(name).cast("string") for name in columns})
        .select(inline(array(*unordered_pairs)), "_rows")
        .groupBy("left", "right", "left_value", "right_value")
        .agg(F.sum("_rows").alias("_rows"))
        .select(inline(ordered_pairs), "_rows")
        .groupBy("left", "right", "value")
        .agg((F.sum("_rows") - F.max("_rows")).alias("violating"))
    )
    # Add placeholder rows so every pair is reported even if the table is empty.
    all_pairs = array(
        *[make_pair(*indices) for indices in permutations(range(len(columns)), 2)]
    )
    placeholders = df.sparkSession.range(1).select(inline(all_pairs))
    return (
        violations_per_value.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            get(lit(columns), "left").alias("determinant"),
            get(lit(columns), "right").alias("dependent"),
        )
        .agg(
            count("violating").alias("determinant_values"),
            count_if(col("violating") > 0).alias("conflicting_values"),
            zero_if_null(F.sum("violating")).alias("violating_rows"),
        )
        .withColumn("holds", col("violating_rows") == 0)
    )


def dependency_violations(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Return rows whose `dependent` is not the majority value for their non-null `determinant`.

    The majority value, returned as `usual`, must occur in more than half of the determinant's rows.
    Groups without a majority are not reported, as there is no value to correct them to.
    """
    counts = df.filter(isnotnull(determinant)).groupBy(determinant, dependent).count()
    majority = when(F.max("count") * 2 > F.sum("count"), max_by(dependent, "count"))
    majority_df = (
        counts.groupBy(determinant)
        .agg(majority.alias("usual"))
        .filter(isnotnull("usual"))
    )
    joined = join_groups(df, materialize(majority_df, "usual-values"), [determinant])
    return joined.filter(~col(dependent).eqNullSafe(col("usual")))


def _aggregate_per_column(
    df: DataFrame, build_stats: Callable[[str], list[Column]]
) -> DataFrame:
    """Aggregate all columns in one pass and return one row of statistics per column."""
    records = [
        struct(lit(name).alias("column_name"), *build_stats(name))
        for name in df.columns
    ]
    return df.agg(array(*records).alias("columns")).select(inline_outer("columns"))


def _aggregate_per_bucket(
    df: DataFrame, build_stats: Callable[[str], list[Column]]
) -> DataFrame:
    """Compute partial column statistics over a fixed number of buckets of input partitions.

    A global aggregate would send every partition's sketches to a single task.
    """
    bucket = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    column_stats = [struct(*build_stats(name)).alias(name) for name in df.columns]
    return (
        df.withColumn("_share", bucket)
        .groupBy("_share")
        .agg(*column_stats)
        .drop("_share")
    )


def _counts(name: str) -> list[Column]:
    return [count("*").alias("row_count"), count_if(isnull(name)).alias("null_count")]


def _as_text(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    is_timestamp = isinstance(data_type, (TimestampType, TimestampNTZType))
    return substring_index(text, ".", 1) if is_timestamp else text
