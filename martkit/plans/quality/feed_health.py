"""Monitor the volume, freshness and amount distribution of the sale feed's daily batches.

Each job first aggregates the feed to a few rows per date. Rows that share a `record_id` are
duplicates, so counting distinct record ids within any grouping counts each record once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    ln,
    median,
    sequence,
    to_date,
    when,
)

from martkit.functions.dates import dates_after
from martkit.functions.labels import first_matching_label
from martkit.functions.money import zero_if_null
from martkit.functions.parsing import parse_amount
from martkit.session import materialize
from martkit.sources.tables import read_table

BASELINE_DAYS = 7
# Batch volume thresholds, as multiples of the baseline's median row count.
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5
# Amount bin edges, and the population stability index (PSI) above which drift is flagged.
AMOUNT_BIN_EDGES = (15, 30, 60, 200)
DRIFT_THRESHOLD = 0.25


def batch_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, truncated or duplicated batches against the prior week's median row count."""
    sizes = (
        read_table(spark, data_dir, "sale_feed")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("record_id").alias("record_count"),
        )
    )
    sizes = materialize(sizes, "batch-sizes")
    calendar = sizes.select(
        sequence(F.min("batch_date"), F.max("batch_date")).alias("dates")
    )
    daily_counts = calendar.select(explode("dates").alias("batch_date")).join(
        sizes, "batch_date", "left"
    )
    daily_counts = daily_counts.fillna(0)
    baselines = (
        _expand_to_baseline_windows(daily_counts)
        .groupBy("batch_date")
        .agg(when(F.count("*") == BASELINE_DAYS, median("row_count")).alias("baseline"))
    )
    row_count = col("row_count")
    baseline = col("baseline")
    verdicts = {
        "missing": row_count == 0,
        "no_baseline": baseline.isNull(),
        "low": row_count < baseline * LOW_VOLUME,
        "high": row_count > baseline * HIGH_VOLUME,
    }
    return daily_counts.join(baselines, "batch_date", "left").select(
        *daily_counts.columns,
        baseline.cast("bigint"),
        first_matching_label(verdicts, "ok").alias("verdict"),
    )


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's arrival lag and the number of distinct sale dates it contains."""
    lag, record_count = col("lag"), col("records")
    counts_by_lag = (
        read_table(spark, data_dir, "sale_feed")
        .groupBy("batch_date", datediff("batch_date", to_date("sold_at")).alias("lag"))
        .agg(count_distinct("record_id").alias("records"))
    )
    non_future_count = F.sum(when(lag >= 0, record_count))
    window = Window.partitionBy("batch_date")
    reaches_p95 = (
        non_future_count.over(window.orderBy("lag")) * 100
        >= non_future_count.over(window) * 95
    )
    lag_buckets = {
        "undated": lag.isNull(),
        "future": lag < 0,
        "same_day": lag == 0,
        "within_week": lag.between(1, 7),
        "older": lag > 7,
    }
    return (
        counts_by_lag.withColumn("covers_most", reaches_p95)
        .groupBy("batch_date")
        .agg(
            F.sum(record_count).alias("record_count"),
            *[
                zero_if_null(F.sum(when(cond, record_count))).alias(name)
                for name, cond in lag_buckets.items()
            ],
            F.min(when(col("covers_most"), lag)).alias("p95_lag"),
            F.count(lag).alias("dates_touched"),
        )
    )


def amount_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose amount distribution has drifted from the prior week's.

    Drift is measured by the population stability index (PSI) over fixed bins, with add-one
    smoothing so that the logarithm is defined for empty bins.
    """
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    bin_index = sum(
        (parse_amount("amount") >= edge).cast("int") for edge in AMOUNT_BIN_EDGES
    )
    counts = (
        read_table(spark, data_dir, "sale_feed")
        .groupBy("batch_date", bin_index.alias("bin"))
        .agg(count_distinct("record_id").alias("records"))
    )
    counts = materialize(counts, "amount-bins").filter(isnotnull("bin"))

    def compute_distribution(
        df: DataFrame, count_column: str, proportions_column: str
    ) -> DataFrame:
        bin_counts = [
            zero_if_null(F.sum(when(col("bin") == n, col("records")))) for n in bins
        ]
        smoothed = [
            (count + 1) / (F.sum("records") + len(bins)) for count in bin_counts
        ]
        return df.groupBy("batch_date").agg(
            F.sum("records").alias(count_column),
            array(*smoothed).alias(proportions_column),
        )

    p, q = col("p"), col("q")
    psi = sum((p[n] - q[n]) * ln(p[n] / q[n]) for n in bins)
    return (
        compute_distribution(counts, "record_count", "p")
        .join(
            compute_distribution(
                _expand_to_baseline_windows(counts), "baseline_count", "q"
            ),
            "batch_date",
            "left",
        )
        .select(
            "batch_date",
            "record_count",
            zero_if_null("baseline_count").alias("baseline_count"),
            psi.alias("psi"),
            (psi > DRIFT_THRESHOLD).alias("drifted"),
        )
    )


def _expand_to_baseline_windows(daily_counts: DataFrame) -> DataFrame:
    """Explode each row into one row per later batch date whose baseline window includes it."""
    return daily_counts.withColumn(
        "batch_date", explode(dates_after("batch_date", 1, BASELINE_DAYS))
    )
