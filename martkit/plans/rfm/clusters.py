"""Behavioural customer segmentation with k-means, as an alternative to fixed RFM score cells."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    inline,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martkit.plans.rfm.metrics import RFM_METRIC_COLUMNS, rfm_metrics
from martkit.plans.shop import YEAR_END, table_path
from martkit.session import materialize
from martkit.sources.parquet import write_table

# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = (1, 2, 3, 4, 5)

_log = logging.getLogger(__name__)
_MODEL_SCHEMA = "array<struct<cluster int, centre array<double>, means array<double>, spreads array<double>>>"

Point = Sequence[float]


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = YEAR_END,
    clusters: int = 5,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend; cluster 1 has the lowest spend.

    Writes the scaling parameters and centres to `rfm_cluster_model` for use by `assign_clusters`.
    """
    buyers = rfm_metrics(spark, data_dir, as_of).filter(isnotnull("last_order_date"))
    buyers = materialize(buyers.select("customer_id", *RFM_METRIC_COLUMNS), "buyers")
    path = table_path(spark, output_dir, "rfm_cluster_model")
    return assign_clusters(buyers, write_table(fit_clusters(buyers, clusters), path))


def fit_clusters(buyers: DataFrame, clusters: int) -> DataFrame:
    """Fit k-means and return one row per cluster with its centre and the scaling parameters."""
    means, stddevs = buyers.agg(
        array(*map(avg, _log_transform_features())),
        array(*map(stddev_pop, _log_transform_features())),
    ).first()
    centres = []
    if None not in means:
        scaled_features = _standardise_features(means, stddevs)
        features_df = buyers.select(
            array_to_vector(array(*scaled_features)).alias("features"),
            scaled_features[RFM_METRIC_COLUMNS.index("total_spend")].alias("spend"),
        )
        centres = _get_centres_sorted_by_spend(features_df, clusters)
    rows = [
        struct(lit(cluster_id), lit(centre), lit(means), lit(stddevs))
        for cluster_id, centre in enumerate(centres, start=1)
    ]
    return buyers.sparkSession.range(1).select(inline(array(*rows).cast(_MODEL_SCHEMA)))


def assign_clusters(buyers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each buyer to the `cluster` with the nearest centre, without a shuffle."""
    distances = []
    for row in model.collect():
        scaled_features = _standardise_features(row.means, row.spreads)
        sq_dist = sum(
            (value - centre) ** 2 for value, centre in zip(scaled_features, row.centre)
        )
        distances.append(
            struct(sq_dist.alias("distance"), lit(row.cluster).alias("cluster"))
        )
    nearest_cluster = (
        array_min(array(*distances))["cluster"] if distances else lit(None)
    )
    return buyers.withColumn("cluster", nearest_cluster.cast("int"))


def _log_transform_features() -> list[Column]:
    """Apply ln(1 + x) to each RFM metric so that outliers do not dominate the distances."""
    return [log1p(col(name).cast("double")) for name in RFM_METRIC_COLUMNS]


def _standardise_features(means: Point, stddevs: Point) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(_log_transform_features(), means, stddevs)
    ]


def _get_centres_sorted_by_spend(df: DataFrame, clusters: int) -> list[Point]:
    """Fit k-means and return the centres of non-empty clusters by ascending mean spend."""
    for seed in SEEDS:
        model = KMeans(k=clusters, seed=seed, maxIter=30, tol=0.01, solver="row").fit(
            df
        )
        avg_spend = dict(
            model.transform(df).groupBy("prediction").agg(avg("spend")).collect()
        )
        if len(avg_spend) == clusters:
            break
    else:
        distinct_count = df.select("features").distinct().count()
        _log.warning(
            "only %d of %d clusters formed from %d points",
            len(avg_spend),
            clusters,
            distinct_count,
        )
    centres = model.clusterCenters()
    return [
        centres[cluster_id].tolist()
        for cluster_id in sorted(avg_spend, key=avg_spend.get)
    ]
