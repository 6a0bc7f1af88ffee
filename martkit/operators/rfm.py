"""Recency, frequency and monetary value (RFM) of customers.

`orders` holds pre-filtered (customer_id, order_date, amount) rows. The as-of date is always
passed as an argument; nothing here depends on the current date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    when,
)

from martkit.functions.labels import first_matching_label
from martkit.functions.money import MONEY_TOTAL, money_sum, zero_if_null
from martkit.operators.ranking import ntile_scores

# Maps each score column to the metric it ranks; a higher metric gets a higher score.
SCORES = {
    "r_score": "last_order_date",
    "f_score": "order_count",
    "m_score": "total_spend",
}
BUCKETS = 5

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_THRESHOLD_ACCURACY = 2_000


def aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Return the last order date, order count and total spend for each customer with orders."""
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("order_count"),
        money_sum("amount").alias("total_spend"),
    )


def rfm_metrics(
    customers: DataFrame, orders: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Compute RFM metrics per customer from orders dated `since` through `as_of`.

    Customers without orders get a null last order date and recency, and zero count and spend.
    Orders are aggregated before the join to avoid skew from high-volume customers.
    """
    period_orders = orders.filter(col("order_date") <= as_of)
    if since is not None:
        period_orders = period_orders.filter(col("order_date") >= since)
    return rfm_metrics_from_totals(
        customers, aggregate_customer_totals(period_orders), as_of
    )


def rfm_metrics_from_totals(
    customers: DataFrame, totals: DataFrame, as_of: date
) -> DataFrame:
    """Compute `rfm_metrics` from the output of `aggregate_customer_totals` on qualifying orders."""
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        "last_order_date",
        datediff(lit(as_of), "last_order_date").alias("recency_days"),
        zero_if_null("order_count").alias("order_count"),
        zero_if_null("total_spend").cast(MONEY_TOTAL).alias("total_spend"),
    )


def rfm_scores(
    metrics: DataFrame, by: Sequence[str] = (), num_buckets: int = BUCKETS
) -> DataFrame:
    """Add the R, F and M scores and `rfm_code`, ranking globally or within each `by` group.

    Buckets are equal-sized, so ties can span adjacent buckets; the lower customer id then gets the
    lower score. `metrics` is read several times and should be materialized.
    """
    scored = ntile_scores(metrics, SCORES, "customer_id", num_buckets, by)
    return scored.withColumn("rfm_code", concat_ws("-", *SCORES))


def segment_name() -> Column:
    """Return the marketing segment based on five-bucket recency and frequency scores.

    Customers without orders are spread over the low buckets by id, so their scores are ignored.
    """
    recency = col("r_score")
    frequency = col("f_score")
    segments = {
        "never_bought": col("order_count") == 0,
        "champion": (recency >= 4) & (frequency >= 4),
        "loyal": (recency >= 3) & (frequency >= 3),
        "promising": recency >= 3,
        "at_risk": frequency >= 3,
        "dormant": frequency < 3,
    }
    return first_matching_label(segments)


def score_thresholds(metrics: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Return (score_name, score, above) rows; a metric exceeding `above` gets at least that score.

    Thresholds are approximate quantiles computed in one scan. Dates are expressed as days since
    the Unix epoch, with negative infinity for customers without orders.
    """
    # Subtract an epsilon so floating-point error can't push a rank past an exact boundary.
    probabilities = [bucket / num_buckets - 1e-12 for bucket in range(1, num_buckets)]
    quantiles = metrics.agg(
        *[
            percentile_approx(value, probabilities, _THRESHOLD_ACCURACY).alias(name)
            for name, value in _metrics_as_numbers().items()
        ]
    )
    return (
        quantiles.unpivot([], list(SCORES), "score_name", "thresholds")
        .select("score_name", posexplode("thresholds").alias("place", "above"))
        .select("score_name", (col("place") + 2).alias("score"), "above")
    )


def score_by_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Score customers by stored thresholds, without a shuffle. Equal metrics get equal scores."""
    values = _metrics_as_numbers()
    scores = dict.fromkeys(SCORES, lit(1))
    for name, score, threshold in sorted(
        thresholds.select("score_name", "score", "above").collect()
    ):
        scores[name] = when(values[name] > threshold, score).otherwise(scores[name])
    return metrics.withColumns(scores)


def _metrics_as_numbers() -> dict[str, Column]:
    last_order_day = unix_date("last_order_date").cast("double")
    return {
        "r_score": coalesce(last_order_day, lit(float("-inf"))),
        "f_score": col("order_count").cast("double"),
        "m_score": col("total_spend").cast("double"),
    }
