"""Test approximation and ML jobs against exact results and held-out outcomes."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from martkit.plans import marts, quality, rfm
from martkit.plans.rfm.clusters import assign_clusters
from martkit.plans.rfm.metrics import RFM_METRIC_COLUMNS
from martkit.plans.rfm.repeat_purchase import predict_repeat
from martkit.sources.tables import read_table
from tests.awkward_shop import EdgeCaseShopGenerator
from tests.comparing import assert_rows, rows_of, run_sql

QUALIFYING_ORDERS_SQL = """shop_orders JOIN shoppers USING (customer_id)
    WHERE status = 'closed' AND amount >= 0 AND order_ts < '2025-01-01'"""


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lapsing_dir(shop):
    """Generate buyers who order at individual rates until they churn, plus edge-case orders."""
    rng = random.Random(5)
    purchases = []
    for customer_id in range(1500):
        day = rng.uniform(0, 600)
        mean_interval = rng.uniform(20, 120)
        churn_day = min(730, day + rng.expovariate(1 / 400))
        while day < churn_day:
            purchases.append((customer_id, datetime(2023, 1, 1) + timedelta(days=day)))
            day += rng.expovariate(1 / mean_interval)
    purchases += [
        (1500, datetime(1970, 1, 1)),
        (1500, datetime(2024, 8, 1)),
        (1, None),
        (None, None),
    ]
    purchases += [(0, ts) for _, ts in purchases[::2]]
    amounts = [0, -1, None, *range(5, 200)]
    orders = [
        {
            "customer_id": buyer,
            "order_ts": ts,
            "status": "closed",
            "amount": rng.choice(amounts),
        }
        for buyer, ts in purchases
    ]
    return shop(shoppers=[{"customer_id": n} for n in range(1501)], shop_orders=orders)


def query_exact_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_roc(scores, labels):
    scores, labels = np.array(scores, float), np.array(labels)
    negatives = np.sort(scores[~labels])
    mean_ranks = [
        np.searchsorted(negatives, scores[labels], side).mean()
        for side in ("left", "right")
    ]
    return np.mean(mean_ranks) / len(negatives)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    profile = rows_of(quality.approx_profile_columns(spark, data_dir))
    assert len(profile) == 11
    for column, row_count, null_count, estimate in profile:
        sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM sale_feed"
        )
        [(exact_row_count, non_null_count, distinct_count)] = query_exact_rows(
            sql, data_dir
        )
        assert (row_count, null_count) == (
            exact_row_count,
            exact_row_count - non_null_count,
        )
        assert is_close_count(estimate, distinct_count) and estimate <= non_null_count


def test_frequent_keys_are_reported_within_tolerance(spark, data_dir):
    profile = rows_of(quality.frequent_key_profile(spark, data_dir))
    for column in ("customer_id", "product_id", "sale_id"):
        counts = Counter(
            key
            for (key,) in query_exact_rows(f"SELECT {column} FROM sale_feed", data_dir)
        )
        half_percent = counts.total() / 200
        del counts[None]
        reported = {key: estimate for name, key, estimate in profile if name == column}
        assert {
            key for key, count in counts.items() if count >= 2 * half_percent
        } <= set(reported)
        for key, estimate in reported.items():
            assert counts[key] >= half_percent >= abs(estimate - counts[key])


def test_active_buyer_estimates_are_within_tolerance(spark, data_dir):
    buyers_by_day = {}
    sql = "SELECT order_ts::DATE, customer_id FROM shop_orders"
    for day, customer_id in query_exact_rows(sql, data_dir):
        if day and customer_id is not None:
            buyers_by_day.setdefault(day.toordinal(), []).append(customer_id)
    mart = rows_of(marts.approx_distinct_buyers_mart(spark, data_dir))
    assert [row[0].toordinal() for row in mart] == sorted(buyers_by_day)
    for day, order_count, *estimates in mart:
        assert order_count == len(buyers_by_day[day.toordinal()])
        for days, estimate in zip((1, 7, 30), estimates, strict=True):
            active = set().union(
                *[buyers_by_day.get(day.toordinal() - n, ()) for n in range(days)]
            )
            assert estimate >= 1 and is_close_count(estimate, len(active))


def test_rolling_windows_need_only_the_stored_sketches(
    spark, awkward_dir, empty_dir, location
):
    expected = rows_of(marts.approx_distinct_buyers_mart(spark, awkward_dir, location))
    actual = marts.approx_distinct_buyers_mart(
        spark, empty_dir, location, since=date(2040, 1, 1)
    )
    assert rows_of(actual) == expected


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT date_trunc('month', order_ts)::DATE, channel, list(amount ORDER BY amount)
             FROM shop_orders WHERE order_ts IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, channel): amounts
        for month, channel, amounts in query_exact_rows(sql, data_dir)
    }
    mart = rows_of(marts.approx_amount_quantiles(spark, data_dir))
    assert len(mart) == len(groups)
    for month, channel, count, *quantiles in mart:
        amounts = groups[month, channel]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for per_mille, value in zip((500, 900, 990), quantiles, strict=True):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert lower_rank * 1000 <= (per_mille + 5) * count
            assert upper_rank * 1000 >= (per_mille - 5) * count


def test_approx_rfm_scores_match_quintiles_within_tolerance(spark, data_dir, location):
    scored = rfm.approx_rfm_scores(spark, data_dir, location)
    metrics = rfm.rfm_metrics(spark, data_dir).drop("recency_days")
    assert rows_of(scored, *metrics.columns) == rows_of(metrics)
    assert spark.read.parquet(f"{location}/rfm_thresholds").count() == 12
    for metric, score_col in zip(
        metrics.columns[1:], ("r_score", "f_score", "m_score"), strict=True
    ):
        pairs, first_seen = rows_of(scored, metric, score_col), {}
        assert [score for _, score in pairs] == sorted(score for _, score in pairs)
        for index, (value, score) in enumerate(pairs):
            rank, expected = first_seen.setdefault(value, (index, score))
            quantile = Fraction(rank, len(pairs))
            tolerance = Fraction(1, 100)
            assert score == expected and 1 <= score <= 5
            assert (
                floor(5 * (quantile - tolerance))
                <= score - 1
                <= floor(5 * (quantile + tolerance))
            )


def test_clusters_are_compact_ordered_and_reproducible_from_saved_model(
    spark, data_dir, location
):
    clustered = rfm.rfm_clusters(spark, data_dir, location)
    sql = f"""SELECT customer_id, DATE '2024-12-31' - max(order_ts)::DATE, count(*), sum(amount)
              FROM {QUALIFYING_ORDERS_SQL} GROUP BY ALL"""
    assert_rows(clustered.drop("cluster"), query_exact_rows(sql, data_dir))

    rows = np.array(rows_of(clustered, *RFM_METRIC_COLUMNS, "cluster"), float)
    log_features = np.log1p(rows[:, :3])
    labels = rows[:, 3].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert squared_distances[range(len(points)), labels].sum() <= (points**2).sum() / 2

    model = spark.read.parquet(f"{location}/rfm_cluster_model")
    assert rows_of(assign_clusters(clustered.drop("cluster"), model)) == rows_of(
        clustered
    )


@pytest.mark.parametrize("data_dir", ["larger_dir", "lapsing_dir"], indirect=True)
def test_repeat_purchase_model_generalises_to_the_next_quarter(
    spark, data_dir, location
):
    def query_labelled_buyers(cutoff, end):
        sql = f"""
            SELECT customer_id, DATE '{cutoff}' - max(day) FILTER (known), count(*) FILTER (known),
                   sum(amount) FILTER (known), bool_or(NOT known AND day <= '{end}')
            FROM (SELECT *, order_ts::DATE AS day, day <= '{cutoff}' AS known FROM {QUALIFYING_ORDERS_SQL})
            GROUP BY ALL HAVING bool_or(known)"""
        return query_exact_rows(sql, data_dir)

    scored = rfm.repeat_purchase_model(spark, data_dir, location)
    assert_rows(
        scored.drop("probability"), query_labelled_buyers("2024-09-30", "2024-12-31")
    )
    recency, probs, labels = zip(
        *rows_of(scored, "recency_days", "probability", "bought_again")
    )
    aucs = area_under_roc(probs, labels), area_under_roc(np.negative(recency), labels)
    assert aucs[0] >= aucs[1] - 0.03
    training_rate = np.mean(
        [row[-1] for row in query_labelled_buyers("2024-06-30", "2024-09-30")]
    )
    assert abs(np.mean(probs) - training_rate) <= 0.1

    stored_metrics = spark.read.parquet(f"{location}/repeat_purchase_quality").first()
    assert (stored_metrics.model_auc, stored_metrics.recency_auc) == pytest.approx(aucs)
    model = spark.read.parquet(f"{location}/repeat_purchase_model")
    assert rows_of(predict_repeat(scored, model)) == rows_of(scored)


def test_future_orders_do_not_leak_into_repeat_purchase_model(spark, awkward_dir, shop):
    tables = EdgeCaseShopGenerator(seed=1).tables()
    tables["shop_orders"] = [
        order
        for order in tables["shop_orders"]
        if order["order_ts"] and order["order_ts"].date() <= date(2024, 9, 30)
    ]
    with_future_orders, without_future_orders = (
        rows_of(rfm.repeat_purchase_model(spark, input_dir).drop("bought_again"))
        for input_dir in (awkward_dir, shop(**tables))
    )
    assert with_future_orders == without_future_orders


def test_every_rule_type_is_suggested_for_the_sale_feed(spark, larger_dir):
    rules = quality.suggest_quality_rules(spark, larger_dir).filter("verdict = 'adopt'")
    conditions = {(row.column_name, row.rule): row.condition for row in rules.collect()}
    for expected in (
        ("record_id", "required"),
        ("sold_at", "null_rate"),
        ("amount", "range"),
    ):
        assert expected in conditions
    assert conditions["status", "allowed_values"] == "status IN ('refunded', 'shipped')"
    assert "'9.9'" in conditions["amount", "format"]
    assert ("sale_id", "range") not in conditions


def test_suggested_rule_violation_counts_match_their_conditions(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "sale_feed")
    rules = quality.suggest_quality_rules(spark, awkward_dir).collect()
    is_past = "batch_date < DATE '2024-12-01'"
    results = feed.selectExpr(is_past, *[rule.condition for rule in rules]).collect()
    assert rules
    for index, rule in enumerate(rules, start=1):
        violations = Counter(row[0] for row in results if row[index] is False)
        assert (rule.past_violations, rule.trial_violations) == (
            violations[True],
            violations[False],
        )
        assert rule.past_rows + rule.trial_rows == len(results)


@pytest.mark.parametrize(
    "job",
    [
        quality.frequent_key_profile,
        quality.suggest_quality_rules,
        marts.approx_amount_quantiles,
        marts.approx_distinct_buyers_mart,
        rfm.approx_rfm_scores,
        rfm.rfm_clusters,
        rfm.repeat_purchase_model,
    ],
)
def test_empty_input_produces_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("job", [rfm.rfm_clusters, rfm.repeat_purchase_model])
def test_models_handle_a_single_buyer(spark, shop, job):
    order = {
        "customer_id": 1,
        "order_ts": datetime(2024, 1, 1),
        "status": "closed",
        "amount": 5,
    }
    data_dir = shop(shoppers=[{"customer_id": 1}], shop_orders=[order])
    [row] = rows_of(job(spark, data_dir))
    assert 0 <= row[4] <= 1
