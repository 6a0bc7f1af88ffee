"""Sliced windows must match native Spark windows regardless of slice boundaries."""

import random
import re
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    cume_dist,
    dense_rank,
    lag,
    last_value,
    lead,
    nth_value,
    ntile,
    percent_rank,
    rank,
    row_number,
    to_date,
    unix_date,
)

from martkit.operators import windows
from martkit.operators.ranking import exact_quantiles, ntile_scores, window_rank
from martkit.operators.slices import MAX_SLICES, SLICE, entire, slice_groups, so_far
from tests.comparing import assert_rows, get_physical_plan, rows_of, table

pytestmark = pytest.mark.usefixtures("tiny_slices")
parametrize_partition_by = pytest.mark.parametrize(
    "partition_by", [["owner"], []], ids=["grouped", "whole"]
)


@pytest.fixture(
    scope="module", params=[70, 600], ids=["slices of two", "longer slices"]
)
def events(spark, request):
    """Return events with two hot owner keys (one null), plus ties and nulls in time and value."""
    choice = random.Random(request.param).choice
    times = [None, *[datetime(2024, 1, 1) + timedelta(hours=9 * n) for n in range(60)]]
    rows = [
        (
            n,
            choice([1, 1, 1, None, None, n % 9]),
            choice(times),
            choice([5, 5, 5, 5, None, n % 7, -n]),
        )
        for n in range(request.param)
    ]
    return table(spark, "id int, owner int, at timestamp_ntz, value int", rows)


@parametrize_partition_by
def test_window_columns_match_native_windows(events, partition_by):
    window = Window.partitionBy(*partition_by).orderBy("at", "id")
    by_day = Window.partitionBy(*partition_by).orderBy(unix_date(to_date("at")))
    pairs = [
        (windows.lag("value", 5), lag("value", 5).over(window)),
        (windows.lead("id", 3), lead("id", 3).over(window)),
        (windows.nth_value("id", 4), nth_value("id", 4).over(entire(window))),
        (windows.last_value("value"), last_value("value").over(entire(window))),
        (windows.moving(avg("value"), 3), avg("value").over(window.rowsBetween(-2, 0))),
        (windows.row_number(), row_number().over(window)),
        (windows.running("sum", "value"), F.sum("value").over(so_far(window))),
        (windows.running("min", "value"), F.min("value").over(so_far(window))),
        (windows.total("max", "id"), F.max("id").over(entire(window))),
        (
            windows.trailing("sum", "value", "at", 3),
            F.sum("value").over(by_day.rangeBetween(-2, 0)),
        ),
    ]
    specs = {f"c{n}": spec for n, (spec, _) in enumerate(pairs)}
    actual = windows.window_columns(events, partition_by, ["at", "id"], specs)
    assert_rows(actual, rows_of(events.select("*", *[native for _, native in pairs])))


@parametrize_partition_by
def test_ranks_match_native_ranks_when_ties_span_slices(events, partition_by):
    by_value = Window.partitionBy(*partition_by).orderBy(-col("value"))
    native = {
        "row_number": row_number().over(by_value.orderBy(-col("value"), "id")),
        "rank": rank().over(by_value),
        "dense_rank": dense_rank().over(by_value),
        "percent_rank": percent_rank().over(by_value),
        "cume_dist": cume_dist().over(by_value),
    }
    rank_columns = {name: name for name in native}
    actual = window_rank(events, partition_by, [-col("value")], ["id"], rank_columns)
    assert_rows(actual, rows_of(events.withColumns(native)))


@parametrize_partition_by
def test_scores_match_native_ntile(events, partition_by):
    scores = {"by_time": "at", "by_value": "value"}
    native = {
        name: ntile(7).over(Window.partitionBy(*partition_by).orderBy(column, "id"))
        for name, column in scores.items()
    }
    actual = ntile_scores(events, scores, "id", 7, partition_by)
    assert_rows(actual, rows_of(events.withColumns(native)))


@pytest.mark.parametrize("buckets", [1, 5])
def test_scores_match_native_ntile_for_small_groups(spark, buckets):
    df = table(
        spark, "size int, id int", [(n, i) for n in range(1, 18) for i in range(n)]
    )
    df = df.withColumn("value", -col("id"))
    native = ntile(buckets).over(Window.partitionBy("size").orderBy("value"))
    actual = ntile_scores(df, {"score": "value"}, "id", buckets, ["size"])
    assert_rows(actual, rows_of(df.withColumn("score", native)))


def test_exact_quantiles_use_nearest_rank(events):
    values_by_owner = {}
    for owner, value in rows_of(events.dropna(subset="value"), "owner", "value"):
        values_by_owner.setdefault(owner, []).append(value)
    quantiles = {"low": Fraction(1, 10), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            owner,
            len(values),
            *[values[ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
        for owner, values in values_by_owner.items()
    ]
    assert_rows(exact_quantiles(events, ["owner"], "value", quantiles), expected)


def test_only_skewed_groups_are_split_into_balanced_ordered_slices(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS owner", "0 AS tie"
    )
    sliced = slice_groups(df, ["owner"], ["tie", "id"]).rows
    stats = rows_of(
        sliced.groupBy("owner", SLICE).agg(count("*"), F.min("id"), F.max("id"))
    )
    hot_key_stats = [row[2:] for row in stats if row[0] == -1]
    assert max(size for size, _, _ in hot_key_stats) < 30_000 / 8
    assert all(
        prev[2] < curr[1] for prev, curr in zip(hot_key_stats, hot_key_stats[1:])
    )
    assert {slice_id for owner, slice_id, *_ in stats if owner != -1} == {0}


def test_window_plan_scales_to_max_slices(spark, monkeypatch):
    monkeypatch.setattr("martkit.operators.slices._SLICES_PER_PARTITION", MAX_SLICES)
    df = spark.range(3 * MAX_SLICES)
    numbered = windows.window_columns(df, [], ["id"], {"place": windows.row_number()})
    assert numbered.filter("place != id + 1").isEmpty()


def test_lag_and_lead_boundary_rows_share_one_scan_limited_before_shuffle(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS owner")
    columns = {"before": windows.lag("id"), "after": windows.lead("id")}
    plan = get_physical_plan(windows.window_columns(df, ["owner"], ["id"], columns))
    assert plan.count("Range (0, 30000") == 2
    assert re.search(r"WindowGroupLimit .*, Partial", plan)
