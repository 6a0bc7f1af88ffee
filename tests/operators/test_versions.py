"""Tests for deduplication, upserts, CDC merges, SCD Type 2 history and as-of joins."""

from pyspark.sql.functions import col

from martkit.operators.versions import (
    apply_changes,
    as_of_join,
    build_history,
    latest_per_key,
    upsert_rows,
)
from tests.comparing import rows_of, table

VERSIONS_SCHEMA = "key int, at int, seq int, value string"
CHANGES_SCHEMA = "key int, at int, seq int, op string, value string"


def test_latest_per_key_keeps_entire_row_and_treats_null_times_as_oldest(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 2, None), (1, None, 9, "b"), (None, 1, 1, "c")]
    latest = latest_per_key(table(spark, VERSIONS_SCHEMA, rows), ["key"], ["at", "seq"])
    assert rows_of(latest) == [(None, 1, 1, "c"), (1, 5, 2, None)]


def test_upsert_replaces_entire_rows(spark):
    current = table(spark, VERSIONS_SCHEMA, [(1, 1, 1, "stays"), (2, 1, 2, "goes")])
    batch = table(
        spark,
        VERSIONS_SCHEMA,
        [(2, 2, 3, "old"), (2, 2, 4, None), (3, 2, 5, "new")] * 2,
    )
    assert rows_of(upsert_rows(current, batch, ["key"], ["at", "seq"])) == [
        (1, 1, 1, "stays", "kept"),
        (2, 2, 4, None, "replaced"),
        (3, 2, 5, "new", "added"),
    ]


def test_apply_changes_uses_only_the_latest_change_per_key(spark):
    current = table(
        spark, "key int, login string, value string", [(n, "l", "v") for n in (1, 2, 3)]
    )
    feed = [
        (1, 1, 9, "U", "x"),
        (1, 2, 1, "D", None),
        (2, 1, 2, "D", None),
        (2, 2, 3, "U", None),
    ]
    changes = table(
        spark, CHANGES_SCHEMA, [*feed, (4, 1, 4, "I", "y"), (5, 1, 5, "D", None)]
    )
    merged = apply_changes(
        current, changes, ["key"], ["at", "seq"], ["value"], col("op") == "D"
    )
    assert rows_of(merged) == [(2, "l", None), (3, "l", "v"), (4, None, "y")]


def test_history_skips_redundant_changes_and_leaves_gaps_for_deletes(
    spark, tiny_slices
):
    operations = [
        ("D", None),
        ("U", None),
        ("U", None),
        ("U", "a"),
        ("D", None),
        ("D", None),
        ("U", "a"),
    ]
    feed = [
        (1, changed_at, 2, op, value)
        for changed_at, (op, value) in enumerate(operations)
    ]
    changes = table(spark, CHANGES_SCHEMA, [*feed, *feed, (1, 2, 1, "U", "overruled")])
    history = build_history(changes, ["key"], "at", "seq", ["value"], col("op") == "D")
    assert rows_of(history) == [
        (1, 1, None, 1, 3, False),
        (1, 2, "a", 3, 4, False),
        (1, 3, "a", 6, None, True),
    ]


def test_as_of_join_matches_latest_change_at_or_before_event_time(spark, tiny_slices):
    event_rows = [(1, 9), (1, 10), (1, 19), (1, 20), (1, None), (2, 50), (None, 50)]
    events = table(spark, "key int, happened int", event_rows)
    feed = [
        (1, 10, 1, "a"),
        (1, 10, 2, "b"),
        (1, 20, 3, None),
        (None, 1, 4, "x"),
        (1, None, 5, "y"),
    ]
    joined = as_of_join(
        events,
        table(spark, VERSIONS_SCHEMA, feed),
        ["key"],
        "happened",
        ["at", "seq"],
        ["seq", "value"],
    )
    assert rows_of(joined) == [
        (None, 50, None, None),
        (1, None, None, None),
        (1, 9, None, None),
        (1, 10, 2, "b"),
        (1, 19, 2, "b"),
        (1, 20, 3, None),
        (2, 50, None, None),
    ]
