"""Tests for table preparation, string parsing, normalisation and reconciliation."""

from decimal import Decimal

from pyspark.sql.functions import col

from martkit.functions.parsing import parse_amount
from martkit.operators import patterns
from martkit.operators.dimensions import (
    Dimension,
    build_fact,
    extract_dimension,
    restore_attributes,
)
from martkit.operators.prepare import Field, prepare_rows
from martkit.operators.reconcile import reconcile_multisets, reconcile_tables
from tests.comparing import rows_of, table

SEGMENT_DIMENSION = Dimension("segments", "segment_id", ("segment",))


def test_defaults_fill_missing_values_without_masking_parse_failures(spark):
    raw = table(
        spark,
        "id int, text string",
        [(1, "2"), (2, " "), (3, "abc"), (4, "1.5"), (5, "9")],
    )
    fields = [
        Field("id"),
        Field("n", "int", "text", default=0),
        Field("amount", parse_amount, "text"),
    ]
    assert rows_of(prepare_rows(raw, fields, where=col("id") < 5)) == [
        (1, 2, Decimal(2), []),
        (2, 0, None, []),
        (3, None, None, ["n", "amount"]),
        (4, None, Decimal("1.5"), ["n"]),
    ]


def test_regex_mismatch_nulls_all_fields_and_overflow_nulls_only_that_field(spark):
    df = table(
        spark, "text string", [("1-A",), ("99999999999-B",), ("1-A\n",), (None,)]
    )
    fields = {"level": "int", "label": "string"}
    extracted = patterns.regex_extract(df, "text", "([0-9]+)-([A-Z])", fields)
    assert rows_of(extracted, *fields) == [
        (None, None),
        (None, None),
        (None, "B"),
        (1, "A"),
    ]


def test_splitting_preserves_every_row(spark):
    df = table(spark, "id int, text string", [(1, "a; ;a;b"), (2, ";"), (3, None)])
    as_rows = patterns.split_to_rows(df, "text", ";", "piece", "no").drop("text")
    assert rows_of(as_rows) == [
        (1, 1, "a"),
        (1, 2, "a"),
        (1, 3, "b"),
        (2, 0, None),
        (3, 0, None),
    ]
    as_columns = patterns.split_to_columns(df, "text", ";", ["x", "y", "z"]).drop(
        "text"
    )
    assert rows_of(as_columns) == [
        (1, "a", " ", "a;b"),
        (2, "", "", None),
        (3, None, None, None),
    ]


def test_surrogate_keys_follow_code_point_order_and_are_stable(spark, tiny_slices):
    names = [None, "", "B", "a", "я", "\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}"]
    initial = extract_dimension(
        table(spark, "segment string", zip(names * 2)), SEGMENT_DIMENSION
    )
    assert rows_of(initial) == list(enumerate(names, start=1))
    batch = table(spark, "segment string", zip(["z", None, "A", "a"]))
    assert rows_of(extract_dimension(batch, SEGMENT_DIMENSION, existing=initial)) == [
        (8, "A"),
        (9, "z"),
    ]


def test_joining_fact_to_dimensions_restores_the_wide_table(spark):
    wide = table(
        spark, "id int, segment string", [(1, "a"), (1, "a"), (2, None), (3, "b")]
    )
    dimensions = {SEGMENT_DIMENSION: extract_dimension(wide, SEGMENT_DIMENSION)}
    fact = build_fact(wide, dimensions)
    assert rows_of(fact) == [(1, 2), (1, 2), (2, 1), (3, 3)]
    assert reconcile_multisets(wide, restore_attributes(fact, dimensions)).isEmpty()


def test_reconcile_tables_uses_null_safe_equality(spark):
    before = table(
        spark, "key int, v int", [(None, 1), (1, None), (2, None), (3, None)]
    )
    after = table(spark, "key int, v int", [(None, 1), (1, None), (2, 5), (4, None)])
    differences = rows_of(reconcile_tables(before, after, ["key"]), "key", "difference")
    assert differences == [(2, "changed"), (3, "missing"), (4, "extra")]


def test_reconcile_multisets_counts_duplicates(spark):
    before = table(spark, "v int", zip([None, None, 1, 2]))
    after = table(spark, "v int", zip([None, 1, 2, 2, 2]))
    assert rows_of(reconcile_multisets(before, after)) == [
        (None, "missing", 2, 1),
        (2, "extra", 1, 3),
    ]
