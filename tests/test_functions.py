"""Tests for column expressions: strict parsers, date arithmetic and typed JSON access."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    format_string,
    lit,
    size,
    struct,
)

from martkit.functions import dates, parsing
from martkit.functions.json_values import json_array, json_field, parse_json_variant
from martkit.functions.labels import all_matching_labels, first_matching_label
from martkit.functions.text import is_full_match, shape_of
from tests.comparing import table


def apply_column_function(spark, function, inputs, data_type="string"):
    df = table(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.select("x", function(col("x"))).collect())


@pytest.mark.parametrize(
    "parser, readable, unreadable",
    [
        (
            parsing.parse_amount,
            {
                " 12.5 ": Decimal("12.50"),
                "-0": 0,
                "999999999999.99": Decimal("999999999999.99"),
            },
            [
                "1.005",
                "1e3",
                "1,5",
                "+1",
                ".5",
                "5.",
                "1\n",
                "\t1",
                "１",
                "1234567890123",
                "",
                None,
            ],
        ),
        (parsing.parse_integer, {" -007 ": -7}, ["1.0", "1234567890", "--1"]),
        (parsing.parse_count, {"000000009": 9}, ["-1", " 1", "0000000001"]),
        (
            parsing.parse_date,
            {"2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024-01-05T00:00"],
        ),
        (
            parsing.parse_time,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10",
                " 2024-03-10 02:30:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parser, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert apply_column_function(spark, parser, expected) == expected


def test_full_match_rejects_trailing_newline_and_anchors_all_alternatives(spark):
    expected = {"a": True, "b": True, "a\n": False, "ab": False, None: None}
    assert (
        apply_column_function(spark, lambda text: is_full_match(text, "a|b"), expected)
        == expected
    )


def test_shape_of_masks_only_ascii_letters_and_digits(spark):
    expected = {" 12.50": " 9.9", "Ab9é１": "A9é１", "": "", None: None}
    assert apply_column_function(spark, shape_of, expected) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    later_ts = datetime(2024, 3, 10, 5, 30)
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", [(dst_gap_ts, later_ts)])
    actual = df.select(
        dates.hour_start("a"), dates.full_hours_between("a", "b")
    ).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2), 3)


def test_periods_align_with_calendar_boundaries(spark):
    def get_start_and_length(period):
        days = dates.period_dates(
            dates.period_start(lit(date(2024, 2, 4)), period), period
        )
        return struct(array_min(days), size(days))

    assert list(
        map(
            tuple,
            spark.range(1).select(*map(get_start_and_length, dates.PERIODS)).first(),
        )
    ) == [
        (date(2024, 2, 4), 1),
        (date(2024, 1, 29), 7),
        (date(2024, 2, 1), 29),
        (date(2024, 1, 1), 91),
        (date(2024, 1, 1), 366),
    ]
    with pytest.raises(ValueError, match="period must be"):
        dates.period_start("x", "fortnight")


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # Synthetic payloads that are intentionally invalid.
    invalid_payloads = [
        '{"r":[1]} x',
        '{"r":[1]}]',
        '{"r":[1]},2',
        "{'r':[1]}",
        '{"r":[1]',
        '{"r":"[1]"}',
        "",
    ]
    expected = {' {"r":[1,null]}\n': 2, '{"r":[]}': 0} | dict.fromkeys(invalid_payloads)
    actual = apply_column_function(
        spark,
        lambda text: array_size(json_array(parse_json_variant(text), "r")),
        expected,
    )
    assert actual == expected


def test_json_field_returns_null_on_type_mismatch(spark):
    def extract_bigint_and_string(text):
        document = parse_json_variant(format_string('{"v": %s}', text))
        return struct(
            json_field(document, "v", "bigint"), json_field(document, "v", "string")
        )

    expected = {
        "7": (7, None),
        '"7"': (None, "7"),
        "-9223372036854775808": (-(2**63), None),
    }
    expected |= dict.fromkeys(["7.0", "true", "null", "[7]", str(2**63)], (None, None))
    assert apply_column_function(spark, extract_bigint_and_string, expected) == expected


def test_labels_skip_null_conditions(spark):
    def build_labels(x):
        conditions = {"positive": x > 0, "even": x % 2 == 0}
        return struct(
            first_matching_label(conditions, "other"), all_matching_labels(conditions)
        )

    expected = {
        2: ("positive", ["positive", "even"]),
        0: ("even", ["even"]),
        None: ("other", []),
    }
    assert apply_column_function(spark, build_labels, expected, "int") == expected
