"""Tests for data profiles and quality checks on small datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log, nan

from martkit.plans import migration, quality
from tests.comparing import assert_rows, make_records, rows_of


def day(day_of_month: int) -> date:
    return date(2024, 10, day_of_month)


def make_feed_rows(columns: str, rows: list[tuple]) -> list[dict]:
    """Build feed rows, each with a unique record_id."""
    return make_records(
        f"record_id {columns}", [(n, *row) for n, row in enumerate(rows)]
    )


def test_column_profile(spark, shop):
    orders = [
        (9, datetime(2024, 3, 10, 2, 30, 0, 999_999), "", Decimal("9.5")),
        (10, None, "é", Decimal("10")),
        (11, None, "z", Decimal("10")),
    ]
    data_dir = shop(shop_orders=make_records("order_id order_ts note amount", orders))
    profile = {
        name: tuple(stats)
        for name, *stats in rows_of(quality.profile_columns(spark, data_dir))
    }
    assert len(profile) == 10 and profile["channel"] == (3, 3, 0, None, None)
    assert profile["order_id"] == (3, 0, 3, "9", "11")
    assert profile["amount"] == (3, 0, 2, "9.50", "10.00")
    assert profile["note"] == (3, 0, 3, "", "é")
    assert profile["order_ts"] == (
        3,
        2,
        1,
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00",
    )


def test_format_profile(spark, shop):
    rows = [(day(2), " 12.50"), (day(1), " 9.5"), (day(3), "Né1"), (day(3), "")]
    assert_rows(
        quality.format_profile(
            spark, shop(sale_feed=make_feed_rows("batch_date amount", rows))
        ),
        [
            ("amount", " 9.9", 2, day(1), " 12.50"),
            ("amount", "Aé9", 1, day(3), "Né1"),
            ("amount", "", 1, day(3), ""),
            ("quantity", None, 4, day(1), None),
            ("delivery_date", None, 4, day(1), None),
        ],
    )


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(
    spark, shop
):
    lines = [
        (1, None, nan),
        (1, None, nan),
        (2, 1, 1.0),
        (2, 1, 1.0),
        (2, 1, None),
        (2, 2, 1.0),
    ]
    data_dir = shop(lineitem=make_records("l_orderkey l_linenumber l_tax", lines))
    report = quality.duplicate_key_report(spark, data_dir)
    assert_rows(report, [(1, None, 2, 1, 1, False), (2, 1, 3, 2, 2, True)])


def test_functional_dependency_violations_and_rate_corrections(spark, shop):
    low, high = Decimal("0.1"), Decimal("0.2")
    rows = [(1, "X", low), (2, "X", low), (3, "X", high), (4, "X", None), (5, "X", low)]
    # No rate has a strict majority in country Y, so none of its rows can be corrected.
    rows += [(6, "Y", high), (7, "Y", low)]
    data_dir = shop(legacy_shipping=make_records("row_id country country_rate", rows))
    profile = {
        row[:2]: row[2:] for row in rows_of(quality.dependency_profile(spark, data_dir))
    }
    assert len(profile) == 56 and profile["country", "amount"] == (2, 0, 0, True)
    assert profile["country", "country_rate"] == (2, 2, 3, False)
    assert profile["country_rate", "country"] == (3, 2, 2, False)
    assert_rows(
        migration.rate_corrections(spark, data_dir),
        [(3, "country_rate", "X", high, low), (4, "country_rate", "X", None, low)],
    )


def test_volume_check_accepts_50_to_150_percent_of_baseline_inclusive(spark, shop):
    batch_sizes = [4] * 7 + [2, 6, 1, 7, 0, 4]
    rows = make_feed_rows(
        "batch_date",
        [(day(n),) for n, size in enumerate(batch_sizes, 1) for _ in range(size)],
    )
    assert_rows(
        quality.batch_volume_check(spark, shop(sale_feed=[*rows, rows[-1]])),
        [
            *[(day(n), 4, 4, None, "no_baseline") for n in range(1, 8)],
            (day(8), 2, 2, 4, "ok"),
            (day(9), 6, 6, 4, "ok"),
            (day(10), 1, 1, 4, "low"),
            (day(11), 7, 7, 4, "high"),
            (day(12), 0, 0, 4, "missing"),
            (day(13), 5, 4, 4, "ok"),
        ],
    )


def test_lateness_report_with_exactly_five_percent_over_a_week_late(spark, shop):
    evening = datetime(2024, 10, 20, 23, 59)
    sale_timestamps = [
        evening - timedelta(days=lag) for lag in [0] * 17 + [1, 7, 8, -1]
    ]
    rows = make_feed_rows(
        "batch_date sold_at",
        [*[(day(20), ts) for ts in sale_timestamps], (day(21), None)],
    )
    assert_rows(
        quality.feed_lateness_report(spark, shop(sale_feed=rows * 2)),
        [(day(20), 21, 0, 1, 17, 2, 1, 7, 5), (day(21), 1, 1, 0, 0, 0, 0, None, 0)],
    )


def test_drift_check_assigns_boundary_amount_to_upper_bin(spark, shop):
    amounts = {1: "14.99", 8: "15", 15: "29.99", 23: "15", 24: "1,5"}
    rows = make_feed_rows(
        "batch_date amount", [(day(n), amount) for n, amount in amounts.items()] * 5
    )
    # Two bins swap proportions (6/10 and 1/10), so each contributes ln(6) / 2 to the PSI.
    assert_rows(
        quality.amount_drift_check(spark, shop(sale_feed=rows)),
        [
            (day(1), 5, 0, None, None),
            (day(8), 5, 5, log(6), True),
            (day(15), 5, 5, 0.0, False),
            (day(23), 5, 0, None, None),
        ],
    )


def test_order_totals_are_reconciled_with_line_items(spark, shop):
    orders = [(1, 18), (2, Decimal("10.01")), (3, 5), (4, 5)]
    lines = [
        (1, 2, 10, 1),
        (2, 1, 10, None),
        (3, 1, 5, 0),
        (3, None, 5, 0),
        (5, -1, 3, 0),
    ]
    data_dir = shop(
        shop_orders=make_records("order_id amount", orders),
        order_positions=make_records("order_id quantity price discount", lines),
    )
    assert_rows(
        quality.order_total_reconciliation(spark, data_dir),
        [
            (2, "mismatch", 1, Decimal("10.01"), 10, Decimal("0.01")),
            (3, "incomplete", 2, 5, 5, 0),
            (4, "no_positions", 0, 5, None, None),
            (5, "no_order", 1, None, -3, None),
        ],
    )
