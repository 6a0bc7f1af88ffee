"""Tests for marts and golden records on small synthetic datasets with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from martkit.plans import customers, marts, rfm
from tests.comparing import assert_rows, make_records, rows_of

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_timestamp(month: int, day: int, *time_parts: int) -> datetime:
    return datetime(2024, month, day, *time_parts)


def make_closed_orders(columns: str, rows: list[tuple]) -> list[dict]:
    """Build closed order records with sequential IDs starting at 1."""
    numbered_rows = [(n, "closed", *row) for n, row in enumerate(rows, 1)]
    return make_records(f"order_id status {columns}", numbered_rows)


def test_retention_mart_reports_new_returning_and_refunded_customers(spark, shop):
    sales = [
        (1, 1, 7, make_timestamp(1, 7, 23, 59), "10", None),
        (2, 2, 7, make_timestamp(1, 8), "20", "shipped"),
        (3, 3, 8, make_timestamp(1, 2), "5", "shipped"),
        (4, 3, 8, make_timestamp(1, 2), "4", "refunded"),
        (5, 4, 8, make_timestamp(1, 9), "n/a", "shipped"),
        (6, 5, None, make_timestamp(1, 30), "99", "shipped"),
    ]
    rows = make_records("record_id sale_id customer_id sold_at amount status", sales)
    data_dir = shop(sale_feed=[row | {"batch_date": FEBRUARY} for row in rows * 2])
    assert_rows(
        marts.customer_retention_mart(spark, data_dir),
        [(JANUARY, 1, 0, 1, 10, 0, 4), (date(2024, 1, 8), 1, 1, 0, 0, 20, 0)],
    )


def test_cohort_retention_uses_calendar_months(spark, shop):
    orders = [
        (1, make_timestamp(1, 31), 10),
        (1, make_timestamp(2, 1), 5),
        (1, make_timestamp(2, 9), None),
        (2, make_timestamp(1, 1), 20),
    ]
    orders += [(2, datetime(2025, 1, 1), 99), (3, make_timestamp(2, 2), 7)]
    data_dir = shop(
        shop_orders=make_closed_orders("customer_id order_ts amount", orders)
    )
    assert_rows(
        marts.cohort_retention_mart(spark, data_dir),
        [
            (JANUARY, 0, 2, 2, 1.0, 30),
            (JANUARY, 1, 2, 1, 0.5, 5),
            (FEBRUARY, 0, 1, 1, 1.0, 7),
        ],
    )


def test_backlog_breaks_timestamp_ties_by_highest_log_id(spark, shop):
    status_log = [
        (1, 1, "new", datetime(2023, 5, 1)),
        (3, 1, "paid", make_timestamp(1, 2, 23, 59)),
        (2, 1, "shipped", make_timestamp(1, 2, 23, 59)),
        (4, 1, "closed", make_timestamp(1, 4)),
        (5, 99, "shipped", make_timestamp(12, 31)),
    ]
    data_dir = shop(
        shop_orders=make_closed_orders("amount", [(10,)]),
        order_status_log=make_records("log_id order_id status changed_at", status_log),
    )
    backlog = rows_of(marts.order_backlog_mart(spark, data_dir))
    assert len(backlog) == 366 * 3
    assert [row for row in backlog if row[2:] != (0, 0)] == [
        (JANUARY, "new", 1, 10),
        (date(2024, 1, 2), "paid", 1, 10),
        (date(2024, 1, 3), "paid", 1, 10),
        (date(2024, 12, 31), "shipped", 1, 0),
    ]


def test_rollup_distinguishes_subtotals_from_null_locations(spark, shop):
    data_dir = shop(
        cities=make_records(
            "city_id city_name region_name country", [(1, "A", None, "X")]
        ),
        shoppers=make_records("customer_id city_id", [(1, 1)]),
        shop_orders=make_closed_orders(
            "customer_id amount", [(1, 10), (1, None), (2, 5), (None, 1)]
        ),
    )
    assert_rows(
        marts.revenue_rollup_mart(spark, data_dir),
        [
            (0, None, None, None, 4, 2, 16),
            *[(depth, None, None, None, 2, 1, 6) for depth in (1, 2, 3)],
            *[(depth, "X", None, None, 2, 1, 10) for depth in (1, 2)],
            (3, "X", None, "A", 2, 1, 10),
        ],
    )


def test_top_products_breaks_ties_by_lowest_product_id(spark, shop):
    lines = [
        (1, 6, 1, 10, None),
        (1, 5, 2, 6, 1),
        *[(1, n, 1, 20 * n, 0) for n in range(1, 5)],
    ]
    data_dir = shop(
        products=[{"product_id": n} for n in range(1, 7)],
        shop_orders=make_closed_orders("order_ts", [(make_timestamp(1, 9),)]),
        order_positions=make_records(
            "order_id product_id quantity price discount", lines
        ),
    )
    ranked_rows = [
        (1, 4, 1, 80),
        (2, 3, 1, 60),
        (3, 2, 1, 40),
        (4, 1, 1, 20),
        (5, 5, 2, 10),
    ]
    expected = [(JANUARY, None, *row, 220) for row in ranked_rows]
    assert_rows(marts.top_products_mart(spark, data_dir), expected)


def test_shipping_mart_rounds_fees_half_up_and_truncates_delay_to_hours(spark, shop):
    rate = Decimal("0.0025")
    planned_ts = make_timestamp(1, 2)
    changes = [
        (1, 1, "booked", make_timestamp(1, 1, 23), 99, rate, rate, None),
        (2, 1, "delivered", make_timestamp(1, 2, 0, 59), 1, rate, rate, planned_ts),
        (3, 2, "returned", None, -1, rate, rate, planned_ts),
    ]
    columns = (
        "row_id shipment_id state state_ts amount transfer_rate country_rate planned_ts"
    )
    assert_rows(
        marts.shipping_mart(
            spark, shop(legacy_shipping=make_records(columns, changes))
        ),
        [
            (
                1,
                None,
                planned_ts,
                Decimal("0.01"),
                make_timestamp(1, 1, 23),
                make_timestamp(1, 2, 0, 59),
                1,
                True,
                0,
                False,
            ),
            (2, None, planned_ts, Decimal("-0.01"), None, None, None, None, None, True),
        ],
    )


def test_commission_mart_accounts_for_all_delivered_unreturned_shipments(spark, shop):
    changes = [
        (1, 1, "delivered", make_timestamp(1, 31), "AG-1:0.1"),
        (2, 1, "in_transit", make_timestamp(2, 1), "AG-1:0.1"),
        (3, 2, " DELIVERED\t", make_timestamp(1, 5), "AG-1:0.1"),
        (4, 3, "delivered", make_timestamp(1, 5), "unreadable"),
        (5, 4, "delivered", make_timestamp(1, 5), "AG-1:0.1"),
        (6, 4, "Returned", make_timestamp(1, 6), "AG-1:0.1"),
        (7, 5, "packed", make_timestamp(1, 6), "AG-1:0.1"),
        (8, 6, "delivered", None, "AG-1:0.1"),
    ]
    rows = make_records("row_id shipment_id state state_ts agreement", changes)
    data_dir = shop(
        legacy_shipping=[row | {"seller_id": 7, "amount": 100} for row in rows]
    )
    assert_rows(
        marts.seller_commission_mart(spark, data_dir),
        [(JANUARY, 7, 3, 1, 300, 20), (None, 7, 1, 0, 100, 10)],
    )


def test_restatement_report_breaks_down_changes_by_cause(spark, shop):
    initial_batch = date(2024, 11, 30)
    later_batch = date(2024, 12, 1)
    versions = [
        (1, initial_batch, 1, make_timestamp(11, 1), "10", None),
        (2, later_batch, 1, make_timestamp(11, 1), "10", "refunded"),
        (3, initial_batch, 2, make_timestamp(11, 1), "3", None),
        (4, later_batch, 2, make_timestamp(11, 2), "4", None),
        (5, later_batch, 3, make_timestamp(11, 2), "50", None),
        (6, initial_batch, 4, make_timestamp(11, 2), "700", None),
        (7, later_batch, 4, make_timestamp(12, 1), "700", None),
        (8, later_batch, 3, make_timestamp(11, 2), "5,0", None),
    ]
    columns = "record_id batch_date sale_id sold_at amount status"
    data_dir = shop(sale_feed=make_records(columns, versions))
    assert_rows(
        marts.mart_restatement_report(spark, data_dir),
        [
            (date(2024, 11, 1), 13, 0, 0, 3, -20, -10),
            (date(2024, 11, 2), 700, 50, 4, 700, 0, 54),
        ],
    )


def test_golden_records_ignore_placeholders_and_do_not_merge_unrelated_customers(
    spark, shop
):
    personal_phone = "+000 111 222 3333"
    help_desk_phone = "0009999999999"
    birth_date = date(1980, 5, 5)
    accounts = [
        (
            1,
            make_timestamp(1, 1),
            "Ann Lee",
            "ann@example.com",
            personal_phone,
            birth_date,
        ),
        (
            2,
            make_timestamp(2, 1),
            " ann lee",
            "ANN@example.com",
            "0000000000000",
            date(1970, 1, 1),
        ),
        (3, make_timestamp(3, 1), "N/A", "none", "0001112223333", birth_date),
        (4, make_timestamp(4, 1), "", "ann@example.com ", " ", birth_date),
        (5, make_timestamp(5, 1), "Bo Ek", None, help_desk_phone, date(1970, 1, 1)),
        (6, make_timestamp(6, 1), "Cy Orr", None, help_desk_phone, date(1970, 1, 1)),
    ]
    columns = "customer_id registered_at full_name email phone birth_date"
    golden_df = customers.golden_customer_records(
        spark, shop(shoppers=make_records(columns, accounts))
    )
    assert rows_of(golden_df.drop("city_id", "segment")) == [
        (
            1,
            4,
            make_timestamp(1, 1),
            " ann lee",
            "ann@example.com ",
            "0001112223333",
            birth_date,
        ),
        (5, 1, make_timestamp(5, 1), "Bo Ek", None, help_desk_phone, None),
        (6, 1, make_timestamp(6, 1), "Cy Orr", None, help_desk_phone, None),
    ]


def test_customers_without_orders_are_segmented_as_never_bought(spark, shop):
    data_dir = shop(
        shoppers=[{"customer_id": n} for n in range(10)],
        shop_orders=make_closed_orders(
            "customer_id order_ts amount", [(0, make_timestamp(2, 1), 10)]
        ),
    )
    assert_rows(
        rfm.rfm_segment_transitions(spark, data_dir, quarter_ends=[JANUARY, FEBRUARY]),
        [
            (FEBRUARY, "never_bought", "champion", 1),
            (FEBRUARY, "never_bought", "never_bought", 9),
        ],
    )
