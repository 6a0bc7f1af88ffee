"""Tests for load jobs under replays, interruptions and failed quality checks."""

import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martkit.operators import joins
from martkit.operators.checks import QualityError
from martkit.operators.reconcile import reconcile_multisets
from martkit.plans import loading
from martkit.plans.loading import drills, sale_marts, sales
from martkit.plans.quality.feed_gates import FEED_QUALITY_GATE
from martkit.plans.shop import (
    BACKFILL,
    CATCH_UP,
    LAST_DAY,
    SALE_FACT,
    YEAR_END,
    BatchRange,
)
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse
from tests.comparing import assert_equals_sql, get_physical_plan, rows_of

NOV_1 = date(2024, 11, 1)
NOV_20 = date(2024, 11, 20)
DEC_2 = date(2024, 12, 2)
DEC_3 = date(2024, 12, 3)


@pytest.fixture
def feed_dir(shop):
    """Sale 1 is corrected twice and its sale date changes; the last batch has a decimal comma."""
    rows = [
        (1, NOV_1, 1, datetime(2024, 11, 1), "10.00", "Zeeburg"),
        (2, NOV_20, 1, datetime(2024, 11, 1), "11.00", "Zeeburg"),
        (3, NOV_20, 2, datetime(2024, 11, 20), "20.00", "Zeeburg"),
        (4, DEC_2, 1, datetime(2024, 11, 20), "15.00", "Aberg"),
        (5, DEC_3, 2, datetime(2024, 11, 20), "2,50", "Zeeburg"),
        (6, DEC_3, 3, datetime(2024, 12, 3), "n/a", "Zeeburg"),
    ]
    columns = ("record_id", "batch_date", "sale_id", "sold_at", "amount", "city_name")
    return shop(sale_feed=[dict(zip(columns, row)) for row in rows])


def read_stored_rows(spark, location, table_name, *columns):
    return rows_of(Warehouse(spark, location).read(table_name), *columns)


def test_overlapping_loads_are_idempotent(spark, feed_dir, location):
    mart = loading.etl_load(
        spark, feed_dir, location, [BACKFILL, CATCH_UP, BatchRange()]
    )
    assert rows_of(mart, "sale_date", "city_key", "city_name", "revenue") == [
        (NOV_20, 1, "Zeeburg", 20),
        (NOV_20, 2, "Aberg", 15),
    ]
    rejected = read_stored_rows(
        spark, location, sales.QUARANTINE, "record_id", "amount", "reason"
    )
    assert rejected == [(5, "2,50", "bad_amount"), (6, "n/a", "bad_amount")]


def test_loads_and_withdrawals_do_not_broadcast_large_key_sets(
    spark, feed_dir, location, monkeypatch
):
    feed_df = read_table(spark, feed_dir, "sale_feed")
    warehouse = Warehouse(spark, location)
    sales.load_sales(warehouse, feed_df, BACKFILL)
    plans = []
    original_write = type(feed_df).write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    def get_join_strategies(join_key, join_type):
        return set(
            re.findall(rf"(\w+)Join \[.*{join_key}.*, {join_type}", "\n".join(plans))
        )

    monkeypatch.setattr(type(feed_df), "write", property(spy_write))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)

    sales.load_sales(warehouse, feed_df)
    assert get_join_strategies("record_id", "LeftAnti") == {"SortMerge"}
    assert get_join_strategies("sale_id", "LeftSemi") == {"SortMerge"}
    assert rows_of(warehouse.read(sales.HISTORY), "record_id") == rows_of(
        feed_df, "record_id"
    )
    assert rows_of(warehouse.read(SALE_FACT.name), "record_id") == [(4,), (5,), (6,)]

    plans.clear()
    sales.withdraw_batches(warehouse, CATCH_UP)
    assert get_join_strategies("sale_id", "LeftSemi") == {"SortMerge"}
    assert rows_of(warehouse.read(SALE_FACT.name), "record_id") == [(2,), (3,)]


def test_readers_see_last_complete_run_until_restart_finishes(
    spark, feed_dir, location
):
    def interrupt_second_run(run_no):
        if run_no == 2:
            raise drills.LoadInterruptedError

    with pytest.raises(drills.LoadInterruptedError):
        loading.run_journalled_load(
            spark, feed_dir, location, after_fact=interrupt_second_run
        )
    assert read_stored_rows(spark, location, SALE_FACT.name, "record_id") == [
        (2,),
        (3,),
    ]
    assert read_stored_rows(spark, location, sale_marts.COUNT_MART) == [
        (NOV_1, 1),
        (NOV_20, 1),
    ]

    resumed_runs = []
    journal_df = loading.run_journalled_load(
        spark, feed_dir, location, after_fact=resumed_runs.append
    )
    assert resumed_runs == [2, 3]
    assert_equals_sql(
        journal_df.drop("batches"), loading.etl_restart_after_stop, feed_dir
    )


def test_mart_failing_fact_reconciliation_is_logged_and_not_published(
    spark, feed_dir, location, monkeypatch
):
    initial_rows = rows_of(
        loading.checked_etl_load(spark, feed_dir, location, [BACKFILL])
    )
    with monkeypatch.context() as patch, pytest.raises(
        QualityError, match="mart_revenue"
    ):
        patch.setattr(sale_marts, "refresh_mart", lambda stale_df, *_: stale_df)
        loading.checked_etl_load(spark, feed_dir, location, [CATCH_UP])
    assert read_stored_rows(spark, location, sale_marts.WEEKLY_MART) == initial_rows
    failed_checks_df = spark.read.parquet(f"{location}/{sale_marts.RUN_LOG}").filter(
        "NOT passed"
    )
    assert rows_of(failed_checks_df, "check_name") == [
        ("weekly_category_mart_revenue_equals_fact",)
    ]

    mart = loading.checked_etl_load(spark, feed_dir, location, [CATCH_UP, BACKFILL])
    assert rows_of(mart) == [(date(2024, 11, 18), None, 2, 0, 35)]
    assert read_stored_rows(
        spark, location, FEED_QUALITY_GATE.quarantine, "record_id"
    ) == [(5,), (6,)]


def test_product_category_change_reclassifies_historical_sales(spark, shop, location):
    sale_records = [
        {
            "record_id": n,
            "sale_id": n,
            "product_id": n,
            "sold_at": datetime(2024, 10, 9 * n),
        }
        for n in (1, 2, 3)
    ]
    feed = [sale | {"batch_date": NOV_1} for sale in sale_records]
    for categories in ({1: "toys", 2: "toys"}, {1: "toys", 2: "games", 3: "books"}):
        products = [
            {"product_id": key, "category": name} for key, name in categories.items()
        ]
        data_dir = shop(sale_feed=feed, products=products)
        mart = loading.refresh_category_mart(spark, data_dir, location)
    assert rows_of(mart, "sale_date", "category", "recomputed") == [
        (date(2024, 10, 9), "toys", False),
        (date(2024, 10, 18), "games", True),
        (date(2024, 10, 27), "books", True),
    ]


def test_upsert_is_idempotent(spark, feed_dir, location):
    first_df, second_df = (
        loading.upsert_sales(spark, feed_dir, location) for _ in range(2)
    )
    assert rows_of(first_df.drop("outcome")) == rows_of(second_df.drop("outcome"))


def test_only_unrepaired_rows_stay_in_quarantine(spark, feed_dir, location):
    assert rows_of(loading.reprocess_quarantined_rows(spark, feed_dir, location)) == [
        (2, 5, 2.5, 3)
    ]
    assert loading.reprocess_quarantined_rows(spark, feed_dir, location).isEmpty()
    assert read_stored_rows(spark, location, sales.QUARANTINE, "amount") == [("n/a",)]
    assert read_stored_rows(spark, location, SALE_FACT.name, "record_id") == [
        (4,),
        (5,),
    ]


def test_withdrawn_version_is_never_restored(spark, feed_dir, location):
    def withdraw(start, end):
        changes_df = loading.withdraw_bad_batches(
            spark, feed_dir, location, BatchRange(start, end)
        )
        return rows_of(changes_df, "sale_id", "outcome", "record_id")

    assert withdraw(NOV_20, DEC_2) == []
    assert withdraw(DEC_2, None) == [
        (1, "restored", 1),
        (2, "removed", None),
        (3, "removed", None),
    ]
    assert withdraw(DEC_2, None) == []
    assert read_stored_rows(spark, location, SALE_FACT.name, "record_id") == [(1,)]


def test_daily_load_writes_no_more_fact_rows_than_input_rows(
    spark, larger_dir, location
):
    def list_fact_files():
        return set(Path(location, SALE_FACT.name).rglob("*.parquet"))

    loading.etl_load(spark, larger_dir, location, [BatchRange(end=YEAR_END)])
    files_before = list_fact_files()
    loading.etl_load(spark, larger_dir, location, [LAST_DAY])
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in list_fact_files() - files_before
    )
    assert (
        0
        < rows_written
        <= read_table(spark, larger_dir, "sale_feed").filter(LAST_DAY.holds()).count()
    )
    patched_df = loading.read_published(spark, location, SALE_FACT.name)
    assert reconcile_multisets(
        patched_df, loading.compact_sales(spark, location)
    ).isEmpty()


def test_interleaved_loads_and_repairs_keep_warehouse_consistent(
    spark, feed_dir, location
):
    def read_verified_state():
        """Reconcile the category and city marts, then return fact record IDs and city mart rows."""
        city_rows = read_stored_rows(
            spark, location, sale_marts.CITY_MART, "sale_date", "city_name", "revenue"
        )
        revenue_by_day = Counter()
        for day, _, revenue in city_rows:
            revenue_by_day[day] += revenue
        category_rows = read_stored_rows(
            spark, location, sale_marts.CATEGORY_MART, "sale_date", "gross"
        )
        assert dict(category_rows) == revenue_by_day
        return [
            record_id
            for (record_id,) in read_stored_rows(
                spark, location, SALE_FACT.name, "record_id"
            )
        ], city_rows

    all_batches = [BatchRange()]
    loading.etl_load(spark, feed_dir, location, all_batches)
    loading.refresh_category_mart(spark, feed_dir, location)
    assert read_verified_state() == (
        [3, 4],
        [(NOV_20, "Aberg", 15), (NOV_20, "Zeeburg", 20)],
    )
    loading.reprocess_quarantined_rows(spark, feed_dir, location)
    assert read_verified_state() == (
        [4, 5],
        [(NOV_20, "Aberg", 15), (NOV_20, "Zeeburg", 2.5)],
    )
    loading.withdraw_bad_batches(spark, feed_dir, location, BatchRange(NOV_20, DEC_3))
    state_after_withdrawal = (
        [1, 5],
        [(NOV_1, "Zeeburg", 10), (NOV_20, "Zeeburg", 2.5)],
    )
    assert read_verified_state() == state_after_withdrawal
    loading.etl_load(spark, feed_dir, location, all_batches)
    loading.run_journalled_load(spark, feed_dir, location, all_batches)
    assert read_verified_state() == state_after_withdrawal
    assert read_stored_rows(spark, location, sales.QUARANTINE, "record_id") == [(6,)]


def test_withdrawn_batch_is_excluded_from_later_repairs_and_loads(
    spark, feed_dir, location
):
    loading.etl_load(spark, feed_dir, location, [BatchRange(DEC_3)])
    loading.withdraw_bad_batches(spark, feed_dir, location, BatchRange(DEC_2, YEAR_END))
    assert loading.reprocess_quarantined_rows(spark, feed_dir, location).isEmpty()
    loading.etl_load(spark, feed_dir, location, [BatchRange()])
    assert read_stored_rows(spark, location, SALE_FACT.name, "record_id") == [
        (2,),
        (3,),
    ]


def test_product_updates_recompute_only_affected_dates_and_are_idempotent(
    spark, shop, location
):
    feed = [
        {"record_id": n, "batch_date": NOV_1, "sale_id": n, "product_id": n}
        | {"sold_at": datetime(2024, 10, n)}
        for n in (1, 2, 3, 4)
    ]
    updates = [
        (1, 1, datetime(2024, 11, 9), datetime(2024, 11, 9), "games"),
        (2, 2, datetime(2024, 12, 1), datetime(2024, 12, 1), None),
        (3, 1, datetime(2024, 11, 2), datetime(2024, 12, 5), "overtaken"),
        (4, 3, datetime(2024, 12, 9), datetime(2024, 12, 31), "books"),
        (5, 4, datetime(2024, 12, 9), datetime(2024, 12, 31), None),
    ]
    columns = ("update_id", "product_id", "changed_at", "received_at", "category")
    data_dir = shop(
        sale_feed=feed,
        products=[{"product_id": n, "category": "toys"} for n in (1, 2)],
        product_updates=[dict(zip(columns, update)) for update in updates],
    )
    mart = loading.follow_product_changes(spark, data_dir, location)
    assert rows_of(mart, "sale_date", "category", "run_no") == [
        (date(2024, 10, 1), "games", 1),
        (date(2024, 10, 2), None, 2),
        (date(2024, 10, 3), "books", 3),
        (date(2024, 10, 4), None, 1),
    ]
    replayed_mart = loading.follow_product_changes(
        spark, data_dir, location, [CATCH_UP]
    )
    assert rows_of(replayed_mart) == rows_of(mart)


def test_script_rerun_truncates_staging_table_first(spark, awkward_dir, location):
    loading.month_to_date_report(
        spark, awkward_dir, location, load_date=date(2024, 10, 31)
    )
    report = loading.month_to_date_report(spark, awkward_dir, location)
    assert_equals_sql(report, loading.month_to_date_report, awkward_dir)
    # Simulate a SQL injection attempt.
    assert loading.month_to_date_report(
        spark, awkward_dir, location, status="' OR ''='"
    ).isEmpty()
