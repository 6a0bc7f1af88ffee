"""Tests for tables published by RFM, audit and migration jobs, covering reruns and failed checks."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from martkit.operators import rfm as rfm_operators
from martkit.operators.checks import QualityError
from martkit.plans import customers, migration, quality, rfm
from martkit.plans.migration import shipping_model
from martkit.plans.quality.feed_gates import CLEAN, REFUSED
from martkit.plans.rfm.mart import MART, QUARANTINE
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse
from tests.comparing import assert_equals_sql, get_physical_plan, rows_of


@pytest.fixture
def small_shop(shop):
    orders = [
        (1, 1, datetime(2024, 1, 10), "closed", 10),
        (2, 1, datetime(2024, 1, 31, 23, 59), "closed", 20),
        (3, 2, datetime(2024, 1, 20), "closed", 30),
        (4, 3, datetime(2024, 1, 20), "closed", 5),
        (5, 4, datetime(2024, 1, 5), "closed", 100),
        (6, 4, datetime(2024, 2, 1), "closed", 999),
        (7, 5, None, "new", 50),
        (8, 6, None, "closed", -1),
        (9, 77, datetime(2024, 1, 5), "closed", None),
        (10, None, datetime(2024, 1, 5), "closed", 1),
    ]
    columns = ("order_id", "customer_id", "order_ts", "status", "amount")
    return shop(
        shoppers=[{"customer_id": n} for n in range(1, 7)],
        shop_orders=[dict(zip(columns, order)) for order in orders],
    )


def test_rfm_mart_scores_customers_and_quarantines_invalid_orders(
    spark, small_shop, location
):
    rfm.rfm_mart(spark, small_shop, location, as_of=date(2024, 1, 31))
    warehouse = Warehouse(spark, location)
    assert rows_of(
        warehouse.read(MART), "customer_id", "recency_days", "total_spend", "rfm_code"
    ) == [
        (1, 0, Decimal(30), "5-5-3"),
        (2, 11, Decimal(30), "3-2-4"),
        (3, 11, Decimal(5), "4-3-2"),
        (4, 26, Decimal(100), "2-4-5"),
        (5, None, Decimal(0), "1-1-1"),
        (6, None, Decimal(0), "1-1-1"),
    ]
    assert rows_of(warehouse.read(QUARANTINE), "order_id", "reasons") == [
        (8, ["no_time", "negative_amount"]),
        (9, ["no_amount", "unknown_customer"]),
        (10, ["no_customer"]),
    ]


def test_mart_failing_quality_checks_is_not_published(
    spark, small_shop, location, monkeypatch
):
    def make_invalid_scores(metrics):
        return metrics.union(metrics).withColumns(
            dict.fromkeys(rfm_operators.SCORES, lit(6))
        )

    published_rows = rows_of(rfm.rfm_mart(spark, small_shop, location))
    monkeypatch.setattr(rfm_operators, "rfm_scores", make_invalid_scores)
    with pytest.raises(
        QualityError, match="one_row_per_shopper: 6 .*r_score_in_range: 12"
    ):
        rfm.rfm_mart(spark, small_shop, location)
    assert rows_of(Warehouse(spark, location).read(MART)) == published_rows


def test_order_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(rfm.rfm_metrics(spark, sample_dir), "formatted")
    assert "EqualTo(status,closed)" in plan and "LessThan(order_ts,2025-01-01" in plan
    assert "note" not in plan and "email" not in plan


def test_recomputing_one_quarter_overwrites_only_its_partition(
    spark, awkward_dir, location
):
    files_before = set(
        rfm.rfm_quarterly_history(spark, awkward_dir, location).inputFiles()
    )
    history_df = rfm.rfm_quarterly_history(
        spark, awkward_dir, location, only=date(2024, 9, 30)
    )
    assert_equals_sql(history_df, rfm.rfm_quarterly_history, awkward_dir)
    rewritten_files = files_before ^ set(history_df.inputFiles())
    assert rewritten_files and all(
        "as_of=2024-09-30" in path for path in rewritten_files
    )


@pytest.mark.parametrize(
    "job", [quality.source_quality_audit, customers.late_dimension_members]
)
def test_rerun_overwrites_stored_table(spark, job, awkward_dir, location):
    job(spark, awkward_dir, location)
    assert_equals_sql(job(spark, awkward_dir, location), job, awkward_dir)


def test_every_record_is_either_clean_or_quarantined(spark, awkward_dir, location):
    quality.quarantine_feed_rows(spark, awkward_dir, location)
    warehouse = Warehouse(spark, location)
    feed_df = read_table(spark, awkward_dir, "sale_feed")
    combined_df = warehouse.read(CLEAN).union(warehouse.read(REFUSED))
    assert rows_of(combined_df, *feed_df.columns) == rows_of(feed_df.distinct())


def test_migration_is_published_only_if_it_reproduces_legacy_table(
    spark, awkward_dir, location, monkeypatch
):
    original_build_fact = shipping_model.build_fact
    with monkeypatch.context() as patch, pytest.raises(
        QualityError, match="old_rows_reproduced"
    ):
        patch.setattr(
            shipping_model,
            "build_fact",
            lambda *args: original_build_fact(*args).filter("row_id != 7"),
        )
        migration.migrate_model(spark, awkward_dir, location)
    assert Warehouse(spark, location).release_no == 0

    shipments_df = migration.migrate_model(spark, awkward_dir, location)
    assert_equals_sql(shipments_df, migration.migrate_model, awkward_dir)
    legacy_df = read_table(spark, awkward_dir, "legacy_shipping")
    rebuilt_df = shipping_model.build_legacy_view(Warehouse(spark, location))
    assert rows_of(rebuilt_df, *legacy_df.columns) == rows_of(legacy_df)


def test_migration_catch_up_preserves_published_ids_and_is_idempotent(
    spark, shop, location
):
    june = datetime(2024, 6, 30)
    july = datetime(2024, 7, 1)
    rows = [
        (1, 1, "M", 10, june),
        (2, 2, "Z", 20, june),
        (3, 1, "A", 11, july),
        (4, 2, None, 99, None),
        (5, 3, "Z", 30, july),
    ]
    columns = ("row_id", "shipment_id", "country", "amount", "state_ts")
    data_dir = shop(legacy_shipping=[dict(zip(columns, row)) for row in rows])
    for _ in range(2):
        report = migration.migration_catch_up(spark, data_dir, location)
        report_columns = (
            "shipment_id",
            "amount",
            "country_id",
            "history_rows",
            "outcome",
        )
        assert rows_of(report, *report_columns) == [
            (1, 11, 4, 2, "updated"),
            (2, 20, 2, 2, "kept"),
            (3, 30, 2, 1, "added"),
        ]
    warehouse = Warehouse(spark, location)
    countries = rows_of(warehouse.read("dim_country"), "country_id", "country")
    assert countries == [(1, "M"), (2, "Z"), (3, None), (4, "A")]
    assert rows_of(shipping_model.build_legacy_view(warehouse), *columns) == rows
