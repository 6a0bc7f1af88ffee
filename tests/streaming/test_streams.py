"""Tests for streaming jobs across restarts and crashes. All input lines and sales are synthetic."""

import os
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from martkit import streaming
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse
from martkit.streaming.activity import RAW_LINES, summarise_files
from martkit.streaming.sales import DAILY_MART
from tests.awkward_shop import HEADER
from tests.comparing import rows_of, table

DEC_1 = date(2024, 12, 1)
DEC_2 = date(2024, 12, 2)
DEC_9 = date(2024, 12, 9)


def at_noon(day):
    return datetime(day.year, day.month, day.day, 12)


def make_sale(record_id, sale_id, sold_on, amount="1", **overrides):
    row = {
        "record_id": record_id,
        "batch_date": DEC_9,
        "sale_id": sale_id,
        "amount": amount,
    }
    return row | {"sold_at": at_noon(sold_on), "customer_id": 1} | overrides


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job and fails it just before or after it publishes a batch."""

    def run_with_crash(job, after_publish):
        original_publish = Warehouse.publish

        def failing_publish(warehouse):
            if after_publish:
                original_publish(warehouse)
            raise ConnectionError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Warehouse, "publish", failing_publish)
            job()

    return run_with_crash


@pytest.fixture
def feed(spark, shop, tmp_path, location, crash):
    """Return a helper that appends each batch and runs a job; the second run fails and is retried."""

    def run_batches(
        job, table_name, *batches, crash_after_publishing=True, **lookup_tables
    ):
        source_dir = str(tmp_path / "source")
        run_job = partial(
            job, spark, source_dir, warehouse_dir=location, **lookup_tables
        )
        results = []
        for batch_index, rows in enumerate(batches):
            read_table(spark, shop(**{table_name: rows}), table_name).write.mode(
                "append"
            ).parquet(source_dir)
            if batch_index == 1:
                crash(run_job, crash_after_publishing)
            results.append(rows_of(run_job()))
        return results

    return run_batches


def test_upsert_ignores_late_arriving_older_version(feed):
    batch_1 = [
        make_sale(5, 1, DEC_2, " 7.5"),
        make_sale(2, 2, DEC_1),
        make_sale(9, None, DEC_1),
    ]
    batch_2 = [
        make_sale(6, 1, DEC_1, batch_date=DEC_1),
        make_sale(3, 2, DEC_9, "n/a"),
        batch_1[0],
    ]
    _, fact_rows = feed(streaming.stream_upsert_fact, "sale_feed", batch_1, batch_2)
    assert [(row[0], row[1], row[5]) for row in fact_rows] == [
        (1, 5, 7.5),
        (2, 3, None),
    ]


def test_daily_mart_retracts_previous_values_of_corrected_sales(feed):
    batch_1 = [
        make_sale(1, 1, DEC_1, "10"),
        make_sale(2, 2, DEC_2, "20"),
        make_sale(3, 3, DEC_2, "30"),
    ]
    batch_2 = [
        make_sale(4, 1, DEC_9, "15"),
        make_sale(5, 2, DEC_2, "20", status="refunded"),
    ]
    assert feed(streaming.stream_daily_mart, "sale_feed", batch_1, batch_2) == [
        [(DEC_1, 1, 0, 10), (DEC_2, 2, 0, 50)],
        [(DEC_2, 2, 1, 30), (DEC_9, 1, 0, 15)],
    ]


def test_quality_monitor_detects_duplicates_across_restarts(spark, feed):
    batch = [make_sale(n, n, DEC_1, product_id=1) for n in range(9)]
    batch.append(make_sale(9, None, DEC_1, product_id=2))
    products_df = table(spark, "product_id bigint", [(1,)])
    actual = feed(
        streaming.stream_quality_monitor,
        "sale_feed",
        batch,
        batch[:2],
        products=products_df,
    )
    assert actual == [[(DEC_9, 10, 0, 1, 0, 1, False)], [(DEC_9, 12, 2, 1, 0, 1, True)]]


def test_rfm_metrics_exclude_orders_that_are_no_longer_closed(spark, shop, feed):
    def make_event(log_id, order_id, status, day):
        return {
            "log_id": log_id,
            "order_id": order_id,
            "status": status,
            "changed_at": at_noon(day),
        }

    order_rows = [
        (1, 7, at_noon(DEC_1), 10),
        (2, 7, at_noon(DEC_2), 20),
        (3, 8, at_noon(DEC_1), 5),
    ]
    columns = ("order_id", "customer_id", "order_ts", "amount")
    data_dir = shop(shop_orders=[dict(zip(columns, order)) for order in order_rows])
    batch_1 = [make_event(n, n, "closed", DEC_2) for n in (1, 2, 3, 99)]
    batch_2 = [
        make_event(5, 1, "new", DEC_1),
        make_event(6, 2, "cancelled", DEC_9),
        make_event(7, 3, "paid", DEC_2),
    ]
    orders_df = read_table(spark, data_dir, "shop_orders")
    assert feed(
        streaming.stream_rfm_metrics,
        "order_status_log",
        batch_1,
        batch_2,
        orders=orders_df,
    ) == [
        [(7, DEC_2, 2, 30), (8, DEC_1, 1, 5)],
        [(7, DEC_1, 1, 10)],
    ]


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_aggregation_state_is_recovered_after_crash(
    spark, feed, crash_after_publishing
):
    lines = [
        {"line_text": text}
        for text in ("2024-12-01 12:59:59,ann,buy,A-1,2,", HEADER, "x")
    ]
    *_, mart_rows = feed(
        streaming.stream_activity_mart,
        "landing_lines",
        *[lines] * 3,
        crash_after_publishing=crash_after_publishing,
        products=table(
            spark, "product_id int, sku string, category string", [(1, "A-1", "toys")]
        ),
    )
    assert mart_rows == [(at_noon(DEC_1), "buy", "toys", 3, 6)]


def test_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, location, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ingest = partial(streaming.ingest_new_files, spark, str(landing_dir), location)
    assert ingest().isEmpty()
    (landing_dir / "a b.csv").write_text(f"{HEADER}\nx\n\nx\n")
    assert rows_of(ingest()) == [("a b.csv", 2, "x")] * 2

    (landing_dir / "old.csv").write_text("y\n")
    os.utime(landing_dir / "old.csv", (0, datetime(2001, 1, 1).timestamp()))
    original_publish = Warehouse.publish

    def publish_then_fail(warehouse):
        original_publish(warehouse)
        if warehouse.read(RAW_LINES).count() == 3:
            raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Warehouse, "publish", publish_then_fail)
        ingest()
    assert rows_of(summarise_files(ingest())) == [
        ("a b.csv", 2, 2, 1),
        ("old.csv", 3, 1, 1),
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, feed, location
):
    warehouse = Warehouse(spark, location)
    warehouse.progress[DAILY_MART] = 7
    warehouse.publish()
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        feed(streaming.stream_daily_mart, "sale_feed", [make_sale(1, 1, DEC_1)])
