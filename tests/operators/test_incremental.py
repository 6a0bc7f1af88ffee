"""Incremental fact and mart updates must match a full rebuild and touch only affected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martkit.operators import facts
from martkit.operators.facts import FactTable
from martkit.operators.marts import (
    MartSpec,
    adjust_totals,
    build_period_mart,
    refresh_mart,
)
from martkit.sources.warehouse import Warehouse
from tests.comparing import rows_of, table

SALES_SCHEMA = "sale int, version int, day date, amount int"
FACT = FactTable("sales", "sale", ("version",), "day", period="month")

# 31 January and 1 February 2024 fall in the same week.
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
MAR_5, MAY_9 = date(2024, 3, 5), date(2024, 5, 9)
FIRST_BATCH = [
    (1, 1, JAN_31, 10),
    (2, 1, FEB_1, 20),
    (3, 1, MAR_5, 30),
    (4, 2, None, 40),
]
SECOND_BATCH = [
    (2, 2, FEB_1, 25),
    (3, 2, MAY_9, 30),
    (4, 1, JAN_31, 99),
    (None, 1, JAN_31, 99),
]


@pytest.fixture
def warehouse(spark, location):
    seeded_warehouse = Warehouse(spark, location)
    FACT.upsert(seeded_warehouse, table(spark, SALES_SCHEMA, FIRST_BATCH))
    return seeded_warehouse


def test_upsert_is_append_only_and_compaction_rewrites_only_changed_partitions(
    spark, warehouse
):
    initial_files = warehouse.read(FACT.name).inputFiles()
    unchanged_files = warehouse.read(FACT.name, ["2024-01-01", "none"]).inputFiles()
    changes = FACT.upsert(warehouse, table(spark, SALES_SCHEMA, SECOND_BATCH * 2))
    assert rows_of(warehouse.read(FACT.name)) == [
        FIRST_BATCH[0],
        *SECOND_BATCH[:2],
        FIRST_BATCH[3],
    ]
    assert (rows_of(changes.before), rows_of(changes.after)) == (
        FIRST_BATCH[1:3],
        SECOND_BATCH[:2],
    )
    assert set(initial_files) < set(warehouse.read(FACT.name).inputFiles())

    FACT.compact(warehouse)
    assert rows_of(warehouse.read(FACT.name)) == [
        FIRST_BATCH[0],
        *SECOND_BATCH[:2],
        FIRST_BATCH[3],
    ]
    assert warehouse.parts(FACT.name) == [
        "2024-01-01",
        "2024-02-01",
        "2024-05-01",
        "none",
    ]
    assert set(unchanged_files) == set(initial_files) & set(
        warehouse.read(FACT.name).inputFiles()
    )


def test_partition_reads_reflect_moved_deleted_and_reinserted_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(facts, "COMPACT_AT", 3)
    expected = {row[0]: row for row in FIRST_BATCH}
    for sale_id, row in [
        (1, (1, 2, MAR_5, 11)),
        (1, (1, 3, MAY_9, 12)),
        (2, None),
        (1, (1, 1, JAN_31, 10)),
        (2, (2, 5, MAR_5, 21)),
    ]:
        removed = table(
            spark, SALES_SCHEMA, filter(None, [expected.pop(sale_id, None)])
        )
        FACT.replace(
            warehouse, removed, table(spark, SALES_SCHEMA, filter(None, [row]))
        )
        expected |= {sale_id: row} if row else {}
        warehouse.publish()
        published = Warehouse(spark, warehouse.location)
        assert rows_of(published.read(FACT.name)) == sorted(expected.values())
        march_rows = sorted(row for row in expected.values() if row[2] == MAR_5)
        assert rows_of(published.read(FACT.name, ["2024-03-01"])) == march_rows
    assert sum("_part=" not in folder for folder in warehouse.folders_in_use()) == 2


def test_replayed_batch_writes_no_partitions(spark, warehouse):
    folders = warehouse.folders_in_use()
    changes = FACT.upsert(warehouse, table(spark, SALES_SCHEMA, FIRST_BATCH))
    assert changes.after.isEmpty() and changes.before.isEmpty()
    assert warehouse.folders_in_use() == folders


@pytest.mark.parametrize("period", ["day", "week", "year"])
def test_refreshed_and_adjusted_marts_match_full_rebuild(spark, warehouse, period):
    spec = MartSpec(
        "day", period, "start", [], {"n": count("*"), "total": F.sum("amount")}
    )
    old_mart = build_period_mart(warehouse.read(FACT.name), spec)
    changes = FACT.upsert(
        warehouse, table(spark, SALES_SCHEMA, [*SECOND_BATCH, (5, 1, None, 1)])
    )
    rebuilt = rows_of(build_period_mart(warehouse.read(FACT.name), spec))
    affected_facts = FACT.read_around(warehouse, changes, period)
    assert (
        rows_of(refresh_mart(old_mart, affected_facts, changes.times, spec)) == rebuilt
    )
    added = build_period_mart(changes.after, spec)
    retracted = build_period_mart(changes.before, spec)
    assert rows_of(adjust_totals(old_mart, added, ["start"], retracted)) == rebuilt


def test_refresh_does_not_recompute_unaffected_periods(spark):
    spec = MartSpec("day", "day", "start", [], {"total": F.sum("amount")})
    stored = table(spark, "start date, total bigint", [(JAN_31, -1), (FEB_1, -1)])
    fact = table(spark, SALES_SCHEMA, FIRST_BATCH[:2])
    refreshed = refresh_mart(
        stored, fact, fact.filter("sale = 2"), spec, flag="recomputed"
    )
    assert rows_of(refreshed) == [(JAN_31, -1, False), (FEB_1, 20, True)]
