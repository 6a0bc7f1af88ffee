"""Tests for schema validation, plain Parquet tables and warehouse releases."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martkit.sources import filesystem
from martkit.sources.expiry import expire_releases
from martkit.sources.parquet import overwrite_partitions, write_table
from martkit.sources.releases import ReleaseError
from martkit.sources.tables import SchemaError, read_table
from martkit.sources.warehouse import Warehouse
from tests.comparing import rows_of, settings, table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MONTHLY_SCHEMA = "month date, n int"


def test_read_table_rejects_missing_columns_and_type_mismatches(spark, location):
    cities_df = table(
        spark, "city_id int, city_name string, country string, extra int", []
    )
    cities_df.write.parquet(f"{location}/cities.parquet")
    with pytest.raises(
        SchemaError, match="city_id is int, not bigint; region_name is missing$"
    ):
        read_table(spark, location, "cities")


def test_overwrite_partitions_preserves_other_partition_files(spark, location):
    initial_df = table(
        spark, MONTHLY_SCHEMA, [(None, 1), (JANUARY, 2), (FEBRUARY, 3), (FEBRUARY, 4)]
    )
    initial_files = set(
        write_table(initial_df, location, partition_by=["month"]).inputFiles()
    )
    stored_df = overwrite_partitions(
        table(spark, MONTHLY_SCHEMA, [(FEBRUARY, 9)]), location, ["month"]
    )
    assert rows_of(stored_df) == [(None, 1), (JANUARY, 2), (FEBRUARY, 9)]
    assert len(initial_files & set(stored_df.inputFiles())) == 2


def test_write_table_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, location
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for row in ((JANUARY, 1), (FEBRUARY, 2)):
            stored_df = write_table(
                table(spark, MONTHLY_SCHEMA, [row]), location, partition_by=["month"]
            )
    assert rows_of(stored_df) == [(FEBRUARY, 2)]


def test_release_is_published_atomically(spark, location):
    writer = Warehouse(spark, location)
    writer.write("a", spark.range(1))
    writer.publish()
    snapshot_df = Warehouse(spark, location).read("a")

    writer.write("a", writer.read("a").select((col("id") + 5).alias("id")))
    writer.append("b", spark.range(2))
    reader_before = Warehouse(spark, location)
    assert rows_of(reader_before.read("a")) == [(0,)] and reader_before.get("b") is None

    writer.publish()
    reader_after = Warehouse(spark, location)
    assert (
        rows_of(reader_after.read("a")) == [(5,)]
        and reader_after.read("b").count() == 2
    )
    assert rows_of(snapshot_df) == [(0,)]


def test_concurrent_writer_cannot_overwrite_published_release(spark, location):
    first_writer = Warehouse(spark, location)
    second_writer = Warehouse(spark, location)
    first_writer.progress["winner"] = 1
    first_writer.publish()
    for _ in range(2):
        with pytest.raises(FileExistsError):
            second_writer.publish()
    assert Warehouse(spark, location).progress == {"winner": 1}


def test_write_split_routes_each_row_to_one_table_and_overwrites_both(spark, location):
    warehouse = Warehouse(spark, location)
    for numbers, expected in (
        ([1, 9, None], [[(1,)], [(None,), (9,)]]),
        ([2], [[(2,)], []]),
    ):
        df = table(spark, "n int", zip(numbers))
        split_dfs = warehouse.write_split(df, col("n") < 5, "small", "others")
        assert list(map(rows_of, split_dfs)) == expected


def test_compaction_preserves_rows_and_skips_compacted_parts(spark, location):
    warehouse = Warehouse(spark, location)
    part_counts = []
    for number in range(5):
        warehouse.append("log", spark.range(number, number + 1))
        warehouse.compact("log", at_parts=2)
        part_counts.append(len(warehouse.parts("log")))
    assert part_counts == [1, 1, 2, 2, 3]
    assert rows_of(warehouse.read("log")) == rows_of(spark.range(5))


def test_schema_change_is_rejected_on_append_but_allowed_on_overwrite(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.append("a", spark.range(1))
    with pytest.raises(SchemaError, match="a holds"):
        warehouse.append("a", spark.range(1).toDF("other"))
    assert warehouse.write("a", spark.range(1).toDF("other")).columns == ["other"]


@pytest.fixture
def three_releases(spark, location):
    """Publish January and February, overwrite February twice and leave a fourth run unpublished."""
    warehouse = Warehouse(spark, location)
    for rows in ([(JANUARY, 1), (FEBRUARY, 1)], [(FEBRUARY, 2)], [(FEBRUARY, 3)]):
        warehouse.write_parts(
            "monthly", table(spark, MONTHLY_SCHEMA, rows), col("month")
        )
        warehouse.publish()
    warehouse.write("never_published", spark.range(1))
    write_table(spark.range(1), f"{location}/plain")
    return location


def test_expiry_deletes_only_data_unreferenced_by_retained_releases(
    spark, three_releases
):
    expired = expire_releases(spark, three_releases, keep=2)
    assert list(expired.values()) == [True, True] and not any(
        Path(path).exists() for path in expired
    )
    assert len(list(Path(three_releases, "monthly").rglob("*.parquet"))) == 3
    assert expire_releases(spark, three_releases, keep=2) == {}
    for release_number in (2, 3):
        retained = Warehouse(spark, three_releases, release_number)
        assert rows_of(retained.read("monthly")) == [
            (JANUARY, 1),
            (FEBRUARY, release_number),
        ]
    assert spark.read.parquet(f"{three_releases}/plain").count() == 1
    with pytest.raises(ReleaseError, match="release 1 .* expired"):
        Warehouse(spark, three_releases, 1)


def test_expiry_lists_but_preserves_folders_of_other_processes(
    spark, three_releases, monkeypatch
):
    monkeypatch.setattr(filesystem, "_own_folders", set())
    expired = expire_releases(spark, three_releases, keep=1)
    assert list(expired.values()) == [False] * 3 and all(
        Path(path).exists() for path in expired
    )
