"""Tests for ingesting files, report pages and database extracts. All test data is synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal

from martkit.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from martkit.plans import ingestion
from martkit.plans.ingestion import activity_files, marketplace
from martkit.sources.files import LandingFolder
from martkit.sources.http import Response
from martkit.sources.warehouse import Warehouse
from tests.awkward_shop import HEADER
from tests.comparing import rows_of, table

VALID_LINE = "2024-12-01 10:00:00,ann,view,A-1,,"
ANONYMOUS_LINE = "2024-12-01 10:00:00,,view,A-1,,"
PREVIOUS_DAY_LINE = "2024-11-30 10:00:00,ann,view,A-1,,"


def make_manifest(spark, *file_names):
    rows = [(name, date(2024, 12, 1), datetime(2024, 12, 2, 8)) for name in file_names]
    return table(
        spark, "file_name string, business_date date, due_at timestamp_ntz", rows
    )


def write_landing_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join([HEADER, *lines, ""]))
    return str(folder)


def test_arrival_report_uses_folder_listing_and_modification_times(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, punctual=[VALID_LINE], late=["broken"], empty=[], stray=[VALID_LINE]
    )
    os.utime(tmp_path / "punctual", (0, datetime(2024, 12, 1).timestamp()))
    manifest = make_manifest(spark, "punctual", "late", "empty", "absent")
    assert rows_of(
        ingestion.report_arrivals(spark, landing_dir, manifest).drop("arrived_at")
    ) == [
        ("absent", 0, "missing", False),
        ("empty", 0, "empty", False),
        ("late", 1, "late", True),
        ("punctual", 1, "ok", True),
        ("stray", 1, "unexpected", True),
    ]
    activity_df = ingestion.read_activity(spark, landing_dir)
    assert rows_of(activity_df, "login", "corrupt_line") == [
        (None, "broken"),
        ("ann", None),
        ("ann", None),
    ]


def test_restart_loads_new_files_without_duplicates(spark, tmp_path, location):
    lines_at_thresholds = (
        ["broken"] * 10
        + [PREVIOUS_DAY_LINE] * 45
        + [ANONYMOUS_LINE] * 18
        + [VALID_LINE] * 27
    )
    landing_dir = write_landing_files(
        tmp_path / "landing",
        a=lines_at_thresholds,
        b=["broken", VALID_LINE],
        c=[],
        stray=[VALID_LINE],
    )
    manifest = make_manifest(spark, *"abcde")
    first_report = ingestion.load_activity_files(spark, landing_dir, manifest, location)
    assert [row[1] for row in rows_of(first_report)] == [
        "loaded",
        "malformed",
        "empty",
        "missing",
        "missing",
    ]

    write_landing_files(
        tmp_path / "landing", c=[VALID_LINE], d=[PREVIOUS_DAY_LINE], e=[ANONYMOUS_LINE]
    )
    assert rows_of(
        ingestion.load_activity_files(spark, landing_dir, manifest, location)
    ) == [
        ("a", "loaded", 100, 10, 90),
        ("b", "malformed", 2, 1, 0),
        ("c", "loaded", 1, 0, 1),
        ("d", "wrong_day", 1, 0, 0),
        ("e", "anonymous", 1, 0, 0),
    ]
    warehouse = Warehouse(spark, location)
    assert warehouse.read(activity_files.TARGET).count() == 91
    quarantined = rows_of(warehouse.read(activity_files.QUARANTINE))
    assert quarantined == [("a", "broken")] * 10 + [("b", "broken")]


def test_zero_byte_file_is_reported_as_empty_or_unexpected(spark, tmp_path):
    for name in ("listed", "stray"):
        (tmp_path / name).touch()
    report = ingestion.report_arrivals(
        spark, str(tmp_path), make_manifest(spark, "listed")
    )
    assert rows_of(report, "file_name", "state") == [
        ("listed", "empty"),
        ("stray", "unexpected"),
    ]


def test_corrected_file_loads_once_and_processed_files_are_skipped(
    spark, tmp_path, location, monkeypatch
):
    original_read_listed = LandingFolder.read_listed
    opened_files = []

    def spy_read_listed(folder, files):
        lines_df = original_read_listed(folder, files)
        opened_files.append(
            sorted(path.rpartition("/")[2] for path in lines_df.inputFiles())
        )
        return lines_df

    monkeypatch.setattr(LandingFolder, "read_listed", spy_read_listed)
    for files in (
        {
            "a": [VALID_LINE],
            "b": ["broken", VALID_LINE],
            "c": ["broken"],
            "stray": [VALID_LINE],
        },
        {"a": [VALID_LINE] * 5, "b": [VALID_LINE + "é", VALID_LINE + '"a,""b"']},
        {"b": [VALID_LINE]},
    ):
        landing_dir = write_landing_files(tmp_path / "landing", **files)
        ingestion.load_activity_files(
            spark, landing_dir, make_manifest(spark, *"abc"), location
        )
    assert opened_files == [["a", "b", "c"], ["b"], []]
    assert rows_of(ingestion.file_load_history(spark, location)) == [
        *[("a", run, "loaded", 1, 0) for run in (1, 2, 3)],
        ("b", 1, "malformed", 0, 0),
        *[("b", run, "loaded", 2, 5) for run in (2, 3)],
        *[("c", run, "malformed", 0, 0) for run in (1, 2, 3)],
        *[("stray", run, "unexpected", 0, 0) for run in (1, 2, 3)],
    ]


def test_pages_with_duplicate_json_keys_load_when_session_disallows_them(
    spark, empty_dir
):
    bodies = {
        "top": '{"day": "x", "day": "2024-12-01", "records": [{"amount_cents": 100}]}',
        "inner": '{"day": "2024-12-01", "records": [{"amount_cents": 1, "amount_cents": 200}]}',
    }
    options = {
        "requests": table(spark, "url string", zip(bodies)),
        "transport": lambda request, attempt: Response(200, bodies[request["url"]]),
    }
    records_df = ingestion.fetch_extracts(spark, empty_dir, **options)
    actual = rows_of(records_df, "url", "error", "amount_cents")
    assert actual == [("inner", None, 200), ("top", None, 100)]
    assert rows_of(
        ingestion.extract_to_mart(spark, empty_dir, **options), "revenue"
    ) == [(3,)]
    assert [*map(spark.conf.get, ALLOW_DUPLICATE_KEYS_CONF)] == ["false"]


def test_retry_requests_only_failed_urls_and_backfills_mart(spark, empty_dir, location):
    page = '{"day": "2024-12-0%d", "records": [{"amount_cents": 100}, {}]}'

    def make_transport(**bodies):
        def fake_transport(request, attempt):
            body = bodies.get(request["url"], page % 9)
            return Response(200 if body else 500, body)

        return fake_transport

    requests_df = table(
        spark, "url string", zip(["good", "other", "down", "cut", "dead"])
    )
    initial_transport = make_transport(
        good=page % 1, other=page % 2, down=None, cut="{", dead=None
    )
    ingestion.extract_to_mart(
        spark, empty_dir, location, requests_df, initial_transport
    )
    for retry_transport in (
        make_transport(down=page % 1, cut="[]", dead=None),
        make_transport(cut=page % 3, dead=None),
    ):
        report = ingestion.retry_failed_pages(
            spark, empty_dir, location, transport=retry_transport
        )
    assert rows_of(report) == [
        ("cut", 1, 2, "recovered", 2, 1),
        ("dead", 3, 6, "request_failed", 0, 0),
        ("down", 3, 1, "recovered", 2, 1),
        ("good", 1, 0, "loaded", 2, 1),
        ("other", 1, 0, "loaded", 2, 1),
    ]
    warehouse = Warehouse(spark, location)
    mart = rows_of(warehouse.read(marketplace.MART), "report_date", "revenue")
    assert mart == [
        (date(2024, 12, 1), 2),
        (date(2024, 12, 2), 1),
        (date(2024, 12, 3), 1),
    ]
    assert rows_of(warehouse.read(marketplace.FAILURES)) == [
        ("dead", 9, 500, "request_failed")
    ]


def test_legacy_sale_extracts_get_current_column_names_and_defaults(spark, tmp_path):
    line = '{"record_id": 1, "sold_at": "2024-03-10T02:30:00.000001", "payment_amount": "5"}'
    (tmp_path / "old.json").write_text(line)
    assert rows_of(ingestion.read_sale_extracts(spark, str(tmp_path))) == [
        (1, None, None, datetime(2024, 3, 10, 2, 30, 0, 1), "5", "shipped", None)
    ]


def test_stored_urls_are_not_requested_again(spark, empty_dir, location):
    def run_extract(bodies):
        def fake_transport(request, attempt):
            body = bodies[request["url"]]
            return Response(200 if body else 500, body)

        requests_df = table(spark, "url string", zip([*bodies, *bodies]))
        return rows_of(
            ingestion.extract_to_mart(
                spark, empty_dir, location, requests_df, fake_transport
            )
        )

    page = '{"day": "2024-12-01", "records": [{"units": 2, "amount_cents": 150}]}'
    initial_bodies = {
        "a": page,
        "down": None,
        "cut": page[:-1],
        "undated": '{"records": [{}]}',
    }
    assert run_extract(initial_bodies) == [
        (date(2024, 12, 1), None, 1, 1, 2, Decimal("1.50"))
    ]
    assert run_extract(dict.fromkeys([*initial_bodies, "b"], page)) == [
        (date(2024, 12, 1), None, 2, 2, 4, 3)
    ]
    assert rows_of(Warehouse(spark, location).read(marketplace.FAILURES)) == [
        ("cut", 1, 200, "bad_payload"),
        ("down", 3, 500, "request_failed"),
        ("undated", 1, 200, "bad_day"),
    ]
