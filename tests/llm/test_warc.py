"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

import gzip
import tracemalloc
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from martkit.llm import jobs, warc
from martkit.llm.web_pages import parse_archived_pages, pages_to_chunks
from tests.comparing import assert_equals_sql, rows_of, table
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12)


def make_warc_record(block: bytes, content_length: int | None = None) -> bytes:
    fields = (
        "warc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n\tline"
    )
    fields += (
        f"\r\nWARC-Payload-Digest: sha1:{b32encode(sha1(block).digest()).decode()}"
    )
    header = f"WARC/1.0\r\n{fields}\r\nContent-Length: {content_length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_archive_contents(archive_dir: str) -> list[bytes]:
    return sorted(
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    )


def round_trip(pages_df, archive_dir: str, **options):
    archives_df = warc.write_archives(
        pages_to_chunks(pages_df, NOON, **options), archive_dir
    )
    return parse_archived_pages(warc.read_chunks(archives_df))


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
def test_job_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_equals_sql(jobs.archive_pages(spark, data_dir), jobs.archive_pages, data_dir)


def test_record_layout_conforms_to_warc_spec(spark, location):
    pages_df = table(spark, SCHEMA, [(7, "http://a.example/\r\nWARC-Type: x", "é")])
    warc.write_archives(pages_to_chunks(pages_df, NOON, chunk_bytes=1), location)
    (content,) = read_archive_contents(location)
    header, block = content.decode().split("\r\n\r\n", 1)
    assert block == (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
        "é\r\n\r\n"
    )
    assert [line for line in header.split("\r\n") if "<urn:uuid:" not in line] == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2024-05-06T12:00:00Z",
        "WARC-Target-URI: http://a.example/%0D%0AWARC-Type: x",
        "WARC-Page-ID: 7",
        f"WARC-Payload-Digest: sha1:{sha1('é'.encode()).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block.encode()) - 4}",
    ]


def test_deduplicates_payloads_of_at_least_1000_bytes(spark, location):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, "a", large_html),
        (3, None, large_html),
        (None, "c", large_html),
        (1, "a", large_html),
    ]
    pages += [
        (4, "d", small_html),
        (5, "e", small_html),
        (6, "f", None),
        (6, "f", None),
    ]
    result_df = round_trip(
        with_conflicting_columns(table(spark, SCHEMA, pages)), location
    )
    assert rows_of(
        result_df, "page_id", "payload_bytes", "record_type", "refers_to", "intact"
    ) == [
        (None, 1000, "revisit", 3, True),
        (1, 1000, "revisit", 3, True),
        (1, 1000, "revisit", 3, True),
        (3, 1000, "response", None, True),
        (4, 999, "response", None, True),
        (5, 999, "response", None, True),
        (6, 0, "response", None, True),
        (6, 0, "response", None, True),
    ]
    assert b"".join(read_archive_contents(location)).count(large_html.encode()) == 1


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    html = "\r\n\r\nWARC/1.1\r\n" + generate_text(1, 50)
    original_dir = f"{tmp_path}/with space"
    copy_dir = f"{tmp_path}/copy"
    pages_df = table(spark, SCHEMA, [(1, "a", html), (2, "b", ""), (3, "c", "x" * 200)])
    input_chunks_df = pages_to_chunks(pages_df, NOON, chunk_bytes=7).coalesce(1)
    assert (
        rows_of(
            warc.write_archives(input_chunks_df, original_dir, file_bytes=1), "records"
        )
        == [(1,)] * 3
    )
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, original_dir), chunk_bytes=100
    )
    expected = [
        (
            start // 100,
            payload[start : start + 100],
            sha1(payload[: start + 100]).hexdigest(),
        )
        for payload in (html.encode(), b"", b"x" * 200)
        for start in range(0, len(payload) or 1, 100)
    ]
    assert rows_of(chunks_df, "chunk_number", "payload", "payload_sha1") == sorted(
        expected
    )
    warc.write_archives(chunks_df, copy_dir)
    assert read_archive_contents(original_dir) == read_archive_contents(copy_dir)


def test_ignores_files_from_failed_attempts_and_rejects_existing_directory(
    spark, location
):
    chunks_df = pages_to_chunks(table(spark, SCHEMA, [(1, "a", "text")]), NOON)
    warc.write_archives(chunks_df, location)
    Path(location, "left-behind.warc.gz").write_bytes(b"\x1f\x8b")
    assert warc.read_chunks(warc.list_archives(spark, location)).count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks_df, location)


def test_reads_archives_written_by_other_tools(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(make_warc_record(b"one\r\n\r\ntwo"))
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"") + make_warc_record(b"\xff"))
    )
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert rows_of(chunks_df, "payload", "headers.note") == [
        (payload, "folded line") for payload in (b"", b"one\r\n\r\ntwo", b"\xff")
    ]
    assert chunks_df.filter("payload_sha1 = stated_sha1").count() == 3


@pytest.mark.parametrize(
    "damaged",
    [make_warc_record(b"abc", 2), make_warc_record(b"abc", 99), b"<html>\r\n\r\n"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, damaged):
    path = tmp_path / "broken.warc"
    path.write_bytes(make_warc_record(b"fine") + damaged)
    with pytest.raises(warc.WarcError, match="broken.warc"):
        list(warc._read_archive(path.as_uri(), 10))


def test_reads_oversized_record_with_bounded_memory(tmp_path):
    path = tmp_path / "large.warc.gz"
    payload_bytes = 50 << 20
    path.write_bytes(gzip.compress(make_warc_record(bytes(payload_bytes)), 1))
    tracemalloc.start()
    bytes_read = sum(
        len(row[4]) for row in warc._read_archive(path.as_uri(), warc.CHUNK_BYTES)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == payload_bytes and peak_memory < payload_bytes / 10


@pytest.mark.parametrize("lost", [0, 1, 2])
def test_write_rejects_record_with_missing_chunk(spark, location, lost):
    chunks_df = pages_to_chunks(
        table(spark, SCHEMA, [(1, "a", "abc")]), NOON, chunk_bytes=1
    )
    with pytest.raises(PythonException, match="out of order|is missing"):
        warc.write_archives(chunks_df.filter(f"chunk_number != {lost}"), location)


def test_empty_input_writes_no_records(spark, location):
    assert round_trip(
        table(spark, SCHEMA, []), location
    ).isEmpty() and not read_archive_contents(location)
