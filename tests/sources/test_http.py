"""Tests for fetch and its transports. URLs, responses and the token are fake; no network is used."""

import io
import urllib.error
import urllib.request

import pytest

from martkit.sources.http import (
    HttpTransport,
    Response,
    fetch,
    build_replay_requests,
    replay_transport,
)
from tests.comparing import rows_of, table


def test_fetch_retries_requests_and_returns_failures_as_rows(spark):
    def flaky_transport(request, attempt):
        if request["url"] == "raises":
            raise TimeoutError("too slow")
        return (
            Response(200, "ok")
            if attempt >= request["works_at"]
            else Response(503, "busy")
        )

    requests_df = table(
        spark, "url string, works_at int", [("a", 1), ("b", 3), ("c", 4), ("raises", 1)]
    )
    assert rows_of(fetch(requests_df, flaky_transport, tasks=2)) == [
        ("a", 1, 200, "ok", None),
        ("b", 3, 200, "ok", None),
        ("c", 3, 503, "busy", None),
        ("raises", 3, None, None, "TimeoutError('too slow')"),
    ]


def test_fetch_distributes_small_input_across_partitions(spark):
    urls_df = spark.range(200).selectExpr("string(id) AS url").distinct()
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    responses_df = fetch(
        urls_df, lambda request, attempt: Response(200, "ok"), tasks=num_tasks
    )
    assert (
        len(set(responses_df.selectExpr("spark_partition_id()", "body").collect()))
        == num_tasks
    )


def test_replay_stops_at_first_success_or_when_responses_are_exhausted(spark):
    log_rows = [
        (3, "a", 200, "second"),
        (1, "a", None, None),
        (2, "a", 200, "first"),
        (4, "b", 500, "x"),
    ]
    log_df = table(
        spark, "response_id int, url string, http_status int, body string", log_rows
    )
    responses_df = fetch(build_replay_requests(log_df), replay_transport, tasks=2)
    assert rows_of(responses_df) == [
        ("a", 2, 200, "first", None),
        ("b", 1, 500, "x", None),
    ]


def test_http_transport_returns_http_errors_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "made-up"}
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO("позже".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport({"Authorization": "made-up"}, backoff_seconds=0)
    assert transport({"url": "https://reports.test/1"}, 2) == Response(429, "позже")


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="only http"):
        HttpTransport()({"url": "file:///notes.txt"}, 1)
