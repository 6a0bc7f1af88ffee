"""Fetch a DataFrame of URLs on the executors using a pluggable transport."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from martkit.session import get_shuffle_partitions

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
MAX_ATTEMPTS = 3

_RESPONSE_SCHEMA = (
    "url string, attempts int, http_status int, body string, failure string"
)
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
    }
)
# Maximum number of response bodies that a task holds in memory at once.
_MAX_BUFFERED_REQUESTS = 256


class Response(NamedTuple):
    """The result of a single attempt. `status` is None on timeout."""

    status: int | None
    body: str | None


# Called with the request row and the 1-based attempt number. Returns None to stop retrying.
Transport = Callable[[Mapping, int], Response | None]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP GET requests, with exponential backoff between attempts."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0

    def __call__(self, request: Mapping, attempt: int) -> Response:
        if not request["url"].lower().startswith(("http://", "https://")):
            raise ValueError("only http and https urls are fetched")
        if attempt > 1:
            time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
        http_request = urllib.request.Request(request["url"])
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return Response(
                response.status, response.read().decode("utf-8", errors="replace")
            )


def replay_transport(request: Mapping, attempt: int) -> Response | None:
    """Replay this attempt's response from the recording attached by `build_replay_requests`."""
    recording = request["recording"] or []
    if attempt > len(recording):
        return None
    return Response(
        recording[attempt - 1]["http_status"], recording[attempt - 1]["body"]
    )


def build_replay_requests(
    responses_df: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    used: DataFrame | None = None,
) -> DataFrame:
    """Build one request per URL in a response log, attaching the responses to replay.

    If `used` is given, include only its URLs and skip the first `attempts` responses for each.
    """
    if used is None:
        responses_df = responses_df.withColumn("attempts", lit(0))
        max_prior_attempts = 0
    else:
        responses_df = responses_df.join(used, "url")
        max_prior_attempts = used.agg(F.max("attempts")).first()[0]
    url_window = Window.partitionBy("url").orderBy("response_id")
    response_struct = struct("response_id", "http_status", "body")
    return (
        responses_df.withColumn("attempt", row_number().over(url_window))
        # A constant limit lets Spark prune responses for hot URLs before the shuffle.
        .filter(col("attempt") <= (max_prior_attempts or 0) + max_attempts)
        .filter((col("attempt") - col("attempts")).between(1, max_attempts))
        .groupBy("url")
        .agg(sort_array(collect_list(response_struct)).alias("recording"))
    )


def fetch(
    requests_df: DataFrame,
    transport: Transport,
    max_attempts: int = MAX_ATTEMPTS,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Fetch each row's `url`, retrying until it returns HTTP 200 or `max_attempts` is reached.

    Returns one row per request with the last attempt's status and body. A transport exception
    counts as a failed attempt and is recorded in `failure`; it never fails the job.
    Concurrency is capped at `tasks` (default: the session's shuffle partition count) times
    `connections_per_task`. Spark may rerun a task, so requests must be idempotent and the result
    should be written to storage before use.
    """

    def fetch_one(request: Mapping) -> dict:
        return _request_with_retries(request, transport, max_attempts)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_REQUESTS):
                    results = pool.map(
                        fetch_one,
                        batch.slice(start, _MAX_BUFFERED_REQUESTS).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(results), _ARROW_RESPONSE_SCHEMA
                    )

    # URL rows are small, so size-based partitioning would put them all in a single task.
    # Partitioning by the hash stops Spark from reusing and coalescing an earlier shuffle on `url`.
    tasks = tasks or get_shuffle_partitions(requests_df.sparkSession)
    return requests_df.repartition(tasks, xxhash64("url")).mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )


def _request_with_retries(
    request: Mapping, transport: Transport, max_attempts: int
) -> dict:
    result = {"url": request["url"], "attempts": 0}
    for attempt in range(1, max_attempts + 1):
        try:
            response, failure = transport(request, attempt), None
        except Exception as error:
            response, failure = Response(None, None), repr(error)
        if response is None:
            break
        result.update(
            attempts=attempt,
            http_status=response.status,
            body=response.body,
            failure=failure,
        )
        if response.status == HTTP_OK:
            break
    return result
