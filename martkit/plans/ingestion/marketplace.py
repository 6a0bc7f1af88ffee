"""Ingest daily turnover reports from a marketplace's paginated API.

The jobs take a `requests` DataFrame with a `url` column, and a `transport` that defaults to HTTP.
Without `requests` they replay the responses recorded in `api_responses` and make no network calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    trim,
    when,
)

from martkit.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    json_array,
    json_field,
    parse_json_variant,
)
from martkit.functions.labels import first_matching_label
from martkit.functions.money import from_cents, money_sum, zero_if_null
from martkit.functions.parsing import parse_date
from martkit.operators.joins import dimension_lookup, replace_groups
from martkit.operators.versions import latest_struct
from martkit.plans.shop import categories_by_sku, open_warehouse
from martkit.session import materialize, clone_session
from martkit.sources import http
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

ANSWERS = "report_answers"
RECORDS = "report_records"
FAILURES = "report_failures"
MART = "marketplace_turnover"

# Report record fields and their required JSON types.
RECORD_FIELDS = {
    "sku": "string",
    "city": "string",
    "units": "bigint",
    "amount_cents": "bigint",
}


def fetch_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    requests: DataFrame | None = None,
    transport: http.Transport | None = None,
) -> DataFrame:
    """Fetch the report pages with retries and return one row per record.

    A failed, invalid or empty page produces a single row with `record_no` 0.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    _fetch_new(data_dir, warehouse, requests, transport)
    _stage_new(warehouse)
    # Return a page's records even if it has no valid report date.
    error = nullif("error", lit("bad_day"))
    return (
        warehouse.read(RECORDS)
        .withColumn("error", error)
        .drop("report_date", "fetch_no")
    )


def extract_to_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    requests: DataFrame | None = None,
    transport: http.Transport | None = None,
) -> DataFrame:
    """Fetch and stage the report pages, and publish daily turnover by product category.

    Only responses that are not yet staged are parsed. `report_failures` lists the failed pages
    and their errors.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    _fetch_new(data_dir, warehouse, requests, transport)
    return _publish_turnover(data_dir, warehouse)


def retry_failed_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    requests: DataFrame | None = None,
    transport: http.Transport | None = None,
) -> DataFrame:
    """Retry only the URLs in `report_failures` and backfill their missing records.

    Only mart dates with new records are recomputed, and URLs that fail again stay listed.
    Returns the outcome of every URL, with its attempts, record count and revenue.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if _list_unpublished_fetches(warehouse):
        _publish_turnover(data_dir, warehouse)
    failures = warehouse.read(FAILURES).select("url", "attempts")
    if requests is None and transport is None:
        replay_requests = http.build_replay_requests(
            read_table(spark, data_dir, "api_responses"), used=failures
        )
        requests = replay_requests
        transport = http.replay_transport
    retry_requests = failures.select("url")
    if requests is not None:
        retry_requests = retry_requests.join(
            requests.dropDuplicates(["url"]), "url", "left"
        )
    _fetch(warehouse, retry_requests, transport)
    _publish_turnover(data_dir, warehouse, only_new_dates=True)
    return _get_url_outcomes(warehouse)


def fetch_and_retry(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    requests: DataFrame | None = None,
    transport: http.Transport | None = None,
) -> DataFrame:
    """Run `extract_to_mart`, then `retry_failed_pages` to recover from transient outages."""
    location = open_warehouse(spark, warehouse_dir).location
    extract_to_mart(spark, data_dir, location, requests, transport)
    return retry_failed_pages(spark, data_dir, location, requests, transport)


def parse_reports(responses: DataFrame) -> DataFrame:
    """Parse stored responses into typed records, numbered from 1 within each page."""
    succeeded = col("http_status").eqNullSafe(http.HTTP_OK)
    day = json_field("page", "day", "string")
    pages = (
        responses.withColumn("page", parse_json_variant(when(succeeded, col("body"))))
        .withColumn("records", json_array("page", "records"))
        .withColumn("report_date", when(day == trim(day), parse_date(day)))
    )
    error_rules = {
        "request_failed": ~succeeded,
        "bad_payload": isnull("records"),
        "bad_day": isnull("report_date"),
    }
    page_columns = (
        "url",
        "attempts",
        "http_status",
        "error",
        "report_date",
        "fetch_no",
    )
    records = pages.withColumn("error", first_matching_label(error_rules)).select(
        *page_columns, posexplode_outer("records").alias("place", "record")
    )
    return records.select(
        "url",
        zero_if_null(col("place") + 1).alias("record_no"),
        *page_columns[1:],
        *[
            json_field("record", name, data_type).alias(name)
            for name, data_type in RECORD_FIELDS.items()
        ],
    )


def _fetch_new(
    data_dir: str,
    warehouse: Warehouse,
    requests: DataFrame | None,
    transport: http.Transport | None,
) -> None:
    """Fetch the URLs that have no stored response yet, and publish the raw responses."""
    if requests is None:
        requests = http.build_replay_requests(
            read_table(warehouse.spark, data_dir, "api_responses")
        )
        transport = transport or http.replay_transport
    else:
        requests = requests.dropDuplicates(["url"])
    if warehouse.has(ANSWERS):
        requests = requests.join(warehouse.read(ANSWERS), "url", "left_anti")
    _fetch(warehouse, requests, transport)


def _fetch(
    warehouse: Warehouse, requests: DataFrame, transport: http.Transport | None
) -> None:
    fetch_no = len(warehouse.parts(ANSWERS)) + 1
    responses = http.fetch(requests, transport or http.HttpTransport())
    warehouse.append(
        ANSWERS, responses.withColumn("fetch_no", lit(fetch_no)), str(fetch_no)
    )
    warehouse.publish()


def _stage_new(warehouse: Warehouse) -> None:
    """Parse the published responses that are not yet staged, one part at a time."""
    published = Warehouse(
        clone_session(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF), warehouse.location
    )
    for part in set(warehouse.parts(ANSWERS)) - set(warehouse.parts(RECORDS)):
        warehouse.append(RECORDS, parse_reports(published.read(ANSWERS, [part])), part)


def _list_unpublished_fetches(warehouse: Warehouse) -> list[str]:
    """List the fetches whose responses have not been loaded into the mart."""
    watermark = warehouse.progress.get(MART, 0)
    return [part for part in warehouse.parts(ANSWERS) if int(part) > watermark]


def _publish_turnover(
    data_dir: str, warehouse: Warehouse, only_new_dates: bool = False
) -> DataFrame:
    _stage_new(warehouse)
    staged = warehouse.read(RECORDS)
    is_valid = isnull("error") & (col("record_no") > 0)
    # If a fetch received no response at all, keep the error from the previous fetch.
    pages = staged.filter(col("record_no") <= 1).withColumn(
        "answered", col("attempts") > 0
    )
    url_statuses = pages.groupBy("url").agg(
        F.sum("attempts").alias("attempts"),
        latest_struct(["http_status", "error"], ["answered", "fetch_no"]).alias("last"),
    )
    warehouse.write(
        FAILURES,
        url_statuses.select("url", "attempts", "last.*").filter(isnotnull("error")),
    )

    records = staged.filter(is_valid)
    existing_mart = None
    if only_new_dates:
        new_records = warehouse.read(
            RECORDS, _list_unpublished_fetches(warehouse)
        ).filter(is_valid)
        affected_dates = materialize(
            new_records.select("report_date").distinct(), "recovered-dates"
        )
        records = records.join(affected_dates, "report_date", "left_semi")
        existing_mart = warehouse.read(MART)
    turnover = _aggregate_turnover(
        records, read_table(warehouse.spark, data_dir, "products")
    )
    mart = warehouse.write(
        MART, replace_groups(existing_mart, turnover, ["report_date"])
    )
    warehouse.progress[MART] = len(warehouse.parts(ANSWERS))
    warehouse.publish()
    return mart


def _get_url_outcomes(warehouse: Warehouse) -> DataFrame:
    is_valid = isnull("error")
    pages = (
        warehouse.read(RECORDS)
        .groupBy("url", "fetch_no", "attempts")
        .agg(
            count_if(is_valid & (col("record_no") > 0)).alias("records"),
            F.sum(when(is_valid, from_cents("amount_cents"))).alias("revenue"),
        )
    )
    first_attempts = min_by("attempts", "fetch_no")
    url_totals = pages.groupBy("url").agg(
        first_attempts.alias("first_attempts"),
        (F.sum("attempts") - first_attempts).cast("int").alias("retry_attempts"),
        F.sum("records").alias("record_count"),
        money_sum("revenue").alias("revenue"),
    )
    outcome_rules = {
        "loaded": is_valid & (col("retry_attempts") == 0),
        "recovered": is_valid,
        "bad_payload": col("http_status") == http.HTTP_OK,
    }
    return url_totals.join(warehouse.read(FAILURES), "url", "left").select(
        "url",
        "first_attempts",
        "retry_attempts",
        first_matching_label(outcome_rules, "request_failed").alias("outcome"),
        "record_count",
        "revenue",
    )


def _aggregate_turnover(records: DataFrame, products: DataFrame) -> DataFrame:
    sku_totals = records.groupBy("report_date", "sku").agg(
        count("*").alias("records"),
        F.sum("units").alias("units"),
        F.sum(from_cents("amount_cents")).alias("revenue"),
    )
    return (
        dimension_lookup(
            sku_totals,
            categories_by_sku(products),
            "sku",
            ["category"],
            found="matched",
        )
        .groupBy("report_date", "category")
        .agg(
            F.sum("records").alias("record_count"),
            zero_if_null(F.sum(when(~col("matched"), col("records")))).alias(
                "unmatched_records"
            ),
            zero_if_null(F.sum("units")).alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )
