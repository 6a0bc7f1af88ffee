"""Convert web pages to and from WARC records, deduplicating payloads with revisit records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from martkit.functions import ColumnOrName, as_column
from martkit.llm.columns import utf8_bytes
from martkit.llm.lookups import join_skewed_groups, split_by_bloom_filter
from martkit.llm.warc import CHUNK_BYTES
from martkit.session import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1_000,
    chunk_bytes: int = CHUNK_BYTES,
    page_id: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
) -> DataFrame:
    """Build one WARC record per page, chunked for `write_archives`. `captured_at` is in UTC.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    becomes a response and the rest become revisits of it, with no payload. Non-null page ids are
    stored in the WARC-Page-ID header; null ids sort first. Null html becomes an empty payload, a
    null url becomes about:blank, and newlines in a url are escaped. Duplicate rows produce duplicate
    records with the same record id. Empty input produces no records.
    """
    target_uri = coalesce(as_column(url), lit("about:blank"))
    for newline, escaped in (("\r", "%0D"), ("\n", "%0A")):
        target_uri = replace(target_uri, lit(newline), lit(escaped))
    payloads_df = pages.select(
        as_column(page_id).cast("bigint").alias("page_id"),
        target_uri.alias("url"),
        utf8_bytes(html).alias("payload"),
        length(utf8_bytes(html)).alias("size"),
        sha1(utf8_bytes(html)).alias("sha1"),
    )
    record_hash = md5(
        concat_ws(" ", lit(captured_at.isoformat()), "sha1", "page_id", "url")
    )
    payloads_df = payloads_df.withColumns(
        {
            "record_id": _md5_to_uuid(record_hash),
            # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
            "content": unhex(sha2("payload", 256)),
        }
    )
    revisits_df = _find_revisits(
        payloads_df.filter(col("size") >= min_revisit_bytes).drop("payload")
    )
    candidates_df, responses_df = split_by_bloom_filter(
        payloads_df.drop("content"), revisits_df, "record_id"
    )
    records_df = responses_df.unionByName(
        candidates_df.join(revisits_df, "record_id", "left_anti")
    ).unionByName(revisits_df.withColumn("payload", lit(b"")), allowMissingColumns=True)
    return _split_into_chunks(
        records_df.withColumn("head", _build_headers(captured_at)), chunk_bytes
    )


def parse_archived_pages(chunks_df: DataFrame) -> DataFrame:
    """Parse the output of `read_chunks` into one row per response or revisit record.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, url, intact). Length
    and SHA-1 are computed from the bytes actually read; revisits use the referenced response.
    `intact` is true if the SHA-1 matches the record's declared digest. A revisit whose response
    is missing has a null length and digest, and is not intact.
    """
    headers = col("headers")
    records_df = chunks_df.filter(
        headers["warc-type"].isin("response", "revisit")
    ).select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        coalesce(headers["warc-refers-to"], "record_id").alias("response_id"),
        "payload_bytes",
        "payload_sha1",
        "stated_sha1",
    )
    records_df = materialize(records_df, "warc-records")
    is_revisit = col("record_type") == "revisit"
    response_info = struct("page_id", "payload_bytes", "payload_sha1")
    originals_df = records_df.groupBy("response_id").agg(
        count_if(is_revisit).alias("revisits"),
        F.max(when(~is_revisit, response_info)).alias("found"),
    )
    originals_df = materialize(originals_df.filter("revisits > 0"), "revisited")
    revisits_df = join_skewed_groups(
        records_df.filter(is_revisit),
        originals_df,
        "response_id",
        "revisits",
        salt_by="page_id",
    )
    responses_df = records_df.filter(~is_revisit).withColumn("found", response_info)
    digest = col("found.payload_sha1")
    return responses_df.unionByName(revisits_df.drop("revisits")).select(
        "page_id",
        "found.payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        when(is_revisit, col("found.page_id")).alias("refers_to"),
        "url",
        coalesce(digest == col("stated_sha1"), lit(False)).alias("intact"),
    )


def _md5_to_uuid(digest: Column) -> Column:
    """Format a hex MD5 digest as a name-based UUID, setting the version and variant digits."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.+)"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Return records that duplicate another's `content` hash, each with its `original` record."""
    digests_df = materialize(digests_df, "page-digests")
    groups_df = digests_df.groupBy("content").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        count("*").alias("copies"),
    )
    groups_df = materialize(groups_df.filter("copies > 1"), "page-copies")
    joined_df = join_skewed_groups(
        digests_df, groups_df, "content", "copies", salt_by="record_id"
    )
    revisits_df = joined_df.filter(col("record_id") != col("original.record_id"))
    return materialize(revisits_df.drop("content", "copies"), "revisits")


def _build_headers(captured_at: datetime) -> Column:
    """Build a record's WARC and HTTP headers, omitting null fields."""
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    is_revisit = isnotnull("original")
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("bigint") + length("payload"),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _split_into_chunks(records_df: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk = (greatest(length("payload") - 1, lit(0)) / chunk_bytes).cast("int")
    chunk_number = col("chunk_number")
    return records_df.withColumn(
        "chunk_number", explode(sequence(lit(0), last_chunk))
    ).select(
        "record_id",
        chunk_number,
        (chunk_number == last_chunk).alias("is_last"),
        when(chunk_number == 0, col("head")).alias("head"),
        substring("payload", chunk_number * chunk_bytes + 1, chunk_bytes).alias(
            "payload"
        ),
    )
