"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

A record is a sequence of rows keyed by (record_id, chunk_number), each with at most `chunk_bytes`
of payload. The reader and writer stream these rows rather than buffering whole records, regardless
of size. Each record is a separate gzip member, as web archiving tools expect.

Executors open the archives with pyarrow's file systems: a shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.llm.workers import Batches, map_batches
from martkit.sources import filesystem

CHUNK_BYTES = 1 << 16

# `head` is set on a record's first chunk and holds all bytes before the payload. The payload length
# and digest are cumulative. The last chunk has the WARC `headers`, with lowercase names, and the
# payload digest they declare. Digests are hex-encoded.
CHUNK_SCHEMA = """
    record_id string, chunk_number int, is_last boolean, head binary, payload binary,
    payload_bytes bigint, payload_sha1 string, headers map<string,string>, stated_sha1 string"""

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_MAX_HEAD_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22


class WarcError(ValueError):
    """Raised when an archive or a DataFrame of chunks is truncated or out of order."""


def write_archives(
    chunks_df: DataFrame, output_dir: str, *, file_bytes: int = 1 << 30, level: int = 3
) -> DataFrame:
    """Write chunks to archives of about `file_bytes` each in a new `output_dir`.

    A record's chunks must be consecutive within a partition, as in the output of `read_chunks` and
    `pages_to_chunks`. Returns the manifest (path, records, bytes), which is also saved as `manifest`
    in `output_dir`. Each task attempt writes uniquely named files, and only committed attempts are
    listed. A lost executor can therefore leave an orphan file, but no record is listed twice.
    """
    spark = chunks_df.sparkSession
    output_uri = filesystem.qualify_path(spark, output_dir)

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*[c.to_pylist() for c in batch.columns])
        )
        for first_row in rows:
            path = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_output_stream(
                fs_path, compression=None, buffer_size=1 << 20
            ) as file:
                record_count = _write_records(
                    chain([first_row], rows), file, file_bytes, level
                )
                size = file.tell()
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [size]}
            )

    input_df = chunks_df.select(
        "record_id", "chunk_number", "is_last", "head", "payload"
    )
    manifest_df = map_batches(
        input_df, write_partition, "path string, records bigint, bytes bigint"
    )
    manifest_df.write.mode("errorifexists").parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(f"{output_dir}/manifest")


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archive's `path` from the manifest, falling back to a recursive listing."""
    if filesystem.list_names(spark, f"{archive_dir}/manifest"):
        return spark.read.parquet(f"{archive_dir}/manifest").select("path")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(archive_dir).select(col("_metadata.file_path").alias("path"))


def read_chunks(archives_df: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archive at each `path` in `archives_df` into CHUNK_SCHEMA rows.

    The payload is the raw body for HTTP messages and the entire content block for other records.
    An empty payload yields one empty chunk. A corrupt archive fails the job and reports its path.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = chain.from_iterable(_read_archive(path, chunk_bytes) for path in paths)
        for row_batch in _batch_rows(rows):
            yield pa.record_batch([*map(list, zip(*row_batch))], schema=arrow_schema)

    paths_df = archives_df.select("path")
    return map_batches(
        paths_df.repartitionByRange(paths_df.count() or 1, "path"),
        read_partition,
        schema,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_records(
    rows: Iterable[tuple], file: pa.NativeFile, file_bytes: int, level: int
) -> int:
    """Write whole records until `rows` is exhausted or the file is full, and return the count."""
    record_count, expected = 0, None
    for record_id, chunk_number, is_last, header_bytes, payload in rows:
        if (record_id, chunk_number) != (expected or (record_id, 0)):
            raise WarcError(f"chunk {chunk_number} of {record_id} is out of order")
        if chunk_number == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
            file.write(compressor.compress(header_bytes))
        file.write(compressor.compress(payload))
        expected = None if is_last else (record_id, chunk_number + 1)
        if is_last:
            file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
            record_count += 1
            if file.tell() >= file_bytes:
                break
    if expected:
        raise WarcError(f"chunk {expected[1]} of {expected[0]} is missing")
    return record_count


def _read_archive(path: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 20) as stream:
        try:
            while stream.peek(1):
                yield from _read_record(stream, chunk_bytes)
        except (OSError, WarcError) as exc:
            raise WarcError(f"{path}: {exc}") from exc


def _read_record(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    header_bytes = _read_header(stream, _MAX_HEAD_BYTES)
    version, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise WarcError(f"a record header was expected, not {header_bytes[:40]!r}")
    remaining = int(headers["content-length"])
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header = _read_header(stream, min(remaining, _MAX_HEAD_BYTES))
        header_bytes = header_bytes + http_header
        remaining = remaining - len(http_header)

    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1()
    bytes_read = 0
    for chunk_number in count():
        read_size = min(chunk_bytes, remaining - bytes_read)
        payload = stream.read(read_size)
        digest.update(payload)
        bytes_read += read_size
        is_last = bytes_read == remaining
        if len(payload) < read_size or is_last and stream.read(4) != _END_OF_RECORD:
            raise WarcError(f"{record_id} does not have the length that it states")
        head = None if chunk_number else header_bytes
        metadata = (headers, _parse_sha1_digest(headers)) if is_last else (None, None)
        yield record_id, chunk_number, is_last, head, payload, bytes_read, digest.hexdigest(), *metadata
        if is_last:
            return


def _parse_sha1_digest(headers: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 as hex, or None. Tools write it in either hex or base32."""
    declared_digest = headers.get("warc-payload-digest", "").lower()
    if match := re.fullmatch("sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", declared_digest):
        return match[1] or base64.b32decode(match[2], casefold=True).hex()
    return None


def _read_header(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at `max_bytes`."""
    header_bytes = bytearray()
    while line := stream.readline(max_bytes - len(header_bytes)):
        header_bytes += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_bytes)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        _, _, _, header_bytes, payload, *_ = row
        batch.append(row)
        size += len(header_bytes or b"") + len(payload)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
