"""Readers for raw extracts: landing files, strictly parsed CSV, and JSON with schema evolution."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from martkit.functions import materialize_once
from martkit.functions.money import zero_if_null
from martkit.functions.text import is_full_match
from martkit.session import create_empty_dataframe, create_small_dataframe
from martkit.sources import filesystem

CORRUPT_LINE = "corrupt_line"

_MULTIPART_FOLDER_PREFIX = "file_name="
# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, includes files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder for text files from upstream senders.

    Contains single files and, for large deliveries, multipart `file_name=<name>` folders. Both are
    read as (file_name, line) rows, with LF or CRLF line endings. Single files whose names start
    with `.` or `_` are treated as in-progress uploads. Other folders are ignored.
    """

    spark: SparkSession
    path: str

    def list_files(self) -> DataFrame:
        """Return (file_name, bytes, modified_at, paths) for each file without opening it.

        Spark lists empty files but provides no metadata for them, so their `modified_at` is null.
        """
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        paths_df = create_small_dataframe(
            self.spark, "path string", zip(files_df.inputFiles())
        )
        metadata_df = files_df.select(
            _extract_uri_path(col("_metadata.file_path")).alias("place"),
            "length",
            "modificationTime",
        )
        return (
            paths_df.join(
                metadata_df, _extract_uri_path(col("path")) == col("place"), "left"
            )
            .groupBy(self._file_name(col("path")).alias("file_name"))
            .agg(
                zero_if_null(F.sum("length")).alias("bytes"),
                F.max("modificationTime").alias("modified_at"),
                collect_list("path").alias("paths"),
            )
            .filter(isnotnull("file_name"))
        )

    def read(self) -> DataFrame:
        """Read the lines of all files currently in the folder."""
        return self._lines(self.spark.read, self.path)

    def read_listed(self, files_df: DataFrame) -> DataFrame:
        """Read lines from only the files in `files_df`, a subset of the `list_files` output."""
        paths = (
            files_df.select(explode("paths").alias("path"))
            .toArrow()["path"]
            .to_pylist()
        )
        if not paths:
            return create_empty_dataframe(
                self.spark, StructType.fromDDL("file_name string, line string")
            )
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        return self._lines(self.spark.read, escaped_paths)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of each file as it arrives."""
        return self._lines(
            create_file_stream_reader(self.spark, files_per_batch), self.path
        )

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list
    ) -> DataFrame:
        lines_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(paths)
        line = col("value")
        return lines_df.select(
            materialize_once(self._file_name(col("_metadata.file_path"))).alias(
                "file_name"
            ),
            left(line, length(line) - line.endswith("\r").cast("int")).alias("line"),
        ).filter(isnotnull("file_name"))

    def _file_name(self, uri: Column) -> Column:
        """Extract the logical file name from a single or multipart file's URI; otherwise null."""
        root = urlparse(filesystem.qualify_path(self.spark, self.path)).path.rstrip("/")
        segments = F.slice(split(_extract_uri_path(uri), "/"), root.count("/") + 2, 3)
        name = _percent_decode(get(segments, 0))
        return when(size(segments) == 1, name).when(
            name.startswith(_MULTIPART_FOLDER_PREFIX),
            _percent_decode(substr(name, lit(len(_MULTIPART_FOLDER_PREFIX) + 1))),
        )


@dataclass(frozen=True)
class CsvField:
    """A CSV column definition. Values remain strings unless `parse` converts them."""

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


@dataclass(frozen=True)
class CsvSchema:
    """The declared schema of a CSV extract with one record per line.

    Spark's CSV reader parses stray quotes and short rows on a best-effort basis. This parser marks
    such lines as corrupt and preserves them for inspection, without affecting adjacent lines.
    """

    fields: tuple[CsvField, ...]

    def is_data(self, line: Column) -> Column:
        """Check that a line is neither empty nor a header. Headers may repeat within a file."""
        return (line != "") & ~line.startswith(f"{self.fields[0].name},")

    def parse(self, lines_df: DataFrame, line_column: str = "line") -> DataFrame:
        """Parse data lines into typed columns. Malformed lines yield nulls and `corrupt_line`."""
        line = col(line_column)
        passthrough_columns = [name for name in lines_df.columns if name != line_column]
        lines_df = lines_df.filter(self.is_data(line))
        split_df = lines_df.withColumn("_texts", materialize_once(_split_csv(line)))
        parsed_columns = {}
        is_valid = size("_texts") == len(self.fields)
        for position, field in enumerate(self.fields):
            raw_value = _unquote_field(get("_texts", position))
            parsed_columns[field.name] = (
                field.parse(raw_value) if field.parse else raw_value
            )
            if field.required:
                is_valid &= isnotnull(field.name)
            elif field.parse:
                is_valid &= isnotnull(field.name) | raw_value.isNull()
        record = materialize_once(when(is_valid, struct(*parsed_columns)))
        parsed_df = split_df.withColumns(parsed_columns).withColumn("_record", record)
        corrupt_line = when(isnull("_record"), line)
        return parsed_df.select(
            *passthrough_columns, "_record.*", corrupt_line.alias(CORRUPT_LINE)
        )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV, JSON or Parquet with Spark's readers, keeping malformed text in `corrupt_line`."""
    reader = spark.read.format(file_format).options(**options)
    if file_format not in ("csv", "json"):
        return (
            reader.schema(schema)
            .load(path)
            .withColumn(CORRUPT_LINE, lit(None).cast("string"))
        )
    reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_LINE)
    return reader.schema(
        StructType([*schema, StructField(CORRUPT_LINE, StringType())])
    ).load(path)


def read_evolved_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    legacy_names: Mapping[str, str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Read JSON Lines files with mixed schema versions and conform them to the current `schema`.

    `legacy_names` maps renamed fields to their old names, and `defaults` maps added fields to
    default values. All versions are read in one scan with a merged schema, so files need no
    rewriting or version detection.
    """
    legacy_fields = [
        StructField(old, schema[new].dataType) for new, old in legacy_names.items()
    ]
    return (
        read_files(
            spark,
            path,
            "json",
            StructType([*schema, *legacy_fields]),
            recursiveFileLookup="true",
        )
        .withColumns({new: coalesce(new, old) for new, old in legacy_names.items()})
        .withColumns(
            {name: coalesce(name, lit(value)) for name, value in defaults.items()}
        )
        .select(*schema.names, CORRUPT_LINE)
    )


def _extract_uri_path(uri: Column) -> Column:
    return regexp_replace(uri, "^[^/]*(//[^/]*)?", "")


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _split_csv(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated_line, f"(?:(?:{_CSV_FIELD}),)++"),
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD}),")),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
