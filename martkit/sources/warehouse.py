"""Write-audit-publish for Parquet tables, with atomic multi-table commits.

Every write goes to a new folder. A release is a small JSON manifest that maps each table's
partitions ("parts") to folders, and readers use the latest release. A load that aborts or fails
validation before `publish` has no visible effect, and a job can read a table while replacing it.

    <location>/releases/000000007.json
    <location>/<table>/<write id>/[_part=<name>/]*.parquet

Only one job at a time may write to a location. This module never deletes files; see `expiry`.
"""

import logging
import uuid
from collections.abc import Iterable
from copy import copy

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.types import StructType

from martkit.session import create_empty_dataframe
from martkit.sources import filesystem, releases
from martkit.sources.parquet import create_partitioned_writer
from martkit.sources.patches import (
    ENTERS,
    LEAVES,
    NUMBER,
    PATCH_COLUMNS,
    WHOLE_TABLE_PARTITION,
    apply_patches,
)
from martkit.sources.tables import SchemaError

# Number of small partitions or patches that triggers compaction.
COMPACT_AT = 32

_PARTITION_COLUMN = "_part"
_MERGED_PREFIX = "merged-"
_log = logging.getLogger(__name__)


def partition_name(partition_expr: Column) -> Column:
    """Convert a date or simple string to a partition name, mapping null to "none"."""
    return coalesce(partition_expr.cast("string"), lit("none"))


def list_partition_names(df: DataFrame, period: Column) -> list[str]:
    """Return the sorted partition names for `df`, at most one per calendar period."""
    periods_df = df.select(period.alias("period")).distinct()
    return sorted(
        name for (name,) in periods_df.select(partition_name(col("period"))).collect()
    )


class Warehouse:
    """A view of a release at `location` (default: the latest), plus this instance's later writes."""

    def __init__(
        self, spark: SparkSession, location: str, release_no: int | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.release_no, manifest = releases.read_release(
            spark, self.location, release_no
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._patches: dict[str, list[dict]] = manifest.get("patches", {})
        self.progress: dict[str, int] = manifest.get("progress", {})
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def snapshot(self) -> "Warehouse":
        """Return a snapshot of the current tables that is unaffected by later writes."""
        snapshot = copy(self)
        snapshot._tables, snapshot._patches = dict(self._tables), dict(self._patches)
        return snapshot

    def has(self, table: str) -> bool:
        """Return whether `table` exists."""
        return table in self._tables

    def parts(self, table: str) -> list[str]:
        """Return the sorted partition names of `table`."""
        return sorted(self._folders(table).keys() | self._patched_parts(table))

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read `table`, or only the given partitions. Later writes don't affect the result."""
        schema = self._schema(table)
        folders = self._folders(table)
        requested_parts = set(self.parts(table) if parts is None else parts)
        patched_parts = requested_parts & self._patched_parts(table)
        unpatched_df = self._open(
            schema,
            [
                folders[part]
                for part in (requested_parts - patched_parts) & set(folders)
            ],
        )
        if not patched_parts:
            return unpatched_df
        patches = [
            patch
            for patch in self._patches[table]
            if patched_parts & set(patch["parts"])
        ]
        patch_schema = StructType([*schema, *StructType.fromDDL(PATCH_COLUMNS)])
        patches_df = self._open(patch_schema, [patch["folder"] for patch in patches])
        base_df = self._open(
            schema, [folders[part] for part in patched_parts & folders.keys()]
        )
        patched_df = apply_patches(
            base_df, patches_df, patches[0]["key"], patched_parts, len(patches) > 1
        )
        return unpatched_df.unionByName(patched_df)

    def get(self, table: str) -> DataFrame | None:
        """Read `table`, or return None if it doesn't exist."""
        return self.read(table) if self.has(table) else None

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite `table` and return the stored rows."""
        self._record(
            table,
            df.schema,
            {WHOLE_TABLE_PARTITION: self._save(table, df.write)},
            self.parts(table),
        )
        return self.read(table)

    def append(self, table: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Add `df` to `table` as one partition (default: a new one) and return the stored rows."""
        part = part or uuid.uuid4().hex
        self._record(table, df.schema, {part: self._save(table, df.write)})
        return self.read(table, [part])

    def extend(self, table: str, df: DataFrame) -> DataFrame:
        """Append with auto-compaction, so that frequent appends don't accumulate small partitions."""
        self.compact(table)
        return self.append(table, df)

    def patch(
        self, table: str, key: str, changes_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Write row-level changes as a merge-on-read patch; return it and the affected partitions."""
        patches = self._patches.get(table, [])
        numbered_df = changes_df.withColumn(NUMBER, lit(len(patches)).cast("bigint"))
        folder = self._save(table, numbered_df.write)
        patch_df = self.spark.read.schema(changes_df.schema).parquet(
            f"{self.location}/{folder}"
        )
        affected_parts_df = patch_df.select(
            explode(array(ENTERS, LEAVES)).alias("part")
        ).dropna()
        if parts := list_partition_names(affected_parts_df, col("part")):
            self._patches[table] = [
                *patches,
                {"folder": folder, "key": key, "parts": parts},
            ]
        return patch_df, parts

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Iterable[str] = (),
    ) -> None:
        """Write `df` partitioned by `partition_expr`, overwriting partitions with the same name.

        Existing partitions listed in `replacing` are dropped even if `df` has no rows for them.
        """
        writer = create_partitioned_writer(
            df.withColumn(_PARTITION_COLUMN, partition_name(partition_expr)),
            [_PARTITION_COLUMN],
        )
        self._record(table, df.schema, self._save_parts(table, writer), replacing)

    def write_split(
        self, df: DataFrame, condition: Column, matched_table: str, unmatched_table: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` on `condition` and overwrite the matched and unmatched tables in one pass."""
        labelled_df = df.withColumn(
            _PARTITION_COLUMN, when(condition, matched_table).otherwise(unmatched_table)
        )
        written_folders = self._save_parts(
            matched_table, labelled_df.write.partitionBy(_PARTITION_COLUMN)
        )
        for table in (matched_table, unmatched_table):
            table_folders = {
                part: folder
                for part, folder in written_folders.items()
                if part == table
            }
            self._record(table, df.schema, table_folders, dropped=self.parts(table))
        return self.read(matched_table), self.read(unmatched_table)

    def compact(self, table: str, at_parts: int = COMPACT_AT) -> None:
        """Merge uncompacted partitions into one once there are `at_parts`. No row is merged twice."""
        uncompacted_parts = [
            part for part in self.parts(table) if not part.startswith(_MERGED_PREFIX)
        ]
        if len(uncompacted_parts) >= at_parts:
            self.append(
                table,
                self.read(table, uncompacted_parts),
                f"{_MERGED_PREFIX}{uuid.uuid4().hex}",
            )
            self.drop_parts(table, uncompacted_parts)

    def fold_patches(
        self,
        table: str,
        partition_expr: Column | None = None,
        min_patches: int = COMPACT_AT,
    ) -> None:
        """Compact patches into the base data once `table` has at least `min_patches` of them.

        Rewrites only the affected partitions if `partition_expr` is given, else the whole table.
        """
        if len(self._patches.get(table, ())) < min_patches:
            return
        parts = sorted(self._patched_parts(table))
        _log.info("rewriting %s: %s", table, ", ".join(parts))
        if partition_expr is None:
            self.write(table, self.read(table))
        else:
            self.write_parts(
                table, self.read(table, parts), partition_expr, replacing=parts
            )

    def move_parts(
        self, source_table: str, target_table: str, parts: Iterable[str]
    ) -> None:
        """Move partitions between tables as a metadata-only operation."""
        schema = self._schema(source_table)
        folders = self._folders(source_table)
        moved_folders = {part: folders[part] for part in parts}
        self._record(target_table, schema, moved_folders)
        self.drop_parts(source_table, moved_folders)

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        """Drop partitions from `table`. Their files are retained for earlier releases."""
        if self.has(table):
            self._record(table, self._schema(table), {}, dropped=parts)

    def publish(self) -> None:
        """Atomically commit all writes and `progress` markers, making them visible to readers."""
        manifest = {
            "tables": self._tables,
            "patches": self._patches,
            "progress": self.progress,
        }
        releases.write_release(self.spark, self.location, self.release_no + 1, manifest)
        self.release_no += 1
        _log.info("published release %d of %s", self.release_no, self.location)

    def folders_in_use(self) -> list[str]:
        """Return the data folders this release references, which a retention policy must keep."""
        folders = {
            path for table in self._tables for path in self._folders(table).values()
        }
        folders |= {
            patch["folder"] for patches in self._patches.values() for patch in patches
        }
        return sorted(f"{self.location}/{folder}" for folder in folders)

    def _schema(self, table: str) -> StructType:
        if not self.has(table):
            raise KeyError(
                f"{self.location} has no table {table}, only {sorted(self._tables)}"
            )
        return StructType.fromJson(self._tables[table]["schema"])

    def _folders(self, table: str) -> dict[str, str]:
        return self._tables[table]["folders"] if self.has(table) else {}

    def _patched_parts(self, table: str) -> set[str]:
        return {
            part for patch in self._patches.get(table, ()) for part in patch["parts"]
        }

    def _open(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = tuple(sorted(f"{self.location}/{folder}" for folder in folders))
        if not paths:
            return create_empty_dataframe(self.spark, schema)
        # Data folders are immutable, so reuse the DataFrame to avoid listing their files again.
        if paths not in self._opened:
            self._opened[paths] = self.spark.read.schema(schema).parquet(*paths)
        return self._opened[paths]

    def _save(self, table: str, writer: DataFrameWriter) -> str:
        path = filesystem.allocate_folder_path(f"{self.location}/{table}")
        writer.parquet(path)
        return path.removeprefix(f"{self.location}/")

    def _save_parts(self, table: str, writer: DataFrameWriter) -> dict[str, str]:
        folder = self._save(table, writer)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, f"{self.location}/{folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _record(
        self,
        table: str,
        schema: StructType,
        added_folders: dict[str, str],
        dropped: Iterable[str] = (),
    ) -> None:
        dropped, patched_parts = set(dropped), self._patched_parts(table)
        retained_folders = {
            part: path
            for part, path in self._folders(table).items()
            if part not in dropped
        }
        if retained_folders and _column_types(schema) != (
            stored_types := _column_types(self._schema(table))
        ):
            raise SchemaError(
                f"{table} holds {stored_types}, not {_column_types(schema)}"
            )
        if patched_parts <= dropped:
            self._patches.pop(table, None)
        elif patched_parts & (dropped | added_folders.keys()):
            raise ValueError(
                f"the patched parts of {table} can only be replaced all together"
            )
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "folders": retained_folders | added_folders,
        }


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
