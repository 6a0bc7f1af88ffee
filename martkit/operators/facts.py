"""An incrementally updated fact table that writes only changed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, isnotnull, isnull, struct

from martkit.functions.dates import period_dates, period_start
from martkit.operators.joins import hint_merge_join_if_large, filter_by_key_range
from martkit.operators.versions import latest_per_key
from martkit.session import materialize
from martkit.sources.patches import ENTERS, LEAVES
from martkit.sources.warehouse import (
    COMPACT_AT,
    Warehouse,
    partition_name,
    list_partition_names,
)


@dataclass(frozen=True)
class FactChanges:
    """The change set produced by a fact table update.

    `before` holds the removed rows and `after` the added rows. `times` holds only the time column
    of both, which is all a mart needs to find its stale periods. `parts` lists their partitions.
    """

    before: DataFrame
    after: DataFrame
    times: DataFrame
    parts: list[str]


@dataclass(frozen=True)
class FactTable:
    """A warehouse table holding the latest `version` of each non-null `key`.

    The table is partitioned by `period` of `time_column`. Updates are merge-on-read: each appends
    a patch with one row per changed key, which readers apply until `compact` rewrites the
    affected partitions.
    """

    name: str
    key: str
    version: tuple[str, ...]
    time_column: str
    period: str = "week"

    def upsert(self, warehouse: Warehouse, batch: DataFrame) -> FactChanges:
        """Upsert `batch`, ignoring duplicates and rows older than the stored version."""
        incoming = latest_per_key(
            batch.filter(isnotnull(self.key)), [self.key], self.version
        )
        if not warehouse.parts(self.name):
            warehouse.write_parts(self.name, incoming, self._period())
            df = warehouse.read(self.name)
            partitions = warehouse.parts(self.name)
            return FactChanges(
                df.filter("false"), df, df.select(self.time_column), partitions
            )
        incoming = materialize(incoming, f"{self.name}-batch")
        version = struct(*self.version)
        existing = (
            filter_by_key_range(warehouse.read(self.name), incoming, self.key)
            .join(
                hint_merge_join_if_large(incoming.select(self.key)),
                self.key,
                "left_semi",
            )
            .select(self.key, version.alias("_stored_version"), *self._leaving())
        )
        joined = self._entering(incoming).join(existing, self.key, "left")
        upserts = joined.filter(isnull(LEAVES) | (version > col("_stored_version")))
        return self._patch(warehouse, upserts.drop("_stored_version"))

    def replace(
        self, warehouse: Warehouse, removed: DataFrame, added: DataFrame
    ) -> FactChanges:
        """Delete the stored rows in `removed` and insert `added`, regardless of version."""
        deletes = removed.select(self.key, *self._leaving())
        return self._patch(
            warehouse, self._entering(added).join(deletes, self.key, "full")
        )

    def compact(self, warehouse: Warehouse, at: int = 1) -> None:
        """Compact the patched partitions if there are at least `at` patches. Data is unchanged."""
        warehouse.fold_patches(self.name, self._period(), at)

    def unchanged(self, warehouse: Warehouse) -> FactChanges:
        """Return an empty change set for a run that does not modify the table."""
        empty_df = warehouse.read(self.name, [])
        return FactChanges(empty_df, empty_df, empty_df.select(self.time_column), [])

    def also_touching(self, changes: FactChanges, rows: DataFrame) -> FactChanges:
        """Extend `changes` with the periods of stored `rows` that a mart must recompute."""
        times = rows.select(self.time_column).union(changes.times)
        return FactChanges(
            changes.before,
            changes.after,
            times,
            list_partition_names(times, self._period()),
        )

    def read_around(
        self, warehouse: Warehouse, changes: FactChanges, period: str
    ) -> DataFrame:
        """Read the partitions needed to recompute every `period` affected by `changes`.

        This can include unchanged partitions, for example when a week spans two months.
        """
        if period in ("day", self.period) or changes.parts == warehouse.parts(
            self.name
        ):
            return warehouse.read(self.name, changes.parts)
        starts = changes.times.select(
            period_start(self.time_column, period).alias("start")
        )
        days = starts.distinct().select(
            explode_outer(period_dates("start", period)).alias("day")
        )
        return warehouse.read(
            self.name, list_partition_names(days, period_start("day", self.period))
        )

    def _period(self) -> Column:
        return period_start(self.time_column, self.period)

    def _entering(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(ENTERS, partition_name(self._period()))

    def _leaving(self) -> list[Column]:
        return [
            partition_name(self._period()).alias(LEAVES),
            col(self.time_column).alias("_old_time"),
        ]

    def _patch(self, warehouse: Warehouse, changes: DataFrame) -> FactChanges:
        self.compact(warehouse, at=COMPACT_AT)
        snapshot = warehouse.snapshot()
        patch_df, partitions = warehouse.patch(self.name, self.key, changes)
        previous_df = snapshot.read(self.name, partitions)
        inserts = patch_df.filter(isnotnull(ENTERS))
        deletes = patch_df.filter(isnotnull(LEAVES))
        return FactChanges(
            previous_df.join(deletes, self.key, "left_semi").select(
                *previous_df.columns
            ),
            inserts.select(*previous_df.columns),
            inserts.select(self.time_column).union(deletes.select("_old_time")),
            partitions,
        )
