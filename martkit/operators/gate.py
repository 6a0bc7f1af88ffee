"""A write-audit-publish gate that loads daily batches only after they pass quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martkit.operators.checks import TableCheck, is_blocking_failure, quality_report
from martkit.sources.warehouse import Warehouse, partition_name, list_partition_names

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityGate:
    """Validates batches keyed by a date column and maintains target, quarantine and log tables."""

    batch_column: str
    target: str
    quarantine: str
    log: str

    def unseen(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Return rows from batches that have not yet been published or quarantined."""
        processed = warehouse.parts(self.target) + warehouse.parts(self.quarantine)
        return df.filter(~partition_name(col(self.batch_column)).isin(processed))

    def admit(
        self, warehouse: Warehouse, df: DataFrame, checks: Sequence[TableCheck]
    ) -> list[str]:
        """Validate each batch in `df`, log the results and return the published partitions.

        Batches are staged once and validated in a single pass. The staged files then move to the
        target, or to quarantine if an `error` check failed, so the published rows are exactly the
        validated rows and no data is written twice. Reloading a batch overwrites it; if the reload
        is quarantined, the target keeps the version that previously passed.
        """
        staging = f"{self.target}_incoming"
        batch_col = col(self.batch_column)
        warehouse.write_parts(staging, df, batch_col)
        staged = warehouse.parts(staging)
        report = quality_report(warehouse.read(staging), checks, by=[self.batch_column])
        if warehouse.has(self.log):
            is_revalidated = partition_name(batch_col).isin(staged)
            report = report.unionByName(
                warehouse.read(self.log).filter(~is_revalidated)
            )
        log_df = warehouse.write(self.log, report)
        failed = set(
            list_partition_names(log_df.filter(is_blocking_failure()), batch_col)
        )
        passed = sorted(set(staged) - failed)
        quarantined = sorted(set(staged) & failed)
        warehouse.drop_parts(self.quarantine, passed)
        warehouse.move_parts(staging, self.target, passed)
        warehouse.move_parts(staging, self.quarantine, quarantined)
        if quarantined:
            _log.warning(
                "batches kept out of %s: %s", self.target, ", ".join(quarantined)
            )
        return passed
