"""Build marts aggregated by period and refresh them incrementally."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_date

from martkit.functions.dates import period_start
from martkit.operators.joins import join_groups
from martkit.operators.reconcile import reconcile_multisets
from martkit.session import materialize

_NO_DATE = -(2**31)


@dataclass(frozen=True)
class MartSpec:
    """Defines a mart's grain (`period` of `time_column`, plus `dimensions`) and its measures."""

    time_column: str
    period: str
    period_column: str
    dimensions: Sequence[str]
    measures: Mapping[str, Column]

    def with_period(self, df: DataFrame) -> DataFrame:
        """Add a column with the start date of each row's period."""
        return df.withColumn(
            self.period_column, period_start(self.time_column, self.period)
        )


def build_period_mart(fact: DataFrame, spec: MartSpec) -> DataFrame:
    """Aggregate `fact` to the mart's grain. Null keys form their own groups."""
    grouped = spec.with_period(fact).groupBy(spec.period_column, *spec.dimensions)
    return grouped.agg(
        *[measure.alias(name) for name, measure in spec.measures.items()]
    )


def refresh_mart(
    mart: DataFrame | None,
    fact: DataFrame,
    changes: DataFrame,
    spec: MartSpec,
    flag: str | None = None,
) -> DataFrame:
    """Recompute the periods affected by `changes` and keep the rest of `mart` unchanged.

    `changes` holds the times of both the old and new versions of changed rows, and `fact` must
    include all current rows for those periods. The result matches a full rebuild, even for distinct
    counts and groups that became empty. `flag` names a column that marks the recomputed rows.
    """

    def add_flag(df: DataFrame, is_recomputed: bool) -> DataFrame:
        return df.withColumn(flag, lit(is_recomputed)) if flag else df

    if mart is None:
        return add_flag(build_period_mart(fact, spec), True)
    is_affected = _is_in_periods(spec.with_period(changes), spec.period_column)
    recomputed = build_period_mart(spec.with_period(fact).filter(is_affected), spec)
    unchanged = mart.select(*recomputed.columns).filter(~is_affected)
    return add_flag(recomputed, True).unionByName(add_flag(unchanged, False))


def _is_in_periods(df: DataFrame, period_column: str) -> Column:
    """Build a predicate matching the periods in `df`. Distinct dates are few enough to collect."""
    epoch_day = coalesce(unix_date(period_column), lit(_NO_DATE))
    distinct_days = [day for (day,) in df.select(epoch_day).distinct().collect()]
    return epoch_day.isin(distinct_days)


def reclassified_rows(
    fact: DataFrame, before: DataFrame, after: DataFrame, on: str, attribute: str
) -> DataFrame | None:
    """Return the fact rows whose dimension `attribute` changed between two snapshots.

    A mart grouped by that attribute becomes stale for their periods even though no fact row
    changed. A missing dimension row counts as a null attribute. Returns None if nothing changed.
    """
    snapshots = (
        dimension.select(on, attribute).dropna() for dimension in (before, after)
    )
    changed_keys = materialize(
        reconcile_multisets(*snapshots).select(on).distinct(), "moved-members"
    )
    return (
        None
        if changed_keys.isEmpty()
        else join_groups(fact, changed_keys, [on], "left_semi")
    )


def adjust_totals(
    mart: DataFrame | None,
    added: DataFrame,
    keys: Sequence[str],
    retracted: DataFrame | None = None,
) -> DataFrame:
    """Update a mart of additive measures with `added` and `retracted` totals of the same schema.

    This avoids scanning the fact table. Groups whose totals are all zero are dropped.
    """
    measures = [field for field in added.schema if field.name not in keys]
    combined = added if mart is None else added.unionByName(mart.select(*added.columns))
    if retracted is not None:
        combined = combined.unionByName(
            retracted.withColumns({field.name: -col(field.name) for field in measures})
        )
    totals = combined.groupBy(*keys).agg(
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
    )
    return totals.filter(
        greatest(lit(False), *[col(field.name) != 0 for field in measures])
    )
