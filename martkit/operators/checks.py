"""Data quality checks. All share one report schema, so reports can be unioned and logged.

    check_name | severity | observed | violations | passed

A failed `error` check should stop a load; a failed `warn` check is only recorded.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    first,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from martkit.functions import all_of
from martkit.functions.money import zero_if_null
from martkit.operators.sql import cte_query

ERROR = "error"
WARN = "warn"


class QualityError(RuntimeError):
    """Raised when checks of severity `error` fail."""


@dataclass(frozen=True)
class RuleCheck:
    """Counts the rows for which the `holds` predicate is false; null is not a violation.

    If `tolerated_percent` is set, the check reports one violation when the percentage of failing
    rows exceeds it, and zero otherwise.
    """

    name: str
    holds: Column
    severity: str = ERROR
    tolerated_percent: int | Decimal | None = None

    def violations(self, failed_count: Column, row_count: Column) -> Column:
        """Return the violation count to report, given the failed and total row counts."""
        if self.tolerated_percent is None:
            return failed_count
        return (failed_count * 100 > row_count * self.tolerated_percent).cast("bigint")


@dataclass(frozen=True)
class UniqueCheck:
    """Counts duplicate rows beyond the first for each key. Nulls compare as equal."""

    name: str
    keys: Sequence[str]
    severity: str = ERROR

    def judge_keys(self, counts_df: DataFrame) -> DataFrame:
        """Add a `_violations` column derived from the per-key row counts in `_rows`."""
        return counts_df.withColumn("_violations", col("_rows") - 1)


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Counts the rows whose key is missing from `parent`, ignoring keys with any null column."""

    name: str
    keys: Sequence[str]
    parent: DataFrame
    severity: str = ERROR
    parent_keys: Sequence[str] | None = None

    def judge_keys(self, counts_df: DataFrame) -> DataFrame:
        """Set `_violations` to `_rows` for orphaned keys, looking up each distinct key once."""
        keys = list(self.keys)
        parent_keys_df = (
            self.parent.select(*(self.parent_keys or keys)).toDF(*keys).distinct()
        )
        counts_df = counts_df.join(
            parent_keys_df.withColumn("_known", lit(1)), keys, "left"
        )
        is_orphan = all_of([isnull("_known"), *map(isnotnull, keys)])
        return counts_df.withColumn("_violations", when(is_orphan, col("_rows")))


TableCheck = RuleCheck | UniqueCheck | ForeignKeyCheck


@dataclass(frozen=True)
class SqlCheck:
    """Passes if `sql` returns exactly one row with no null, false, zero or empty string values."""

    name: str
    sql: str
    severity: str = ERROR

    def report(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the report row; `observed` is the query's row count."""
        result_df = _rename_columns_by_position(cte_query(spark, self.sql, tables))
        all_truthy = all_of(
            _is_truthy(col(field.name), field.dataType) for field in result_df.schema
        )
        passed = (F.count("*") == 1) & (count_if(all_truthy) == 1)
        return _build_report(
            result_df, [], [_check_result_struct(self, F.count("*"), ~passed)]
        )


@dataclass(frozen=True)
class ControlTotal:
    """An expected value computed by a scalar query."""

    sql: str


@dataclass(frozen=True)
class ValueCheck:
    """Passes if `sql` returns exactly one non-null value and it matches `expected`.

    Numbers may differ by up to `abs(expected) * tolerance`, inclusive. The comparison uses decimals
    unless the query itself returns floating point, so a value exactly on the boundary passes.
    """

    name: str
    sql: str
    expected: object
    tolerance: float | Decimal = 0
    severity: str = ERROR

    def report(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the report row; `observed` is the value, or null unless there is exactly one."""
        if isinstance(self.expected, ControlTotal):
            expected = _scalar_value(
                cte_query(spark, self.expected.sql, tables)
            ).scalar()
        else:
            expected = _exact_literal(self.expected)
        comparison_df = _scalar_value(cte_query(spark, self.sql, tables)).withColumn(
            "expected", expected
        )
        value = col("value")
        expected = col("expected")
        if all(
            isinstance(field.dataType, NumericType) for field in comparison_df.schema
        ):
            abs_tolerance = F.abs(expected) * _exact_literal(self.tolerance)
            passed = value.between(expected - abs_tolerance, expected + abs_tolerance)
        else:
            passed = value.cast("string") == expected.cast("string")
        result = _check_result_struct(self, value, ~coalesce(passed, lit(False)))
        return _with_passed_flag(comparison_df.select(inline(array(result))))


def not_null(column: str, severity: str = ERROR) -> RuleCheck:
    """Create a check named `<column>_not_null` that counts nulls in `column`."""
    return RuleCheck(f"{column}_not_null", isnotnull(column), severity)


def quality_report(
    df: DataFrame, checks: Sequence[TableCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Run `checks` on `df`, optionally grouped by the `by` columns; `observed` is the row count.

    Key checks pre-aggregate row counts per key, so hot keys do not skew the shuffle. All rule
    checks share one scan, reusing that of a foreign key check if there is one.
    An empty table passes.
    """
    rules = [check for check in checks if isinstance(check, RuleCheck)]
    total, reports = zero_if_null(F.sum("_rows")), []
    for check in checks:
        if isinstance(check, RuleCheck):
            continue
        shared_scan_rules, rules = (
            (rules, []) if isinstance(check, ForeignKeyCheck) else ([], rules)
        )
        rules_by_alias = {
            f"_broken_{n}": rule for n, rule in enumerate(shared_scan_rules)
        }
        counts_df = df.groupBy(*dict.fromkeys([*by, *check.keys])).agg(
            F.count("*").alias("_rows"),
            *[
                count_if(~rule.holds).alias(name)
                for name, rule in rules_by_alias.items()
            ],
        )
        results = [
            _check_result_struct(check, total, zero_if_null(F.sum("_violations")))
        ] + [
            _check_result_struct(
                rule, total, rule.violations(zero_if_null(F.sum(name)), total)
            )
            for name, rule in rules_by_alias.items()
        ]
        reports.append(_build_report(check.judge_keys(counts_df), by, results))
    if rules:
        count = F.count("*")
        results = [
            _check_result_struct(r, count, r.violations(count_if(~r.holds), count))
            for r in rules
        ]
        reports.insert(0, _build_report(df, by, results))
    return union_all(reports)


def run_sql_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[SqlCheck | ValueCheck],
) -> DataFrame:
    """Run SQL-based checks against the named `tables`."""
    return union_all(check.report(spark, tables) for check in checks)


def expect_no_rows(
    name: str, violations_df: DataFrame, severity: str = ERROR
) -> DataFrame:
    """Return a report that counts every row of `violations_df` as a violation."""
    return quality_report(violations_df, [RuleCheck(name, lit(False), severity)])


def is_blocking_failure() -> Column:
    """Return a predicate matching report rows for failed checks of severity `error`."""
    return (col("severity") == ERROR) & ~col("passed")


def raise_on_errors(report_df: DataFrame) -> None:
    """Raise `QualityError` if the report contains a failed check of severity `error`."""
    failed = (
        report_df.filter(is_blocking_failure())
        .groupBy("check_name")
        .agg(F.sum("violations"))
        .collect()
    )
    if failed:
        raise QualityError(
            ", ".join(f"{name}: {count} violations" for name, count in sorted(failed))
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _check_result_struct(
    check: TableCheck | SqlCheck | ValueCheck, observed: Column, violations: Column
) -> Column:
    if check.severity not in (ERROR, WARN):
        raise ValueError(f"{check.name}: severity must be {ERROR!r} or {WARN!r}")
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.severity).alias("severity"),
        observed.cast("string").alias("observed"),
        violations.cast("bigint").alias("violations"),
    )


def _build_report(
    df: DataFrame, by: Sequence[str], results: Sequence[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(*by).agg(array(*results).alias("_outcomes"))
    return _with_passed_flag(aggregated_df.select(*by, inline_outer("_outcomes")))


def _with_passed_flag(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("passed", col("violations") == 0)


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"cell_{i}" for i in range(len(df.columns))])


def _is_truthy(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return column
    if isinstance(data_type, NumericType):
        return column != 0
    return column != "" if isinstance(data_type, StringType) else column.isNotNull()


def _scalar_value(df: DataFrame) -> DataFrame:
    if len(df.columns) != 1:
        raise ValueError(
            f"a value check needs a query with one column, not {df.columns}"
        )
    return df.toDF("value").agg(when(F.count("*") == 1, first("value")).alias("value"))


def _exact_literal(value: object) -> Column:
    is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
    return lit(Decimal(str(value)) if is_number else value)
