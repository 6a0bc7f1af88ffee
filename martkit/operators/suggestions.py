"""Infer candidate data quality rules from historical batches and backtest them on newer ones."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from martkit.functions.labels import first_matching_label
from martkit.functions.money import zero_if_null
from martkit.operators.checks import WARN, RuleCheck

# Minimum combined coverage for the common values or formats, however many, to become a rule.
COVERAGE = 0.98
# Values below this frequency are rare, and range rules exclude this fraction at each tail.
TAIL_SHARE = 0.005
# Maximum fraction of the newer batches that may fail a rule for it to be adopted.
MAX_FAILING_SHARE = 0.2

# At most this many distinct values can each reach a frequency of TAIL_SHARE in a batch.
_MAX_FREQUENT_VALUES = round(1 / TAIL_SHARE)
_SKETCH_SIZE = 1_000
_NUMBER_PATTERN = "^ *-?[0-9]+([.][0-9]+)? *$"


@dataclass(frozen=True)
class CandidateRule:
    """A candidate check: a SQL `condition` that most historical rows satisfied."""

    column_name: str
    kind: str
    condition: str


def learn_rules(
    history: DataFrame, batch_column: str, id_columns: Sequence[str] = ()
) -> list[CandidateRule]:
    """Suggest rules that describe a typical batch of `history` and are robust to bad batches.

    Numbers and numeric strings get a range; dates and timestamps get a range of days before the
    batch date. Strings get allowed values if coverage is sufficient, otherwise allowed formats.
    `id_columns` get no range because ids keep increasing. A single scan computes a few hundred
    statistics per column and batch date, and only those are collected to the driver.
    """
    fields = [field for field in history.schema if field.name != batch_column]
    range_metrics = {
        field.name: (
            None if field.name in id_columns else _range_metric_sql(field, batch_column)
        )
        for field in fields
    }
    summaries = [_summarise(field, range_metrics[field.name]) for field in fields]
    batches = history.groupBy(batch_column).agg(*summaries).collect()
    return [
        CandidateRule(name, kind, condition)
        for name, metric_sql in range_metrics.items()
        for kind, condition in _candidate_conditions(
            name, metric_sql, [batch[name] for batch in batches]
        )
    ]


def backtest_rules(
    df: DataFrame,
    rules: Sequence[CandidateRule],
    batch_column: str,
    baseline_condition: Column,
) -> DataFrame:
    """Derive each rule's tolerance from baseline batches and count newer batches that exceed it.

    The tolerance is the baseline median of twice the violation rate plus a three-row allowance,
    rounded up to a whole percent; the median stops bad batches from inflating it. `required`
    columns never had nulls and allow none. `baseline_condition` is a predicate on `batch_column`.
    """
    violation_counts = [
        struct(*map(lit, astuple(rule)), count_if(~expr(rule.condition)))
        for rule in rules
    ]
    counts_schema = "array<struct<column_name string, rule string, condition string, violations bigint>>"
    batches = (
        df.groupBy(batch_column)
        .agg(
            F.count("*").alias("rows"),
            array(*violation_counts).cast(counts_schema).alias("counts"),
        )
        .select(baseline_condition.alias("past"), "rows", inline("counts"))
    )
    is_baseline = col("past")
    violation_rate = col("violations") / col("rows")
    tolerated_rate = F.median(when(is_baseline, 2 * violation_rate + 3 / col("rows")))
    tolerated_percent = least(
        ceil(100 * tolerated_rate.over(Window.partitionBy("column_name", "rule"))),
        lit(100),
    )
    batches = batches.withColumn(
        "tolerated_percent",
        when(col("rule") == "required", 0).otherwise(tolerated_percent).cast("int"),
    )
    exceeds_tolerance = col("violations") * 100 > col("rows") * col("tolerated_percent")
    verdicts = {
        "untried": col("trial_batches") == 0,
        "adopt": col("failed_batches") <= col("trial_batches") * MAX_FAILING_SHARE,
    }
    return (
        batches.groupBy("column_name", "rule", "condition", "tolerated_percent")
        .agg(
            zero_if_null(F.sum(when(is_baseline, col("rows")))).alias("past_rows"),
            zero_if_null(F.sum(when(is_baseline, col("violations")))).alias(
                "past_violations"
            ),
            zero_if_null(F.sum(when(~is_baseline, col("rows")))).alias("trial_rows"),
            zero_if_null(F.sum(when(~is_baseline, col("violations")))).alias(
                "trial_violations"
            ),
            count_if(~is_baseline).alias("trial_batches"),
            count_if(~is_baseline & exceeds_tolerance).alias("failed_batches"),
        )
        .withColumn("verdict", first_matching_label(verdicts, "review"))
    )


def select_validated_checks(
    backtest_results: DataFrame, severity: str = WARN
) -> list[RuleCheck]:
    """Convert rules that passed `backtest_rules` to quality checks, at most three per column."""
    return [
        RuleCheck(
            f"{rule.column_name}_{rule.rule}",
            expr(rule.condition),
            severity,
            rule.tolerated_percent,
        )
        for rule in sorted(backtest_results.filter(col("verdict") == "adopt").collect())
    ]


def _range_metric_sql(field: StructField, batch_column: str) -> str | None:
    """Return the numeric SQL expression for this column's range rule, or None if unsupported."""
    name = _quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return f"if({name} RLIKE '{_NUMBER_PATTERN}', try_cast({name} AS double), NULL)"
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return f"datediff({_quote_identifier(batch_column)}, {name})"
    return name if isinstance(field.dataType, NumericType) else None


def _summarise(field: StructField, metric_sql: str | None) -> Column:
    stats = {"rows": F.count("*"), "filled": F.count(field.name)}
    if metric_sql:
        stats["measured"] = F.count(expr(metric_sql))
        tail_probabilities = [TAIL_SHARE, 1 - TAIL_SHARE]
        stats["bounds"] = percentile_approx(
            expr(metric_sql), tail_probabilities, _SKETCH_SIZE
        )
    if isinstance(field.dataType, StringType):
        for stat_name, value_sql in (
            ("values", _quote_identifier(field.name)),
            ("shapes", _format_pattern_sql(field.name)),
        ):
            stats[stat_name] = expr(
                f"approx_top_k({value_sql}, {_MAX_FREQUENT_VALUES + 1}, {_SKETCH_SIZE})"
            )
    return struct(*[value.alias(name) for name, value in stats.items()]).alias(
        field.name
    )


def _candidate_conditions(
    column: str, metric_sql: str | None, batches: list[Row]
) -> Iterator[tuple[str, str]]:
    never_null = all(batch.filled == batch.rows for batch in batches)
    batches = [batch for batch in batches if batch.filled]
    if not batches:
        return
    name = _quote_identifier(column)
    yield "required" if never_null else "null_rate", f"{name} IS NOT NULL"
    is_numeric = (
        metric_sql and median(batch.measured / batch.filled for batch in batches) > 0.5
    )
    if is_numeric:
        lower_bounds, upper_bounds = zip(
            *[batch.bounds for batch in batches if batch.measured]
        )
        lower = _quantile(lower_bounds, 0.25)
        upper = _quantile(upper_bounds, 0.75)
        if math.isfinite(lower) and math.isfinite(upper):
            yield "range", f"{metric_sql} BETWEEN {lower} AND {upper}"
    if "shapes" not in batches[0]:
        return
    if not is_numeric and (values := _common_values_sql(batches, "values")):
        yield "allowed_values", f"{name} IN ({values})"
    elif patterns := _common_values_sql(batches, "shapes"):
        yield "format", f"{_format_pattern_sql(column)} IN ({patterns})"


def _common_values_sql(batches: Sequence[Row], stat_name: str) -> str | None:
    """Return a SQL list of values frequent in at least 25% of batches, or None below COVERAGE."""
    batch_frequencies = [
        {
            text: count / batch.filled
            for text, count in batch[stat_name]
            if text is not None
        }
        for batch in batches
    ]
    common_values = [
        text
        for text in sorted(set().union(*batch_frequencies))
        if _quantile([freqs.get(text, 0) for freqs in batch_frequencies], 0.75)
        >= TAIL_SHARE
    ]
    coverage = median(
        sum(freqs.get(text, 0) for text in common_values) for freqs in batch_frequencies
    )
    if coverage < COVERAGE:
        return None
    return ", ".join(map(_text_literal, common_values))


def _quantile(values: Sequence, probability: float):
    return sorted(values)[int(len(values) * probability)]


def _format_pattern_sql(column: str) -> str:
    return f"regexp_replace(regexp_replace({_quote_identifier(column)}, '[0-9]+', '9'), '[A-Za-z]+', 'A')"


def _quote_identifier(name: str) -> str:
    return (
        name
        if name.isascii() and name.isidentifier()
        else "`" + name.replace("`", "``") + "`"
    )


def _text_literal(text: str) -> str:
    """Quote `text` as a SQL literal, escaping `${...}` since Spark expands it even in literals."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
