"""Tests for data quality checks, the quality gate and rule suggestions."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, java_method, lit

from martkit.operators.checks import (
    WARN,
    ControlTotal,
    ForeignKeyCheck,
    QualityError,
    RuleCheck,
    SqlCheck,
    UniqueCheck,
    ValueCheck,
    not_null,
    quality_report,
    run_sql_checks,
    raise_on_errors,
)
from martkit.operators.gate import QualityGate
from martkit.operators.suggestions import (
    select_validated_checks,
    learn_rules,
    backtest_rules,
)
from martkit.sources.warehouse import Warehouse
from tests.comparing import rows_of, table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
QUALITY_GATE = QualityGate("day", "target", "quarantine", "log")


def collect_check_results(report):
    return dict(rows_of(report, "check_name", "passed"))


def test_each_violation_is_counted_once_by_the_matching_check(spark):
    rows = [(1, 1, 10), (1, 1, 10), (2, None, 5), (3, 99, -1), (4, 2, None)]
    df = table(spark, "id int, customer int, amount int", rows)
    customers = table(spark, "number int", zip([1, 1, 2, None]))
    checks = [
        not_null("customer"),
        RuleCheck("not_negative", col("amount") >= 0),
        UniqueCheck("unique", ["id"], WARN),
        ForeignKeyCheck("known", ["customer"], customers, parent_keys=["number"]),
    ]
    report = quality_report(df, checks)
    assert rows_of(report, "observed", "violations", "passed") == [("5", 1, False)] * 4
    assert all(
        collect_check_results(quality_report(df.filter("false"), checks)).values()
    )
    with pytest.raises(
        QualityError, match="^customer_not_null: 1 .*known: 1 .*not_negative: 1 \\w+$"
    ):
        raise_on_errors(report)


def test_tolerated_percent_is_inclusive(spark):
    checks = [
        RuleCheck(f"{n} bad", col("id") >= n, tolerated_percent=10) for n in (3, 4)
    ]
    assert collect_check_results(quality_report(spark.range(30), checks)) == {
        "3 bad": True,
        "4 bad": False,
    }


def test_unknown_severity_raises(spark):
    with pytest.raises(ValueError, match="severity"):
        quality_report(spark.range(1), [not_null("id", severity="Error")])


def test_sql_checks_require_a_single_row_of_truthy_values(spark):
    expected = {
        "SELECT 1 AS a, 'x' AS a, true, -0.5, DATE '2024-01-01'": True,
        "SELECT 1, 0.0": False,
        "SELECT ''": False,
        "SELECT 1, NULL": False,
        "SELECT false": False,
        "SELECT id FROM numbers": False,
        "SELECT 1 FROM numbers WHERE id > 5": False,
    }
    checks = [SqlCheck(sql, sql) for sql in expected]
    assert (
        collect_check_results(
            run_sql_checks(spark, {"numbers": spark.range(2)}, checks)
        )
        == expected
    )


def test_value_check_tolerance_is_inclusive(spark):
    passing = [
        ValueCheck("on the limit", "SELECT 5", 4, 0.25),
        ValueCheck("no binary fractions", "SELECT 129", 100, 0.29),
        ValueCheck("negative", "SELECT -5", ControlTotal("SELECT -4"), 0.25),
        ValueCheck("text", "SELECT DATE '2024-01-02'", "2024-01-02"),
    ]
    failing = [
        ValueCheck("past the limit", "SELECT 5", 4, 0.2),
        ValueCheck("null", "SELECT CAST(NULL AS int)", 0),
        ValueCheck("two rows", "SELECT 1 FROM range(2)", 1),
        ValueCheck(
            "no control total", "SELECT 1", ControlTotal("SELECT 1 FROM range(0)")
        ),
    ]
    results = collect_check_results(run_sql_checks(spark, {}, passing + failing))
    assert results == {check.name: check in passing for check in passing + failing}


def test_gate_quarantines_only_invalid_batches_and_loads_corrected_ones(
    spark, location
):
    def ingest(*rows):
        warehouse = Warehouse(spark, location)
        checks = [not_null("id"), UniqueCheck("unique", ["id"], WARN)]
        QUALITY_GATE.admit(warehouse, table(spark, "day date, id int", rows), checks)
        warehouse.publish()
        assert warehouse.read("log").count() == 4
        return rows_of(warehouse.read("target")), rows_of(warehouse.read("quarantine"))

    valid = [(MONDAY, 1)] * 2
    invalid = [(TUESDAY, None), (TUESDAY, 2)]
    corrected = [(TUESDAY, 3)]
    assert ingest(*valid, *invalid) == (valid, invalid)
    assert ingest(*valid, *invalid) == (valid, invalid)
    assert ingest(*corrected) == (valid + corrected, [])
    assert ingest(*invalid) == (valid + corrected, invalid)


def test_gate_loads_the_validated_rows_from_a_nondeterministic_source(spark, location):
    random_value = java_method(lit("java.lang.Math"), lit("random")).cast("double")
    day = date_add(lit(MONDAY), col("id").cast("int"))
    df = spark.range(30).select(day.alias("day"), random_value.alias("draw"))
    warehouse = Warehouse(spark, location)
    QUALITY_GATE.admit(warehouse, df, [RuleCheck("low", col("draw") < 0.5)])
    assert warehouse.read("target").filter("draw >= 0.5").isEmpty()
    assert warehouse.read("quarantine").filter("draw < 0.5").isEmpty()


def test_learned_rules_pass_baseline_batches_and_fail_a_drifted_batch(spark):
    # Synthetic values whose quotes, backslash and braces must be preserved in the generated SQL.
    kinds = ["it's", "a\\b", "${x}"]
    days = [MONDAY + timedelta(days=n) for n in range(16)]
    baseline = [
        (day, n, kinds[n % 3], f"{10 + n}.50") for day in days[:-1] for n in range(50)
    ]
    drifted = [(days[-1], None, "other", f"{n}000") for n in range(1, 51)]
    df = table(
        spark, "day date, id int, kind string, amount string", baseline + drifted
    )
    is_past = col("day") < days[10]

    backtest = backtest_rules(
        df, learn_rules(df.filter(is_past), "day", ["id"]), "day", is_past
    )
    assert rows_of(
        backtest, "column_name", "rule", "past_violations", "failed_batches"
    ) == [
        ("amount", "format", 0, 1),
        ("amount", "range", 0, 1),
        ("amount", "required", 0, 0),
        ("id", "required", 0, 1),
        ("kind", "allowed_values", 0, 1),
        ("kind", "required", 0, 0),
    ]
    report = quality_report(df, select_validated_checks(backtest), by=["day"])
    assert rows_of(report.filter("NOT passed"), "day") == [(days[-1],)] * 4


def test_allowed_values_rule_grows_to_cover_the_column(spark):
    df = table(
        spark, "day date, kind string", [(MONDAY, f"kind {n % 40}") for n in range(400)]
    )
    (rule,) = (rule for rule in learn_rules(df, "day") if rule.kind == "allowed_values")
    assert rule.condition.count("'kind ") == 40
