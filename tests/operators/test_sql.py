"""Tests for running SQL over named tables."""

import pytest
from pyspark.errors import AnalysisException

from martkit.operators.sql import cte_query, sql_transform
from tests.comparing import rows_of


def test_temp_views_are_scoped_to_the_query(spark):
    spark.range(7).createOrReplaceTempView("mine")
    tables = {"mine": spark.range(2), "lent": spark.range(3)}
    sql = "WITH both AS (SELECT * FROM mine UNION ALL SELECT * FROM lent) SELECT count(*) FROM both"
    assert rows_of(cte_query(spark, sql, tables)) == [(5,)]
    assert spark.table("mine").count() == 7
    assert not spark.catalog.tableExists("lent")


def test_parameters_are_not_interpreted_as_sql(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1 \\' ${spark.app.name} :other --"
    assert rows_of(sql_transform(spark, ["SELECT :text"], {}, {"text": payload})) == [
        (payload,)
    ]


def test_script_stops_at_the_first_failure(spark):
    script = ["SELECT * FROM absent", "CREATE TEMPORARY VIEW reached AS SELECT 1"]
    with pytest.raises(AnalysisException):
        sql_transform(spark, script, {})
    assert not spark.catalog.tableExists("reached")


def test_script_executes_intermediate_queries(spark):
    script = [
        "SELECT assert_true(count(*) > 5, 'too few rows') FROM numbers",
        "SELECT 1",
    ]
    with pytest.raises(Exception, match="too few rows"):
        sql_transform(spark, script, {"numbers": spark.range(3)})
