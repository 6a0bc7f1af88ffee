"""Run analyst-written SQL against DataFrames registered as temporary views."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Temp views are session-scoped, so concurrent scripts hold this lock to avoid name collisions.
_TEMP_VIEW_LOCK = threading.RLock()


def cte_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single query, with any number of CTEs, against the named `tables`."""
    return sql_transform(spark, [sql], tables, parameters)


def sql_transform(
    spark: SparkSession,
    statements: Sequence[str],
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run `statements` in order and return the last result, raising on the first failure.

    `parameters` are bound to `:name` markers by Spark and never parsed as SQL. Use
    `IDENTIFIER(:name)` to parameterize a table name.
    """
    if not statements:
        raise ValueError("a script needs at least one statement")
    *setup_statements, final_statement = statements
    sql_args = dict(parameters or {})
    with _TEMP_VIEW_LOCK, _scoped_temp_views(spark, tables):
        for statement in setup_statements:
            # Commands run eagerly, but queries such as assertions are lazy and need an action.
            if (result := spark.sql(statement, args=sql_args)).columns:
                result.write.format("noop").mode("overwrite").save()
        return spark.sql(final_statement, args=sql_args)


@contextmanager
def _scoped_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register `tables` as temp views; on exit, drop them and restore any views they shadowed."""
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)
