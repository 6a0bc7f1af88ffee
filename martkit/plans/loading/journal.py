"""A load that records completed runs in a journal and can restart after a failure at any point."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martkit.plans.loading.sale_marts import COUNT_MART, refresh_marts
from martkit.plans.loading.sales import load_sales
from martkit.plans.shop import RUNS, SALE_FACT, BatchRange, open_warehouse
from martkit.sources.tables import read_table

JOURNAL = "load_journal"


def run_journalled_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[BatchRange] = RUNS,
    after_fact: Callable[[int], None] | None = None,
) -> DataFrame:
    """Execute the `runs` not yet recorded in the journal, and return the journal.

    Each run publishes its fact table, mart and journal entry atomically, so an interrupted run
    leaves no visible changes and can be retried. The `after_fact` callback receives the run number
    between the fact and mart writes.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    feed = read_table(spark, data_dir, "sale_feed")
    journal = warehouse.get(JOURNAL)
    completed_runs = (
        set() if journal is None else {entry.batches for entry in journal.collect()}
    )
    for batches in runs:
        if str(batches) in completed_runs:
            continue
        run_no = len(completed_runs) + 1
        batch_df = feed.filter(batches.holds())
        changes = load_sales(warehouse, feed, batches)
        if after_fact:
            after_fact(run_no)
        refresh_marts(warehouse, changes, COUNT_MART)
        entry = batch_df.agg(count("*").alias("rows_read")).select(
            lit(run_no).alias("run_no"),
            lit(str(batches)).alias("batches"),
            "rows_read",
            (_row_count(changes.after) - _row_count(changes.before)).alias("inserted"),
            _row_count(changes.before).alias("replaced"),
            _row_count(warehouse.read(SALE_FACT.name)).alias("fact_rows"),
            _row_count(warehouse.read(COUNT_MART)).alias("mart_rows"),
        )
        warehouse.extend(JOURNAL, entry)
        warehouse.publish()
        completed_runs.add(str(batches))
    return warehouse.read(JOURNAL)


def _row_count(df: DataFrame) -> Column:
    return df.select(count("*")).scalar()
