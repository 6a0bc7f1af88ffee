"""Plain Parquet tables, readable by any engine. Each write returns the table read back from storage.

Overwrites are not atomic. Use a `Warehouse` for tables that must be updated together, or that a
job both reads and overwrites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that rebalances to avoid small files and split large partitions across tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table at `path`, or append to it with `mode="append"`."""
    writer = create_partitioned_writer(df, partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode(mode).parquet(path)
    return _read_back(df, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    `df` must contain all rows for those partitions, which makes the load idempotent.
    """
    if not partition_by:
        raise ValueError("loading partitions needs at least one partition column")
    writer = create_partitioned_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns)
