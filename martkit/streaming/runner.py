"""Load streaming micro-batches into a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martkit.session import create_empty_dataframe
from martkit.sources.files import create_file_stream_reader
from martkit.sources.tables import get_declared_schema
from martkit.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_increments(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `source_dir` using the declared schema of `table`."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(get_declared_schema(table))
        .parquet(source_dir)
    )


def load_available(
    stream: DataFrame,
    warehouse_dir: str,
    stream_name: str,
    load_batch: Callable[[Warehouse, DataFrame], None],
    state_partitions: int | None = None,
) -> Warehouse:
    """Run `load_batch` on each available batch of `stream`, publish its writes, then stop.

    Spark may replay the last batch after a failure. The batch ID is published atomically with its
    writes, under `stream_name`, so a replay is detected and leaves the warehouse unchanged.
    For a streaming aggregation, set `state_partitions`; each batch then holds the updated groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, warehouse_dir)
        last_published_id = warehouse.progress.get(stream_name, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"the checkpoint of {stream_name} is older than the tables it has loaded"
            )
        if batch_id == last_published_id:
            # Force evaluation: a stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        load_batch(warehouse, batch_df)
        warehouse.progress[stream_name] = batch_id
        warehouse.publish()

    spark = stream.sparkSession
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse_dir}/progress/{stream_name}")
        .trigger(availableNow=True)
    )
    query = (
        _start_stateful_query(spark, writer, state_partitions)
        if state_partitions
        else writer.start()
    )
    query.awaitTermination()
    warehouse = Warehouse(spark, warehouse_dir)
    if stream_name not in warehouse.progress:
        # No data has arrived yet; create empty tables so readers don't fail on missing ones.
        load_batch(warehouse, create_empty_dataframe(spark, stream.schema))
        warehouse.progress[stream_name] = -1
        warehouse.publish()
    return warehouse


def _start_stateful_query(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int
) -> StreamingQuery:
    """Start an update-mode query with `num_partitions` state partitions.

    Spark reads the partition count from the session at query start, so it is set only temporarily.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_partitions)
    try:
        return writer.outputMode("update").start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
