"""Configure a Spark session to run this library in the executors' Python workers."""

import io
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import martkit
from martkit.session import new_scratch_path
from martkit.sources import filesystem

Batches = Iterator[pa.RecordBatch]

# Several copies of each batch are held off-heap, so Spark's default size costs hundreds of MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_release_memory_per_batch(batches)), schema
    )


def _release_memory_per_batch(batches: Batches) -> Batches:
    """Release unused memory after each batch. Arrow would retain it even in an idle worker."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size unless already set."""
    _distribute_sources(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


@cache
def _distribute_sources(spark: SparkSession) -> None:
    """Distribute the library as a zip via shared storage, so executors do not need it installed."""
    package_dir = Path(martkit.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    scratch_dir = new_scratch_path(spark, "library")
    zip_path = f"{scratch_dir}/martkit-{uuid.uuid4().hex}.zip"
    filesystem.create_file(spark, zip_path, buffer.getvalue())
    filesystem.delete_on_exit(spark, scratch_dir)
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
