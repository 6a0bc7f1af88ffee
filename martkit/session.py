"""Spark session utilities and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse generated code across repeated loads and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "martkit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Set master, memory and shuffle partitions via `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` as config overrides, leaving the caller's session unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, regardless of the current executor count."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/martkit-{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, so it is computed only once.

    The copy survives executor loss, enables column pruning downstream, and gives Spark accurate
    size statistics for choosing join strategies. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer reduces to an empty relation, so no tasks run."""
    return spark.createDataFrame([], schema).where("false")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    This keeps the cluster busy during straggler tasks. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
