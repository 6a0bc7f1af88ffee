"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import uuid

from pyspark.sql import SparkSession

# Folders allocated by this process, which are the only ones it may delete.
_own_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves without Spark's configuration."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, path: str, text: str, draft_path: str
) -> None:
    """Create a small text file atomically via `draft_path`, failing if `path` already exists."""
    create_file(spark, draft_path, text.encode())
    fs, source_path = _resolve_hadoop_path(spark, draft_path)
    _, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(path)


def allocate_folder_path(parent: str) -> str:
    """Return a unique folder path under `parent` and register it as owned by this process."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete `folder` only if this process got it, or its parent, from `allocate_folder_path`."""
    parent, _, name = folder.rpartition("/")
    if folder not in _own_folders and (parent not in _own_folders or name == ".."):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a folder that this application just created for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
