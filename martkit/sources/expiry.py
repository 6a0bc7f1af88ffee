"""Expire old warehouse releases and find the storage that can be reclaimed."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from martkit.sources import filesystem, releases
from martkit.sources.warehouse import Warehouse

_WRITE_ID = re.compile("[0-9a-f]{32}")


def expire_releases(spark: SparkSession, location: str, keep: int) -> dict[str, bool]:
    """Expire all but the latest `keep` releases. Must not run during a load at `location`.

    Returns a mapping from each data folder that no retained release references, including those
    from aborted runs, to whether it was deleted. Only folders written by this process are deleted.
    The rest are safe to remove, but are left for the storage owner to clean up.
    """
    if keep < 1:
        raise ValueError("the newest release must be kept")
    location = location.rstrip("/")
    readable_releases = releases.list_readable_releases(spark, location)
    if not readable_releases:
        return {}
    if len(readable_releases) > keep:
        releases.expire_through(spark, location, readable_releases[-keep - 1])
    retained_releases = [
        Warehouse(spark, location, number) for number in readable_releases[-keep:]
    ]
    referenced = {
        folder for release in retained_releases for folder in release.folders_in_use()
    }
    return {
        folder: filesystem.remove_if_owned(spark, folder)
        for folder in _find_unreferenced_folders(spark, location, referenced)
    }


def _find_unreferenced_folders(
    spark: SparkSession, location: str, referenced: set[str]
) -> Iterator[str]:
    """Yield unreferenced write folders and the superseded partitions of partly referenced ones."""

    def list_children(folder: str) -> list[tuple[str, str]]:
        return [
            (name, f"{folder}/{name}") for name in filesystem.list_names(spark, folder)
        ]

    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    for _, table_dir in list_children(location):
        for name, write_dir in list_children(table_dir):
            if write_dir in referenced_parents:
                partitions = (
                    path
                    for name, path in list_children(write_dir)
                    if name.startswith("_part=")
                )
                yield from (path for path in partitions if path not in referenced)
            elif _WRITE_ID.fullmatch(name) and write_dir not in referenced:
                yield write_dir
