"""Numbered warehouse releases: `<number>.json` manifests and `<number>.expired` expiry markers."""

import json
import uuid

from pyspark.sql import SparkSession

from martkit.sources import filesystem


class ReleaseError(LookupError):
    """A release has expired or was never published."""


def list_readable_releases(spark: SparkSession, location: str) -> list[int]:
    """Return the numbers of all unexpired releases, oldest first."""
    file_names = filesystem.list_names(spark, f"{location}/releases")

    def parse_release_numbers(suffix: str) -> list[int]:
        return [
            int(name.removesuffix(suffix))
            for name in file_names
            if name.endswith(suffix)
        ]

    last_expired = max(parse_release_numbers(".expired"), default=0)
    return [
        release_no
        for release_no in parse_release_numbers(".json")
        if release_no > last_expired
    ]


def read_release(
    spark: SparkSession, location: str, release_no: int | None
) -> tuple[int, dict]:
    """Return a release's number and manifest. Defaults to the latest, or (0, {}) if none exists."""
    readable_releases = list_readable_releases(spark, location)
    if release_no is None and not readable_releases:
        return 0, {}
    release_no = readable_releases[-1] if release_no is None else release_no
    if release_no not in readable_releases:
        raise ReleaseError(
            f"release {release_no} of {location} has expired or was never published"
        )
    return release_no, json.loads(
        filesystem.read_text(spark, _release_path(location, release_no, "json"))
    )


def write_release(
    spark: SparkSession, location: str, release_no: int, manifest: dict
) -> None:
    """Publish a release atomically, failing if another writer has already used its number."""
    _create_release_file(
        spark,
        location,
        _release_path(location, release_no, "json"),
        json.dumps(manifest),
    )


def expire_through(spark: SparkSession, location: str, release_no: int) -> None:
    """Expire all releases up to and including `release_no`, so they can no longer be opened."""
    _create_release_file(
        spark, location, _release_path(location, release_no, "expired"), ""
    )


def _release_path(location: str, release_no: int, extension: str) -> str:
    return f"{location}/releases/{release_no:09d}.{extension}"


def _create_release_file(
    spark: SparkSession, location: str, path: str, text: str
) -> None:
    filesystem.create_text_atomically(
        spark, path, text, f"{location}/releases/{uuid.uuid4().hex}.draft"
    )
