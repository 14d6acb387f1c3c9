"""Atomic writes to plain folders using a commit log.

Spark writes data to new, unreferenced folders. A small commit record, written last, lists the
active folders. A job that fails midway therefore has no visible effect, readers keep a consistent
snapshot, and existing data is never overwritten. Each location supports one writer at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from clickyield import filesystem


class CommitLog:
    """Versioned JSON commit records under `<location>/_commits`. The highest version is current."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = f"{location}/_commits"
        self._seen = 0

    def _record(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def current(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its commit record, or `(0, {})` if the log is empty."""
        if not self._seen:
            names = filesystem.list_names(self._spark, self._folder)
            versions = (name.removesuffix(".json") for name in names)
            self._seen = max(
                (int(version) for version in versions if version.isdigit()), default=0
            )
        while filesystem.exists(self._spark, self._record(self._seen + 1)):
            self._seen += 1
        if not self._seen:
            return 0, {}
        return self._seen, json.loads(
            filesystem.read_text(self._spark, self._record(self._seen))
        )

    def add(self, version: int, record: dict[str, Any]) -> None:
        """Write a commit record. Raise FileExistsError if another writer committed this version."""
        filesystem.create_text_file(
            self._spark, self._record(version), json.dumps(record, indent=1)
        )


@contextmanager
def publish_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new output folder and, on success, commit it as the current version at `location`."""
    log = CommitLog(spark, location)
    version = log.current()[0] + 1
    folder = filesystem.ManagedFolder(spark, location, f"edition-{version:06d}")
    try:
        yield folder.location
    except Exception:
        folder.remove()
        raise
    log.add(version, {"edition": folder.name})


def get_current_version(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest committed version at `location`."""
    record = CommitLog(spark, location).current()[1]
    if "edition" not in record:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return f"{location}/{record['edition']}"


def list_superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List the folders of versions older than the current one, for use by a retention policy."""
    current = get_current_version(spark, location)
    names = filesystem.list_names(spark, location)
    folders = [f"{location}/{name}" for name in names if name.startswith("edition-")]
    return folders[: folders.index(current)]
