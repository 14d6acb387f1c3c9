"""Versioned Parquet tables under one directory, with atomic multi-table commits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickyield import filesystem
from clickyield.operators.cleaning import deduplicate_by_key
from clickyield.operators.frames import conform_to_schema, create_empty_df
from clickyield.operators.joins import null_safe_filter_join
from clickyield.store.commits import CommitLog

# A table's upsert parts are merged once this many have accumulated on top of its base data.
MAX_UPSERT_PARTS = 16
# Merge factor: this many appended parts at one level are merged into one part at the next.
MERGED_PARTS = 16

_PART = "part"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `key` is required for upserts; `partition_by` lists partition columns.

    With `sort_by`, rows are sorted across files so that lookups can skip most files using Parquet
    statistics. It should end in a unique column so that skewed values are split across tasks.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class Snapshot:
    """One version of the tables. `marks` holds small metadata values committed with the data."""

    def __init__(
        self, spark: SparkSession, location: str, version: int, commit: dict[str, Any]
    ):
        self.spark = spark
        self.location = location
        self.version = version
        self.parts: dict[str, list[str]] = commit.get("parts", {})
        self.upserts: dict[str, list[str]] = commit.get("upserts", {})
        self.appends: dict[str, int] = commit.get("appends", {})
        self.marks: dict[str, Any] = commit.get("marks", {})

    def was_written(self, table: Table) -> bool:
        return bool(self.parts.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, merging in upserts. The latest upsert replaces earlier rows for its key."""
        base_df = self._scan(table, self.parts.get(table.name, ())).drop(_PART)
        if not self.upserts.get(table.name):
            return base_df
        upserts_df = self._scan(table, self.upserts[table.name])
        unchanged_df = null_safe_filter_join(
            base_df, upserts_df, table.key, "left_anti"
        )
        return unchanged_df.unionByName(self._latest_upserts(table))

    def _latest_upserts(self, table: Table) -> DataFrame:
        upserts_df = self._scan(table, self.upserts[table.name])
        return deduplicate_by_key(upserts_df, table.key, [F.desc(_PART)]).drop(_PART)

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        schema = StructType([*table.schema, StructField(_PART, StringType())])
        if not parts:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.location}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{part}" for part in parts)).select(
            *schema.fieldNames()
        )


class Draft(Snapshot):
    """The uncommitted next version of the tables. Reads include its pending writes.

    Columns are matched to the table schema by name; missing columns are filled with nulls.
    """

    def __init__(
        self, spark: SparkSession, location: str, version: int, commit: dict[str, Any]
    ):
        super().__init__(spark, location, version, deepcopy(commit))
        self.folders: list[filesystem.ManagedFolder] = []

    def append(self, table: Table, df: DataFrame, in_place: bool = False) -> DataFrame:
        """Append rows and return them as read back from storage.

        With `in_place`, rows are sorted within partitions without a shuffle. They are sorted
        across files only when their part is merged or compacted.

        Parts are merged in levels of `MERGED_PARTS`. After n appends, a read lists O(log n)
        directories and each row has been rewritten O(log n) times.
        """
        part = self._write(table, df, in_place)
        self.parts.setdefault(table.name, []).append(part)
        append_count = self.appends[table.name] = self.appends.get(table.name, 0) + 1
        merge_levels = next(
            n for n in count() if append_count % MERGED_PARTS ** (n + 1)
        )
        if merge_levels:
            merge_slice = slice(-merge_levels * (MERGED_PARTS - 1) - 1, None)
            merged_df = self._scan(table, self.parts[table.name][merge_slice])
            self.parts[table.name][merge_slice] = [
                self._write(table, _rebalance(table, merged_df))
            ]
        return self._scan(table, [part]).drop(_PART)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.clear(table)
        self.parts[table.name].append(self._write(table, df))

    def compact(self, table: Table) -> None:
        """Rewrite the table into files of a uniform, efficient size."""
        self.replace(table, _rebalance(table, self.read(table)))

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.parts[table.name] = []
        self.upserts.pop(table.name, None)
        self.appends.pop(table.name, None)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df`, which must be unique by key, without rewriting the other rows."""
        if not self.was_written(table):
            self.replace(table, df)
            return
        self.upserts.setdefault(table.name, []).append(self._write(table, df))
        if len(self.upserts[table.name]) >= MAX_UPSERT_PARTS:
            self._fold(table)

    def _fold(self, table: Table) -> None:
        """Merge the upsert parts, and compact the table if they reach 25% of the base row count."""
        self.upserts[table.name] = [self._write(table, self._latest_upserts(table))]
        upsert_count = self._scan(table, self.upserts[table.name]).count()
        if 4 * upsert_count >= self._scan(table, self.parts[table.name]).count():
            self.compact(table)

    def _write(self, table: Table, df: DataFrame, in_place: bool = False) -> str:
        # Part names sort in write order.
        part_label = f"{_PART}={self.version:010d}-{len(self.folders):04d}"
        folder = filesystem.ManagedFolder(
            self.spark, f"{self.location}/{table.name}", part_label
        )
        self.folders.append(folder)
        df = conform_to_schema(df, table.schema)
        options = {}
        if table.sort_by:
            sort_cols = (*table.partition_by, *table.sort_by)
            if in_place:
                options = _bloom_filter_options(table.sort_by[0])
            else:
                df = df.repartitionByRange(*sort_cols)
            df = df.sortWithinPartitions(*sort_cols)
        df.write.options(**options).partitionBy(*table.partition_by).parquet(
            folder.location
        )
        return folder.name


def _bloom_filter_options(column: str) -> dict[str, bool]:
    """Return Bloom filter options so lookups can skip files even when `column` ranges overlap."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance for efficient file sizes. Sorted tables already get this from the range shuffle."""
    return df if table.sort_by else df.hint("rebalance")


class TableSet:
    """A set of tables that share a location and a commit log."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._log = CommitLog(spark, location)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.location, *self._log.current())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Open a transaction. All writes commit atomically, and only if the block succeeds."""
        version, commit = self._log.current()
        draft = Draft(self.spark, self.location, version + 1, commit)
        try:
            yield draft
        except Exception:
            for folder in draft.folders:
                folder.remove()
            raise
        commit = {
            name: getattr(draft, name)
            for name in ("parts", "upserts", "appends", "marks")
        }
        self._log.add(draft.version, commit)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for retention cleanup."""
        snapshot = self.snapshot()
        uncommitted_prefix = f"{_PART}={snapshot.version + 1:010d}"
        return [
            f"{self.location}/{name}/{folder}"
            for name, parts in snapshot.parts.items()
            for folder in filesystem.list_names(self.spark, f"{self.location}/{name}")
            if folder < uncommitted_prefix
            and folder not in (*parts, *snapshot.upserts.get(name, ()))
        ]
