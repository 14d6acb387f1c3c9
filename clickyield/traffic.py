"""A common interface to session and hit data sources, with the base views used by every job."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators.cleaning import (
    deduplicate_sessions,
    deduplicate_sessions_low_shuffle,
)
from clickyield.operators.labelling import with_activity, with_conversion_label
from clickyield.schemas import ANALYSIS_HIT_FIELDS, HIT_FIELDS, SESSION_FIELDS
from clickyield.scratch import materialize
from clickyield.sources import csv_exports
from clickyield.sources.csv_files import SKIPPED, CsvExports, read_csv_files
from clickyield.sources.tables import has_table, read_table, read_terms
from clickyield.store.traffic_store import Store
from clickyield.terms import BusinessTerms

type Source = str | CsvExports


class Traffic(ABC):
    """Base class for the traffic data at one location. Data is loaded lazily."""

    # Ordering columns of `sessions`, used to pick the first row per session ID.
    row_order: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, location: Source, terms: BusinessTerms | None = None
    ):
        self.spark = spark
        self.location = location
        self._given_terms = terms

    @property
    @abstractmethod
    def sessions(self) -> DataFrame:
        """Raw session rows from the source."""

    @property
    @abstractmethod
    def hits(self) -> DataFrame:
        """All hits, including duplicates and hits with no matching session."""

    @property
    def _analysis_hits(self) -> DataFrame:
        return self.hits.select(*ANALYSIS_HIT_FIELDS)

    @cached_property
    def terms(self) -> BusinessTerms:
        if isinstance(self.location, CsvExports):
            return self._given_terms or BusinessTerms()
        return self._given_terms or read_terms(self.spark, self.location)

    @property
    def visits(self) -> DataFrame:
        """Sessions deduplicated by ID, keeping the first row."""
        return deduplicate_sessions(self.sessions, self.row_order)

    @property
    def visits_in_place(self) -> DataFrame:
        """Low-shuffle variant of `visits`, for jobs that need all columns but do not join on ID."""
        return deduplicate_sessions_low_shuffle(self.sessions, self.row_order)

    @property
    def visit_ids(self) -> DataFrame:
        """Distinct non-null session IDs. Avoids first-row selection when only IDs are needed."""
        return (
            self.sessions.select("session_id")
            .filter("session_id IS NOT NULL")
            .distinct()
        )

    @property
    def labelled(self) -> DataFrame:
        """`visits` with the `converted` label."""
        return with_conversion_label(self.visits, self._analysis_hits, self.terms)

    @property
    def labelled_by_id(self) -> DataFrame:
        """`visit_ids` with the `converted` label."""
        return with_conversion_label(self.visit_ids, self._analysis_hits, self.terms)

    @property
    def activity(self) -> DataFrame:
        """`visits` with the `converted` label and aggregated hit metrics."""
        return with_activity(self.visits, self._analysis_hits, self.terms)

    @property
    def activity_by_id(self) -> DataFrame:
        """`visit_ids` with the `converted` label and aggregated hit metrics."""
        return with_activity(self.visit_ids, self._analysis_hits, self.terms)


class TableTraffic(Traffic):
    """Traffic read from a directory containing the `web_sessions` and `web_hits` Parquet tables."""

    row_order = ("line_no",)

    @cached_property
    def sessions(self) -> DataFrame:
        return read_table(self.spark, self.location, "web_sessions")

    @cached_property
    def hits(self) -> DataFrame:
        return read_table(self.spark, self.location, "web_hits")


class CsvTraffic(Traffic):
    """Traffic read from CSV exports. Values that cannot be cast to the column type become null."""

    row_order = csv_exports.RECORD_ORDER

    @cached_property
    def _files(self) -> DataFrame:
        files_df = read_csv_files(self.spark, self.location)
        if files_df.filter(files_df.kind != SKIPPED).isEmpty():
            raise FileNotFoundError(
                f"no store, tables or CSV exports at {self.location}"
            )
        return files_df

    @cached_property
    def sessions(self) -> DataFrame:
        records_df = csv_exports.read_records(self._files, "sessions")
        return materialize(records_df.select(*self.row_order, *SESSION_FIELDS))

    @cached_property
    def hits(self) -> DataFrame:
        return csv_exports.read_records(self._files, "hits").select(*HIT_FIELDS)

    @property
    def _analysis_hits(self) -> DataFrame:
        return csv_exports.read_records(self._files, "hits", ANALYSIS_HIT_FIELDS)


class StoredTraffic(Traffic):
    """Traffic from a store snapshot taken on first access. Sessions are already deduplicated."""

    row_order = ("created_at",)

    @cached_property
    def _contents(self) -> dict[str, DataFrame]:
        return Store(self.spark, self.location).contents()

    @property
    def sessions(self) -> DataFrame:
        return self._contents["sessions"]

    @property
    def hits(self) -> DataFrame:
        return self._contents["hits"]

    @property
    def visits(self) -> DataFrame:
        return self.sessions

    @property
    def visits_in_place(self) -> DataFrame:
        return self.sessions


def open_traffic(
    spark: SparkSession, location: Source, terms: BusinessTerms | None = None
) -> Traffic:
    """Open a directory of Parquet tables, a store, a CSV directory, or explicit CSV exports.

    `terms` defaults to the directory's `business_terms` table, falling back to the built-in terms.
    """
    if isinstance(location, CsvExports):
        return CsvTraffic(spark, location, terms)
    if has_table(spark, location, "web_sessions") or has_table(
        spark, location, "web_hits"
    ):
        return TableTraffic(spark, location, terms)
    if Store(spark, location).exists():
        return StoredTraffic(spark, location, terms)
    return CsvTraffic(spark, location, terms)
