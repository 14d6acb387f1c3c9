"""Outcome tables updated incrementally from envelopes, without rescanning the stored hits.

Each commits a log of applied files together with its changes, so applying a file is idempotent.
After any sequence of updates, the tables match a full rebuild.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from clickyield.operators.cleaning import deduplicate_sessions
from clickyield.operators.conversion import count_conversions, conversion_rate
from clickyield.operators.labelling import (
    get_converting_session_ids,
    aggregate_session_activity,
    with_activity,
)
from clickyield.schemas import build_schema
from clickyield.scratch import materialize
from clickyield.sources.envelopes import RECORD_ORDER, check_files, unpack
from clickyield.store.inbox_load import filter_unlogged_files
from clickyield.store.rollup import Rollup
from clickyield.store.table_set import Draft, Table, TableSet
from clickyield.terms import BusinessTerms

APPLIED_FILES = Table(
    "applied_files", build_schema(file_id=StringType(), file_name=StringType())
)

VISIT_OUTCOMES = Table(
    "visit_outcomes",
    build_schema(
        session_id=StringType(), total_events=LongType(), converted=BooleanType()
    ),
    key=("session_id",),
)

# Conversions that arrive before their session are also stored, with `is_visit` set to false.
SESSION_DAYS = Table(
    "session_days",
    build_schema(
        session_id=StringType(),
        is_visit=BooleanType(),
        visit_date=DateType(),
        converted=BooleanType(),
    ),
    key=("session_id",),
)
DAILY_CONVERSION = Table(
    "daily_conversion",
    build_schema(visit_date=DateType(), visits=LongType(), conversions=LongType()),
    key=("visit_date",),
)
_DAILY_ROLLUP = Rollup(
    SESSION_DAYS, DAILY_CONVERSION, lambda df: count_conversions(df, "visit_date")
)


def _claim_unapplied_files(draft: Draft, files: DataFrame) -> DataFrame:
    new_files = filter_unlogged_files(
        materialize(check_files(files)), draft, APPLIED_FILES
    )
    draft.append(APPLIED_FILES, new_files)
    return new_files


class VisitOutcomes:
    """Hit counts and conversion status for a fixed set of visits."""

    def __init__(self, spark: SparkSession, location: str, terms: BusinessTerms):
        self.tables = TableSet(spark, location)
        self.terms = terms

    def read(self) -> DataFrame:
        return self.tables.read(VISIT_OUTCOMES)

    def build(self, visits: DataFrame, hits: DataFrame) -> None:
        """Rebuild the table from the given visits and hits, and clear the applied-files log."""
        with self.tables.change() as draft:
            draft.clear(APPLIED_FILES)
            draft.replace(VISIT_OUTCOMES, with_activity(visits, hits, self.terms))

    def add_late_hits(self, files: DataFrame) -> DataFrame:
        """Apply hits from new envelopes and return before/after values for each affected visit."""
        with self.tables.change() as draft:
            late_activity = aggregate_session_activity(
                unpack(_claim_unapplied_files(draft, files), "hits"), self.terms
            )
            changes = materialize(
                draft.read(VISIT_OUTCOMES)
                .alias("old")
                .join(late_activity.alias("late"), "session_id")
                .selectExpr(
                    "session_id",
                    "old.total_events AS hits_before",
                    "old.total_events + late.total_events AS hits_after",
                    "old.converted AS converted_before",
                    "old.converted OR late.converted AS converted_after",
                )
            )
            column_mapping = {
                "hits_after": "total_events",
                "converted_after": "converted",
            }
            draft.upsert(VISIT_OUTCOMES, changes.withColumnsRenamed(column_mapping))
        return changes


class DailyConversion:
    """Visits and conversions per day. Late conversions are attributed to the visit date."""

    def __init__(self, spark: SparkSession, location: str, terms: BusinessTerms):
        self.tables = TableSet(spark, location)
        self.terms = terms

    def read(self) -> DataFrame:
        return self.tables.read(DAILY_CONVERSION).select("*", conversion_rate())

    def build(self, visits: DataFrame, hits: DataFrame) -> None:
        """Rebuild the tables from the given visits and hits, and clear the applied-files log."""
        with self.tables.change() as draft:
            draft.clear(APPLIED_FILES)
            draft.replace(SESSION_DAYS, self._session_days(visits, hits))
            draft.replace(
                DAILY_CONVERSION, _DAILY_ROLLUP.summarize(draft.read(SESSION_DAYS))
            )

    def add_envelopes(self, files: DataFrame) -> DataFrame:
        """Update the daily counts with the sessions and hits from new envelopes.

        Returns the updated table with each day's `change_kind`: inserted, updated or unchanged.
        """
        previous_totals = self.read()
        with self.tables.change() as draft:
            new_files = _claim_unapplied_files(draft, files)
            visits = deduplicate_sessions(unpack(new_files, "sessions"), RECORD_ORDER)
            incoming = materialize(
                self._session_days(visits, unpack(new_files, "hits"))
            )
            existing = draft.read(SESSION_DAYS).join(
                incoming, "session_id", "left_semi"
            )
            merged = (
                incoming.alias("new")
                .join(existing.alias("old"), "session_id", "left")
                .selectExpr(
                    "session_id",
                    "new.is_visit OR old.is_visit IS TRUE AS is_visit",
                    "IF(old.is_visit, old.visit_date, new.visit_date) AS visit_date",
                    "new.converted OR old.converted IS TRUE AS converted",
                )
            )
            _DAILY_ROLLUP.upsert(draft, materialize(merged))
        change_kind = (
            F.when(F.col("old.visits").isNull(), "inserted")
            .when(F.col("old.visits") != F.col("new.visits"), "updated")
            .when(F.col("old.conversions") != F.col("new.conversions"), "updated")
            .otherwise("unchanged")
        )
        comparison = (
            self.read()
            .alias("new")
            .join(previous_totals.alias("old"), "visit_date", "left")
        )
        return comparison.select(
            "visit_date",
            "new.visits",
            "new.conversions",
            "new.cr_pct",
            change_kind.alias("change_kind"),
        )

    def _session_days(self, visits: DataFrame, hits: DataFrame) -> DataFrame:
        visit_dates = visits.select(
            "session_id", F.lit(True).alias("is_visit"), "visit_date"
        )
        conversions = get_converting_session_ids(hits, self.terms).withColumn(
            "converted", F.lit(True)
        )
        return visit_dates.join(conversions, "session_id", "full").fillna(False)
