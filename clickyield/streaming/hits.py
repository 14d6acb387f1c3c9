"""Streaming outcome aggregations over hits, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from clickyield.functions.segments import is_target_hit
from clickyield.operators.labelling import aggregate_session_activity
from clickyield.schemas import build_schema
from clickyield.store.rollup import Rollup
from clickyield.store.table_set import Table
from clickyield.streaming.runner import start_exactly_once_sink
from clickyield.terms import BusinessTerms

SESSION_OUTCOMES = Table(
    "session_outcomes",
    build_schema(
        session_id=StringType(),
        total_events=LongType(),
        target_events=LongType(),
        converted=BooleanType(),
        last_hit_date=DateType(),
    ),
    key=("session_id",),
)
SESSION_TARGET_HITS = Table(
    "session_target_hits",
    build_schema(
        hit_date=DateType(),
        event_action=StringType(),
        session_id=StringType(),
        hits=LongType(),
    ),
    key=("hit_date", "event_action", "session_id"),
)
DAILY_TARGET_HITS = Table(
    "daily_target_hits",
    build_schema(
        hit_date=DateType(),
        event_action=StringType(),
        hit_count=LongType(),
        session_count=LongType(),
    ),
    key=("hit_date", "event_action"),
)


def track_session_outcomes(
    hits: DataFrame,
    terms: BusinessTerms,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the sessions updated in each micro-batch into `SESSION_OUTCOMES`."""
    return start_exactly_once_sink(
        aggregate_session_activity(hits, terms).select(
            *SESSION_OUTCOMES.schema.fieldNames()
        ),
        location,
        lambda draft, updates: draft.upsert(SESSION_OUTCOMES, updates),
        trigger_interval,
    )


def track_daily_target_hits(
    hits: DataFrame,
    terms: BusinessTerms,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain hit and exact distinct session counts per day and target action in `DAILY_TARGET_HITS`.

    Streaming aggregations do not support distinct counts, so hits are counted per session and each
    micro-batch's deltas are applied to the daily totals.
    """

    def aggregate_daily(session_hits: DataFrame) -> DataFrame:
        return session_hits.groupBy(*DAILY_TARGET_HITS.key).agg(
            F.sum("hits").alias("hit_count"),
            F.count("session_id").alias("session_count"),
        )

    session_hits = (
        hits.filter(is_target_hit(terms) & F.col("hit_date").isNotNull())
        .groupBy(*SESSION_TARGET_HITS.key)
        .agg(F.count("*").alias("hits"))
    )
    rollup = Rollup(SESSION_TARGET_HITS, DAILY_TARGET_HITS, aggregate_daily)
    return start_exactly_once_sink(
        session_hits, location, rollup.upsert, trigger_interval
    )
