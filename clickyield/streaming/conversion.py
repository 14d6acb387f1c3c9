"""Streaming conversion metrics per traffic source, computed from session and hit streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType

from clickyield.functions.segments import is_target_hit
from clickyield.operators.conversion import count_conversions, conversion_rate
from clickyield.schemas import build_schema
from clickyield.store.rollup import Rollup
from clickyield.store.table_set import Table, TableSet
from clickyield.streaming.runner import start_exactly_once_sink
from clickyield.terms import BusinessTerms

SESSION_SOURCES = Table(
    "session_sources",
    build_schema(
        session_id=StringType(), utm_source=StringType(), converted=BooleanType()
    ),
    key=("session_id",),
)
SOURCE_CONVERSION = Table(
    "source_conversion",
    build_schema(utm_source=StringType(), visits=LongType(), conversions=LongType()),
    key=("utm_source",),
)


def track_source_conversion(
    sessions: DataFrame,
    hits: DataFrame,
    terms: BusinessTerms,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SOURCE_CONVERSION`, allowing sessions and target hits to arrive in any order.

    A stream-stream join without a time bound would keep every hit in state. Instead, the streams
    are unioned and aggregated, which limits state to one small row per session.
    """
    session_sources = sessions.select("session_id", "line_no", "utm_source")
    target_hits = hits.filter(is_target_hit(terms)).select(
        "session_id", F.lit(True).alias("is_target")
    )
    per_session = (
        session_sources.unionByName(target_hits, allowMissingColumns=True)
        .filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.min_by("utm_source", "line_no").alias("utm_source"),
            (F.count("is_target") > 0).alias("converted"),
        )
    )
    rollup = Rollup(
        SESSION_SOURCES,
        SOURCE_CONVERSION,
        lambda df: count_conversions(df, "utm_source"),
    )
    return start_exactly_once_sink(
        per_session, location, rollup.upsert, trigger_interval
    )


def read_source_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Return visits, conversions and conversion rate per source as of the last committed batch."""
    source_totals = TableSet(spark, location).read(SOURCE_CONVERSION)
    # A count can drop to zero when an earlier row arrives late and changes a session's source.
    return source_totals.filter("visits > 0").select("*", conversion_rate())
