"""Streaming jobs that process and monitor scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from clickyield.functions.dates import utc_date, utc_hour
from clickyield.functions.numbers import percent
from clickyield.models.bundle import load_bundle
from clickyield.schemas import build_schema
from clickyield.sources.requests import BAD_BODY, read_requests
from clickyield.store.table_set import Table
from clickyield.streaming.runner import start_exactly_once_sink

RESPONSES = Table(
    "responses",
    build_schema(
        request_id=LongType(),
        error=StringType(),
        probability=DoubleType(),
        prediction=IntegerType(),
        will_convert=BooleanType(),
    ),
)
HOURLY_HEALTH = Table(
    "hourly_health",
    build_schema(
        request_date=DateType(),
        request_hour=IntegerType(),
        request_count=LongType(),
        bad_bodies=LongType(),
        bad_fields=LongType(),
        error_pct=DoubleType(),
    ),
    key=("request_date", "request_hour"),
)


def score_request_stream(
    requests: DataFrame,
    model_location: str,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction or error per request to `RESPONSES`.

    The model is loaded first, so a missing or corrupt model fails before any request is consumed.
    """
    model = load_bundle(requests.sparkSession, model_location)
    model.require_request_features()
    return start_exactly_once_sink(
        requests,
        location,
        lambda draft, batch_df: draft.append(
            RESPONSES, model.answer_requests(batch_df)
        ),
        trigger_interval,
    )


def track_request_health(
    requests: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain request and error counts per UTC hour in `HOURLY_HEALTH`."""
    received_at = F.col("received_at")
    hourly_metrics = (
        read_requests(requests)
        .groupBy(
            utc_date(received_at).alias("request_date"),
            utc_hour(received_at).alias("request_hour"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("error") == BAD_BODY).alias("bad_bodies"),
            F.count_if(F.col("error") != BAD_BODY).alias("bad_fields"),
        )
        .withColumn(
            "error_pct",
            percent(F.expr("bad_bodies + bad_fields"), F.col("request_count")),
        )
    )
    return start_exactly_once_sink(
        hourly_metrics,
        location,
        lambda draft, updates: draft.upsert(HOURLY_HEALTH, updates),
        trigger_interval,
    )
