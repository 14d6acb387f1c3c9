"""Run the streaming jobs over stored tables until they catch up. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators.labelling import aggregate_session_activity
from clickyield.plans.scoring import train_and_save_model
from clickyield.scratch import new_scratch_path
from clickyield.sources.tables import SCHEMAS, read_table, read_terms, table_location
from clickyield.store.table_set import TableSet
from clickyield.store.traffic_store import Store
from clickyield.streaming import conversion, hits, inbox, requests, sessions
from clickyield.streaming.replay import replay_in_order
from clickyield.streaming.runner import read_parquet_stream


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_location(data_dir, table), SCHEMAS[table])


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox files into a store and return each session's origin, hit count and outcome."""
    store = Store(spark, new_scratch_path(spark, "store"))
    replay_in_order(
        read_table(spark, data_dir, "inbox_files"),
        F.unix_micros("arrived_at"),
        lambda stream: inbox.ingest_envelope_stream(stream, store),
    )
    origins = store.sessions(with_lineage=True).select(
        "session_id", "source_file", "utm_medium"
    )
    activity = aggregate_session_activity(
        store.hits(), read_terms(spark, data_dir)
    ).select("session_id", F.col("total_events").alias("hit_count"), "converted")
    return origins.join(activity, "session_id", "full").fillna(
        {"hit_count": 0, "converted": False}
    )


def stream_session_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the session stream, keeping the first row per session ID."""
    location = new_scratch_path(spark, "sessions")
    replay_in_order(
        read_table(spark, data_dir, "web_sessions"),
        F.col("line_no"),
        lambda stream: sessions.deduplicate_session_stream(stream, location),
    )
    return TableSet(spark, location).read(sessions.DEDUPLICATED_SESSIONS)


def stream_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hit stream into hit counts, outcome and last hit date per session."""
    location = new_scratch_path(spark, "outcomes")
    terms = read_terms(spark, data_dir)
    query = hits.track_session_outcomes(
        _read_stream(spark, data_dir, "web_hits"), terms, location
    )
    query.awaitTermination()
    return TableSet(spark, location).read(hits.SESSION_OUTCOMES)


def stream_daily_target_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct sessions per day and target action from the hit stream."""
    location = new_scratch_path(spark, "targets")
    terms = read_terms(spark, data_dir)
    query = hits.track_daily_target_hits(
        _read_stream(spark, data_dir, "web_hits"), terms, location
    )
    query.awaitTermination()
    return TableSet(spark, location).read(hits.DAILY_TARGET_HITS)


def stream_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by source from the session and hit streams."""
    location = new_scratch_path(spark, "sources")
    terms = read_terms(spark, data_dir)
    hit_stream = _read_stream(spark, data_dir, "web_hits")
    replay_in_order(
        read_table(spark, data_dir, "web_sessions").select(
            "line_no", "session_id", "utm_source"
        ),
        F.col("line_no"),
        lambda stream: conversion.track_source_conversion(
            stream, hit_stream, terms, location
        ),
    )
    return conversion.read_source_conversion(spark, location)


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with a saved compact model, producing one response per request."""
    location = new_scratch_path(spark, "responses")
    model_path = train_and_save_model(spark, data_dir)
    stream = _read_stream(spark, data_dir, "score_requests")
    query = requests.score_request_stream(stream, model_path, location)
    query.awaitTermination()
    return TableSet(spark, location).read(requests.RESPONSES)


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors per hour from the request stream."""
    location = new_scratch_path(spark, "health")
    replay_in_order(
        read_table(spark, data_dir, "score_requests"),
        F.col("request_id"),
        lambda stream: requests.track_request_health(stream, location),
    )
    return TableSet(spark, location).read(requests.HOURLY_HEALTH)
