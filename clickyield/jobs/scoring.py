"""Batch scoring jobs. If the saved model cannot be loaded, they fail before writing any output."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.models.bundle import load_bundle
from clickyield.operators.cleaning import get_new_visits
from clickyield.operators.frames import ensure_parallelism
from clickyield.schemas import SCORE_REQUEST_SCHEMA
from clickyield.scratch import materialize, scratch_scope
from clickyield.sources.envelopes import RECORD_ORDER, check_files, unpack
from clickyield.store.commits import publish_version


def _publish_table(df: DataFrame, output_path: str) -> DataFrame:
    with publish_version(df.sparkSession, output_path) as version_path:
        df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def score_requests(
    spark: SparkSession, model_path: str, requests_path: str, output_path: str
) -> DataFrame:
    """Score a Parquet table of logged requests and publish the responses as a table."""
    bundle = load_bundle(spark, model_path)
    requests = (
        spark.read.schema(SCORE_REQUEST_SCHEMA)
        .parquet(requests_path)
        .select("request_id", "body")
    )
    return _publish_table(
        bundle.answer_requests(ensure_parallelism(requests, "request_id")), output_path
    )


def score_arriving_sessions(
    model_path: str, files: DataFrame, known_sessions: DataFrame, output_path: str
) -> DataFrame:
    """Score the sessions in a table of envelopes, excluding those in `known_sessions`.

    Keeps the first record of each session. Publishes and returns one row per session.
    """
    bundle = load_bundle(files.sparkSession, model_path)
    with scratch_scope():
        incoming = materialize(unpack(check_files(files), "sessions"))
        scores = bundle.score_visits(
            get_new_visits(incoming, RECORD_ORDER, known_sessions)
        ).selectExpr(
            "session_id", "file_name AS source_file", "probability", "will_convert"
        )
        return _publish_table(scores, output_path)
