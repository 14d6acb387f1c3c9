"""Label visits directly from raw CSV exports, without a store."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.pages import is_product_page
from clickyield.functions.segments import is_target_hit
from clickyield.operators.cleaning import deduplicate_sessions
from clickyield.operators.frames import create_literal_df
from clickyield.schemas import SESSION_FIELDS
from clickyield.scratch import materialize, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.csv_exports import RECORD_ORDER, read_records
from clickyield.sources.csv_files import CsvExports, read_csv_files
from clickyield.sources.csv_output import write_csv
from clickyield.store.commits import publish_version
from clickyield.terms import BusinessTerms

log = logging.getLogger(__name__)

_HIT_COLUMNS = ("session_id", "event_action", "hit_page_path")
_NO_HITS_DEFAULTS = {"total_events": 0, "converted": False, "viewed_car": False}
_COUNTS = (
    "session_records bigint, hit_records bigint, sessions_without_id bigint, "
    "repeated_sessions bigint, visits bigint"
)


@dataclass(frozen=True)
class RecordCounts:
    """Input record counts. Each session record is counted as missing an id, duplicate or visit."""

    session_records: int
    hit_records: int
    sessions_without_id: int
    repeated_sessions: int
    visits: int


@dataclass(frozen=True)
class LabellingRun:
    """The published visits and input record counts of a labelling run."""

    visits: DataFrame
    counts: RecordCounts


def label_csv_exports(
    spark: SparkSession,
    sessions: str,
    hits: str,
    output_path: str,
    terms: BusinessTerms | None = None,
) -> LabellingRun:
    """Run `label_export_files` on `sessions` and `hits`, each a CSV file (any name) or a folder.

    If either location is missing, raises FileNotFoundError with its path and publishes nothing.
    """
    with scratch_scope():
        files_df = read_csv_files(spark, CsvExports(sessions, hits), any_name=True)
        return label_export_files(files_df, output_path, terms or BusinessTerms())


def label_export_files(
    files_df: DataFrame, output_path: str, terms: BusinessTerms
) -> LabellingRun:
    """Publish the `visits` Parquet table and `record_counts` CSV report from a table of exports.

    Sessions are deduplicated by id, keeping the first record by file name and then position. Each
    visit has its session fields, `source_file`, `total_events`, `converted` and `viewed_car`.
    Values that are invalid for their type become null, and hits with no matching session are
    ignored. Each file is parsed once.
    """
    spark = files_df.sparkSession
    session_records_df = read_records(files_df, "sessions").select(
        *RECORD_ORDER, *SESSION_FIELDS
    )
    hits_by_session = read_records(files_df, "hits", _HIT_COLUMNS).groupBy("session_id")
    hit_metrics_df = hits_by_session.agg(
        F.count("*").alias("total_events"),
        F.bool_or(is_target_hit(terms)).alias("converted"),
        F.bool_or(is_product_page(F.col("hit_page_path"))).alias("viewed_car"),
    )
    with scratch_scope(), publish_version(spark, output_path) as version_path:
        sessions_df, activity_df = run_concurrently(
            spark,
            [
                lambda: materialize(session_records_df),
                lambda: materialize(hit_metrics_df),
            ],
        )
        labelled_df = (
            deduplicate_sessions(sessions_df, RECORD_ORDER)
            .join(activity_df, "session_id", "left")
            .fillna(_NO_HITS_DEFAULTS)
            .select(
                *SESSION_FIELDS,
                F.col("file_name").alias("source_file"),
                *_NO_HITS_DEFAULTS,
            )
        )
        labelled_df.write.parquet(f"{version_path}/visits")
        visits_df = spark.read.schema(labelled_df.schema).parquet(
            f"{version_path}/visits"
        )
        counts = _count_records(sessions_df, activity_df, visits_df)
        write_csv(
            create_literal_df(spark, [astuple(counts)], _COUNTS),
            f"{version_path}/record_counts",
        )
    log.info("visits labelled at %s: %s", output_path, counts)
    return LabellingRun(visits_df, counts)


def _count_records(
    sessions_df: DataFrame, activity_df: DataFrame, visits_df: DataFrame
) -> RecordCounts:
    n_sessions, n_with_id = sessions_df.agg(F.count("*"), F.count("session_id")).first()
    n_hits = activity_df.agg(F.sum("total_events")).first()[0] or 0
    n_visits = visits_df.count()
    return RecordCounts(
        n_sessions, n_hits, n_sessions - n_with_id, n_with_id - n_visits, n_visits
    )
