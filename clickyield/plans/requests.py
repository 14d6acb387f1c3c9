"""Parsing, feature extraction and category coverage for logged scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.segments import segment_flags
from clickyield.functions.vocabulary import vocabulary_code
from clickyield.models.codes import compute_category_coverage
from clickyield.operators.vocabulary_audit import audit_vocabularies
from clickyield.schemas import CATEGORY_FIELDS
from clickyield.sources.requests import read_request_categories, read_requests
from clickyield.sources.tables import read_table, read_terms
from clickyield.traffic import open_traffic

REQUEST_FLAGS = ("is_organic", "is_mobile", "is_desktop")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed fields with defaults, or report its validation error."""
    return read_requests(
        read_table(spark, data_dir, "score_requests").select("request_id", "body")
    )


def request_vocabulary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive request flags and encode categories by substring match to the fixed vocabularies."""
    terms = read_terms(spark, data_dir)
    flags = segment_flags(terms)
    return read_request_categories(
        read_table(spark, data_dir, "score_requests")
    ).select(
        "request_id",
        *(flags[name].cast("int").alias(name) for name in REQUEST_FLAGS),
        *(
            vocabulary_code(F.col(name), terms.vocabulary(name)).alias(f"{name}_enc")
            for name in CATEGORY_FIELDS
        ),
    )


def request_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with categories unseen in any visit, a sign that the model is stale."""
    requests = read_request_categories(read_table(spark, data_dir, "score_requests"))
    return compute_category_coverage(requests, open_traffic(spark, data_dir).visits)


def serving_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving code and vocabulary match type for each category observed in traffic."""
    traffic = open_traffic(spark, data_dir)
    return audit_vocabularies(traffic.visits, traffic.terms)
