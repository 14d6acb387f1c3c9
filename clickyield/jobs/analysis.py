"""Conversion analysis job: data quality, traffic overview, hypothesis tests, business questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.dates import month_period
from clickyield.functions.segments import segment_flags, segment_names
from clickyield.jobs.reporting import Reports, publish_reports
from clickyield.operators import cleaning, conversion, frequencies, significance
from clickyield.operators.correlation import (
    build_correlation_variables,
    compute_pairwise_correlations,
)
from clickyield.schemas import SESSION_FIELDS
from clickyield.scratch import materialize, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.csv_output import read_written_csv
from clickyield.terms import BusinessTerms
from clickyield.traffic import Source, open_traffic

SUMMARY = "summary"

_CATEGORIES = ("device_category", "utm_medium", "utm_source", "geo_city")
_MEASURES = ("visits", "conversions", "cr_pct")


def analyze(
    spark: SparkSession,
    source: Source,
    output_path: str,
    terms: BusinessTerms | None = None,
) -> DataFrame:
    """Publish all traffic reports for `source` under `output_path` and return the saved summary.

    Hits are scanned once. Reports then use the labelled visits and include every dimension value.
    """
    with scratch_scope():
        traffic = open_traffic(spark, source, terms)
        terms = traffic.terms
        labelled_df = traffic.activity.select(
            *SESSION_FIELDS, "converted", "viewed_product"
        )
        visits_df = materialize(labelled_df)
        breakdowns, tests_df = run_concurrently(
            spark,
            [
                lambda: _build_breakdown_reports(visits_df, terms),
                lambda: materialize(
                    significance.run_hypothesis_tests(visits_df, terms)
                ),
            ],
        )
        summary_df = significance.summarize_hypotheses(tests_df)
        is_social = segment_flags(terms)["is_social"]
        reports = {
            "correlations": lambda: compute_pairwise_correlations(
                visits_df, build_correlation_variables(terms)
            ),
            "duplicate_sessions": lambda: cleaning.count_duplicates(
                traffic.sessions, "session_id"
            ),
            "null_profile": lambda: cleaning.null_profile(
                visits_df.select(*SESSION_FIELDS)
            ),
            "social_advice": lambda: significance.recommend_segment(
                visits_df, "social", is_social
            ),
            "hypothesis_tests": lambda: tests_df,
            SUMMARY: lambda: summary_df,
            **breakdowns,
        }
        version_path = publish_reports(spark, output_path, reports)
    return read_written_csv(spark, f"{version_path}/{SUMMARY}", summary_df.schema)


def _build_breakdown_reports(visits_df: DataFrame, terms: BusinessTerms) -> Reports:
    """Build the nine visit and conversion breakdown reports from a single aggregation."""
    segments = segment_names(terms)
    dimensions = {
        **{name: F.col(name) for name in (*_CATEGORIES, "utm_campaign")},
        "viewer_campaign": F.when(F.col("viewed_product"), F.col("utm_campaign")),
        "visit_period": month_period(F.col("visit_date")),
        **segments,
    }
    ranked_df = materialize(conversion.rank_conversion_by_visits(visits_df, dimensions))

    def filter_dimensions(*names: str, alias: str = "dimension_value") -> DataFrame:
        filtered_df = ranked_df.filter(F.col("dimension").isin(*names))
        sorted_df = filtered_df.sortWithinPartitions("dimension", "place")
        return sorted_df.withColumnRenamed("dimension_value", alias)

    def get_ranking(dimension: str, alias: str) -> DataFrame:
        return filter_dimensions(dimension, alias=alias).select(
            alias, "place", *_MEASURES
        )

    def get_visit_counts(dimension: str) -> DataFrame:
        return filter_dimensions(dimension, alias=dimension).select(dimension, "visits")

    def build_segment_report() -> DataFrame:
        segments_df = filter_dimensions(*segments, alias="segment").withColumnRenamed(
            "dimension", "comparison"
        )
        return segments_df.select("comparison", "segment", *_MEASURES)

    return {
        "visits_by_category": lambda: filter_dimensions(*_CATEGORIES).drop(
            "conversions", "cr_pct"
        ),
        "visits_by_month": lambda: get_visit_counts("visit_period").orderBy(
            "visit_period"
        ),
        "medium_shares": lambda: frequencies.compute_top_shares_from_counts(
            get_visit_counts("utm_medium"), "utm_medium"
        ),
        "conversion_by_source": lambda: get_ranking("utm_source", "utm_source"),
        "conversion_by_device": lambda: get_ranking(
            "device_category", "device_category"
        ),
        "conversion_by_city": lambda: get_ranking("geo_city", "geo_city"),
        "conversion_by_campaign": lambda: get_ranking("utm_campaign", "utm_campaign"),
        "conversion_by_segment": build_segment_report,
        "product_viewer_campaigns": lambda: get_ranking(
            "viewer_campaign", "utm_campaign"
        ),
    }
