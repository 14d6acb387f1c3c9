"""Statistical significance tests for differences in conversion rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.dates import is_weekend, month_period
from clickyield.functions.segments import segment_flags
from clickyield.operators import significance
from clickyield.operators.correlation import (
    build_correlation_variables,
    compute_pairwise_correlations,
)
from clickyield.traffic import open_traffic


def hypothesis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of organic, mobile and presence-city visits against all other visits."""
    traffic = open_traffic(spark, data_dir)
    return significance.run_hypothesis_tests(traffic.labelled, traffic.terms)


def monthly_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three `hypothesis_suite` tests per month to check whether the differences persist."""
    traffic = open_traffic(spark, data_dir)
    dated_visits = traffic.labelled.filter("visit_date IS NOT NULL")
    visits_with_month = dated_visits.withColumn(
        "visit_period", month_period(F.col("visit_date"))
    )
    results = significance.run_hypothesis_tests(
        visits_with_month, traffic.terms, by=["visit_period"]
    )
    return results.select(
        "visit_period",
        "hypothesis",
        *significance.COUNT_COLUMNS,
        *significance.TEST_RESULT_COLUMNS
    )


def flag_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full conversion significance test for six additional boolean visit flags."""
    traffic = open_traffic(spark, data_dir)
    segments = segment_flags(traffic.terms)
    is_mobile = segments["is_mobile"]
    is_desktop = segments["is_desktop"]
    flags = {
        **{
            name: segments[name]
            for name in ("is_social", "has_campaign", "is_first_visit")
        },
        "is_weekend": is_weekend(F.col("visit_date")),
        "viewed_car": F.col("viewed_product"),
        "mobile_vs_desktop": F.when(is_mobile | is_desktop, is_mobile),
    }
    return significance.compare_flags(traffic.activity, flags)


def device_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise significance tests between device categories, such as mobile vs. desktop."""
    labelled = open_traffic(spark, data_dir).labelled
    return significance.compare_pairwise(labelled, "device_category", "device")


def source_significance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-vs-rest significance test on the conversion rate of each traffic source."""
    return significance.compare_one_vs_rest(
        open_traffic(spark, data_dir).labelled, "utm_source"
    )


def social_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend more budget for social traffic if it converts better than other traffic."""
    traffic = open_traffic(spark, data_dir)
    is_social = segment_flags(traffic.terms)["is_social"]
    return significance.recommend_segment(traffic.labelled, "social", is_social)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of visit number, device, organic traffic, presence city and outcome."""
    traffic = open_traffic(spark, data_dir)
    return compute_pairwise_correlations(
        traffic.labelled, build_correlation_variables(traffic.terms)
    )
