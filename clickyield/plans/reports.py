"""Traffic acquisition and conversion reports."""

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators import conversion, frequencies
from clickyield.operators.attribution import attribute_conversions
from clickyield.traffic import open_traffic


def visits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per calendar month."""
    return frequencies.count_visits_by_month(open_traffic(spark, data_dir).visits)


def traffic_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices and mediums, the top 10 sources and the top 15 cities by visit count."""
    return frequencies.rank_dimension_values(open_traffic(spark, data_dir).visits)


def top_medium_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 6 mediums with each one's share of their combined visits."""
    return frequencies.compute_top_shares(
        open_traffic(spark, data_dir).visits, "utm_medium"
    )


def page_type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct sessions on car pages and on other pages."""
    traffic = open_traffic(spark, data_dir)
    return frequencies.compute_reach_by_page_type(traffic.hits, traffic.terms)


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide visits, conversions and conversion rate."""
    return conversion.compute_conversion_rates(
        open_traffic(spark, data_dir).labelled_by_id
    )


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by device category."""
    return conversion.compute_conversion_rates(
        open_traffic(spark, data_dir).labelled, "device_category"
    )


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion inside and outside the organic, presence-city and social segments."""
    traffic = open_traffic(spark, data_dir)
    return conversion.compare_segments(traffic.labelled, traffic.terms)


def segment_conversion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conversion cube over device, traffic type and region, including all subtotals."""
    traffic = open_traffic(spark, data_dir)
    return conversion.build_segment_cube(traffic.labelled, traffic.terms)


def conversion_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by weekday and hour for campaign scheduling."""
    return conversion.compute_weekday_hour_conversion(
        open_traffic(spark, data_dir).labelled
    )


def conversion_funnel_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per medium at each funnel stage: any hit, car page view and conversion."""
    return conversion.compute_funnel(
        open_traffic(spark, data_dir).activity, "utm_medium"
    )


def top_sources_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the top 10 sources by visit count."""
    return conversion.compute_top_n_conversion(
        open_traffic(spark, data_dir).labelled, "utm_source"
    )


def top_cities_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the top 10 cities by visit count."""
    return conversion.compute_top_n_conversion(
        open_traffic(spark, data_dir).labelled, "geo_city"
    )


def top_campaigns_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the top 10 campaigns by visit count."""
    return conversion.compute_top_n_conversion(
        open_traffic(spark, data_dir).labelled, "utm_campaign"
    )


def top_campaigns_product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the top 10 campaigns among visits that viewed a car page."""
    viewers = open_traffic(spark, data_dir).activity.filter("viewed_product")
    return conversion.compute_top_n_conversion(viewers, "utm_campaign")


def car_model_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, visits and conversion rate per car model parsed from the page path."""
    traffic = open_traffic(spark, data_dir)
    return conversion.compute_car_demand(traffic.labelled_by_id, traffic.hits)


def source_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first-touch, assisted and last-touch conversions to each source."""
    traffic = open_traffic(spark, data_dir)
    return attribute_conversions(traffic.labelled, "utm_source", traffic.row_order)
