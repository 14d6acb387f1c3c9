"""Conversion reports. `labelled` has one row per visit, with session columns and `converted`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.dates import DEFAULT_HOUR, day_of_week, parse_hour
from clickyield.functions.numbers import percent
from clickyield.functions.pages import is_product_page, make_and_model
from clickyield.functions.segments import segment_names
from clickyield.operators.frames import alias_columns
from clickyield.operators.ranking import top_n_by_visits, with_row_index
from clickyield.terms import BusinessTerms


def _counts() -> list[Column]:
    return [F.count("*").alias("visits"), F.count_if("converted").alias("conversions")]


def _sum_conversion_counts() -> list[Column]:
    return [F.sum("visits").alias("visits"), F.sum("conversions").alias("conversions")]


def conversion_rate() -> Column:
    """Return the `cr_pct` column: `conversions` as a percentage of `visits`."""
    return percent(F.col("conversions"), F.col("visits")).alias("cr_pct")


def count_conversions(labelled: DataFrame, *dimensions: str) -> DataFrame:
    """Count visits and conversions by `dimensions`, excluding rows where any dimension is null."""
    for dimension in dimensions:
        labelled = labelled.filter(F.col(dimension).isNotNull())
    return labelled.groupBy(*dimensions).agg(*_counts())


def compute_conversion_rates(labelled: DataFrame, *dimensions: str) -> DataFrame:
    """Add the conversion rate to `count_conversions`. With no dimensions, return one total row."""
    return count_conversions(labelled, *dimensions).select("*", conversion_rate())


def compute_top_n_conversion(
    labelled: DataFrame, dimension: str, n: int = 10
) -> DataFrame:
    """Compute conversion rates for the top `n` values of `dimension` by visit count."""
    return top_n_by_visits(compute_conversion_rates(labelled, dimension), dimension, n)


def rank_conversion_by_visits(
    labelled: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute conversion rates per `dimension_value` for several string dimensions in one pass.

    `place` is the 1-based rank within a `dimension`, by visits descending, then value ascending.
    """
    keys = ("dimension", "dimension_value")
    wide = labelled.select("converted", *alias_columns(dimensions))
    rates = compute_conversion_rates(
        wide.unpivot(["converted"], list(dimensions), *keys), *keys
    )
    ranked = with_row_index(
        rates, "place", [F.desc("visits"), "dimension_value"], ["dimension"]
    )
    return ranked.withColumn("place", F.col("place") + 1)


def compare_segments(labelled: DataFrame, terms: BusinessTerms) -> DataFrame:
    """Compare conversion rates between segments of traffic type, region and source type."""
    segment_cols = segment_names(terms)
    return (
        labelled.groupBy(*alias_columns(segment_cols))
        .agg(*_counts())
        .unpivot(["visits", "conversions"], list(segment_cols), "comparison", "segment")
        .groupBy("comparison", "segment")
        .agg(*_sum_conversion_counts())
        .select("*", conversion_rate())
    )


def build_segment_cube(labelled: DataFrame, terms: BusinessTerms) -> DataFrame:
    """Build a conversion cube over device, traffic type and region, labelling subtotals `all`.

    `by_device` distinguishes a subtotal from a device category literally named `all`. Visits with
    a null device are counted only in the subtotals across devices.
    """
    segment_cols = segment_names(terms)
    dimensions = {
        "device_category": F.col("device_category"),
        "traffic_type": segment_cols["traffic_type"],
        "region_type": segment_cols["region"],
    }
    # Pre-aggregate the visits, because the cube expands each input row into eight.
    aggregated = labelled.groupBy(*alias_columns(dimensions)).agg(*_counts())
    return (
        aggregated.cube(*dimensions)
        .agg(
            (F.grouping("device_category") == 0).alias("by_device"),
            *_sum_conversion_counts()
        )
        .filter("NOT by_device OR device_category IS NOT NULL")
        .fillna("all", list(dimensions))
        .select("by_device", *dimensions, "visits", "conversions", conversion_rate())
    )


def compute_weekday_hour_conversion(labelled: DataFrame) -> DataFrame:
    """Compute conversion rates by day of week and hour.

    Visits without a valid time default to noon and are counted in `defaulted_visits`.
    """
    visit_times = labelled.filter("visit_date IS NOT NULL").select(
        day_of_week(F.col("visit_date")).alias("visit_dayofweek"),
        parse_hour(F.col("visit_time")).alias("stated"),
        "converted",
    )
    return (
        visit_times.withColumn("visit_hour", F.coalesce("stated", F.lit(DEFAULT_HOUR)))
        .groupBy("visit_dayofweek", "visit_hour")
        .agg(*_counts(), F.count_if(F.col("stated").isNull()).alias("defaulted_visits"))
        .select(
            "visit_dayofweek",
            "visit_hour",
            "visits",
            "conversions",
            conversion_rate(),
            "defaulted_visits",
        )
    )


def compute_funnel(activity: DataFrame, dimension: str) -> DataFrame:
    """Count `with_activity` visits at each funnel stage: any hit, car page view and conversion."""
    viewed = F.col("viewed_product")
    converted = F.col("converted")
    return (
        activity.filter(F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(
            F.count("*").alias("visits"),
            F.count_if("has_hits").alias("active_visits"),
            F.count_if(viewed).alias("viewer_visits"),
            F.count_if(viewed & converted).alias("viewer_conversions"),
            F.count_if(~viewed & converted).alias("other_conversions"),
        )
    )


def compute_car_demand(labelled: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute hits, visits and conversion rate by make and model.

    A visit is counted once for each make and model it viewed.
    """
    path = F.col("hit_page_path")
    car_hits = hits.filter(is_product_page(path)).select(
        "session_id", make_and_model(path).alias("car")
    )
    views = (
        car_hits.withColumns(
            {"car_make": F.get("car", 0), "car_model": F.get("car", 1)}
        )
        .groupBy("session_id", "car_make", "car_model")
        .agg(F.count("*").alias("hits"))
        .filter("car_make <> '' AND car_model <> ''")
    )
    return (
        views.join(labelled.select("session_id", "converted"), "session_id")
        .groupBy("car_make", "car_model")
        .agg(F.sum("hits").alias("hit_count"), *_counts())
        .select("*", conversion_rate())
    )
