"""Frequency distributions of visits and hits by month, category and page type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.dates import month_period
from clickyield.functions.numbers import percent
from clickyield.functions.pages import page_type
from clickyield.functions.segments import is_target_hit
from clickyield.operators.frames import union_all
from clickyield.operators.ranking import top_n_by_visits, with_row_index
from clickyield.scratch import materialize
from clickyield.terms import BusinessTerms

# Top-N limit for each dimension in the traffic overview; None means no limit.
OVERVIEW_LIMITS = {
    "device_category": None,
    "utm_medium": None,
    "utm_source": 10,
    "geo_city": 15,
}


def value_counts(visits: DataFrame, *dimensions: str) -> DataFrame:
    """Count visits per combination of values, excluding visits with a null in any dimension."""
    return (
        visits.dropna(subset=dimensions)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("visits"))
    )


def count_visits_by_month(visits: DataFrame) -> DataFrame:
    """Count visits per calendar month, oldest first. Months without visits are omitted."""
    months = visits.select(month_period(F.col("visit_date")).alias("visit_period"))
    return value_counts(months, "visit_period").orderBy("visit_period")


def count_values_by_dimension(
    visits: DataFrame, dimensions: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Compute `value_counts` for several string columns in a single pass, in long format."""
    unpivoted = visits.unpivot([], list(dimensions), name_col, value_col)
    return value_counts(unpivoted, name_col, value_col)


def rank_dimension_values(
    visits: DataFrame, limits: Mapping[str, int | None] = OVERVIEW_LIMITS
) -> DataFrame:
    """Return each dimension's top values by visits, ranked in `place`. Ties are broken by value."""
    counts = materialize(
        count_values_by_dimension(visits, list(limits), "dimension", "dimension_value")
    )
    top_n_dfs = [
        top_n_by_visits(
            counts.filter(F.col("dimension") == dimension), "dimension_value", limit
        )
        for dimension, limit in limits.items()
        if limit is not None
    ]
    unlimited_counts = counts.filter(
        F.col("dimension").isin([name for name in limits if limits[name] is None])
    )
    ranked = with_row_index(
        unlimited_counts, "place", [F.desc("visits"), "dimension_value"], ["dimension"]
    )
    return union_all(
        [ranked.withColumn("place", (F.col("place") + 1).cast("int")), *top_n_dfs]
    )


def compute_top_shares(visits: DataFrame, dimension: str, limit: int = 6) -> DataFrame:
    """Return the most frequent values, each with its percentage of their combined visits."""
    return compute_top_shares_from_counts(
        value_counts(visits, dimension), dimension, limit
    )


def compute_top_shares_from_counts(
    counts: DataFrame, dimension: str, limit: int = 6
) -> DataFrame:
    """Like `compute_top_shares`, but take precomputed `value_counts`."""
    top_values = top_n_by_visits(counts, dimension, limit)
    combined_visits = F.sum("visits").over(Window.partitionBy())
    return top_values.withColumn("share_pct", percent(F.col("visits"), combined_visits))


def compute_reach_by_page_type(hits: DataFrame, terms: BusinessTerms) -> DataFrame:
    """Count hits, distinct sessions and sessions with a target hit for car pages and other pages."""
    has_session_id = F.col("session_id").isNotNull()
    return (
        hits.filter("hit_page_path IS NOT NULL")
        .groupBy(page_type(F.col("hit_page_path")).alias("page_type"), "session_id")
        .agg(
            F.count("*").alias("hits"),
            F.bool_or(is_target_hit(terms)).alias("has_target"),
        )
        .groupBy("page_type")
        .agg(
            F.sum("hits").alias("hit_count"),
            F.count_if(has_session_id).alias("session_count"),
            F.count_if(has_session_id & F.col("has_target")).alias("target_sessions"),
        )
    )
