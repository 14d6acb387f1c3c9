"""Visit segmentation expressions. Null inputs match no segment, so flags are never null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.terms import BusinessTerms

# Numeric encoding of device categories, used in correlations.
DEVICE_CODES = {"desktop": 0, "mobile": 1, "tablet": 2}


def in_list(value: Column, terms: Sequence[str]) -> Column:
    """Return whether the value exactly matches one of `terms`; false for null."""
    return value.isNotNull() & value.isin(list(terms))


def is_target_hit(terms: BusinessTerms) -> Column:
    """Return whether a hit's event action marks its visit as converted."""
    return in_list(F.col("event_action"), terms.target_actions)


def segment_flags(terms: BusinessTerms) -> dict[str, Column]:
    """Return a visit's boolean segment flags, keyed by name."""
    return {
        "is_organic": in_list(F.col("utm_medium"), terms.organic_mediums),
        "is_social": in_list(F.col("utm_source"), terms.social_sources),
        "is_presence_city": in_list(F.col("geo_city"), terms.presence_cities),
        "is_mobile": F.col("device_category").eqNullSafe("mobile"),
        "is_desktop": F.col("device_category").eqNullSafe("desktop"),
        "has_campaign": F.col("utm_campaign").isNotNull(),
        "has_keyword": F.col("utm_keyword").isNotNull(),
        "is_first_visit": F.col("visit_number").eqNullSafe(1),
    }


def segment_names(terms: BusinessTerms) -> dict[str, Column]:
    """Return a visit's segment label for each of the three binary traffic dimensions."""
    flags = segment_flags(terms)
    return {
        "traffic_type": F.when(flags["is_organic"], "organic").otherwise("paid"),
        "region": F.when(flags["is_presence_city"], "presence").otherwise("other"),
        "source_type": F.when(flags["is_social"], "social").otherwise("other"),
    }


def device_code(category: Column) -> Column:
    """Return the numeric code of a device category, or null if it is unknown."""
    code_map = F.create_map(
        *(F.lit(item) for pair in DEVICE_CODES.items() for item in pair)
    )
    return F.try_element_at(code_map, category)
