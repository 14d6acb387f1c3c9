"""Visit-level feature definitions shared by training and scoring."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.dates import day_of_week, parse_hour_or_default, is_weekend
from clickyield.functions.numbers import log_count
from clickyield.functions.segments import segment_flags
from clickyield.models.codes import ENCODED_COLUMNS
from clickyield.terms import BusinessTerms

VISIT_START_FEATURES = (
    "visit_number",
    "visit_hour",
    "visit_dayofweek",
    "is_organic",
    "is_mobile",
    "is_desktop",
    "is_first_visit",
)

# Available at the start of a visit, so a scoring request can supply them.
COMPACT_FEATURES = (*VISIT_START_FEATURES, *ENCODED_COLUMNS)

# Target leakage: `total_events` is only known after the visit and includes its target hits. A model
# trained on these features explains past conversions but overstates predictive performance.
FULL_FEATURES = (
    "visit_number",
    "visit_number_log",
    "visit_hour",
    "visit_dayofweek",
    "visit_month",
    "is_weekend",
    "is_organic",
    "is_social",
    "is_presence_city",
    "is_mobile",
    "is_desktop",
    "has_campaign",
    "has_keyword",
    "is_first_visit",
    "total_events",
    *ENCODED_COLUMNS,
)

FEATURES_COLUMN = "features"

# Maps a feature to the long text column that only it uses.
_TEXT_FEATURE_INPUTS = {"has_campaign": "utm_campaign", "has_keyword": "utm_keyword"}


def drop_unused_text_columns(visits: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop long text columns that the given features do not use."""
    return visits.drop(
        *(column for name, column in _TEXT_FEATURE_INPUTS.items() if name not in names)
    )


def sort_features_by_cardinality(names: Sequence[str]) -> list[str]:
    """Order features as binary, categorical, then numeric, for a sort that clusters similar visits."""
    return sorted(
        names,
        key=lambda name: (
            not name.startswith(("is_", "has_")),
            name not in ENCODED_COLUMNS,
        ),
    )


def with_time_features(visits: DataFrame) -> DataFrame:
    """Add `visit_hour` and `visit_dayofweek` to session rows. Requests already include both."""
    return visits.withColumns(
        {
            "visit_hour": parse_hour_or_default(F.col("visit_time")),
            "visit_dayofweek": day_of_week(F.col("visit_date")),
        }
    )


def build_feature_columns(names: Sequence[str], terms: BusinessTerms) -> list[Column]:
    """Build column expressions for the given features, replacing nulls with 0.

    The expressions apply to requests or `with_time_features` output, after category encoding.
    """
    flags = segment_flags(terms) | {"is_weekend": is_weekend(F.col("visit_date"))}
    derived = {
        "visit_number_log": log_count(F.col("visit_number")),
        "visit_month": F.month("visit_date"),
        **{name: flag.cast("int") for name, flag in flags.items()},
    }
    return [F.coalesce(derived.get(name, name), F.lit(0)).alias(name) for name in names]


def assemble_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble features, in order, into an MLlib vector. Category codes are treated as continuous."""
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))
