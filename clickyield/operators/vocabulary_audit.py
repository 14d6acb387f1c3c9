"""Audit how well the fixed serving vocabularies cover the categories observed in traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.vocabulary import vocabulary_code
from clickyield.operators.frames import explode_rows
from clickyield.schemas import DESCRIPTIVE_FIELDS
from clickyield.terms import FALLBACK_VOCABULARY, BusinessTerms


def audit_vocabularies(
    visits: DataFrame,
    terms: BusinessTerms,
    features: Sequence[str] = DESCRIPTIVE_FIELDS,
) -> DataFrame:
    """Return the visit count, matched term and serving code per `feature` and non-null `category`.

    `match_kind` is exact, loose or none. `uses_fallback` flags features with no vocabulary of their
    own. Visits are aggregated first, in a single pass, so each category is matched only once.
    """

    def build_match_struct(feature: str) -> Column:
        feature_vocabulary = terms.vocabularies.get(feature)
        vocabulary = feature_vocabulary or FALLBACK_VOCABULARY
        code = vocabulary_code(F.col("category"), vocabulary)
        return F.struct(
            F.lit(not feature_vocabulary).alias("uses_fallback"),
            F.get(F.lit(list(vocabulary)), code).alias("matched_term"),
            code.alias("serving_code"),
        )

    match_struct = F.coalesce(
        *(
            F.when(F.col("feature") == name, build_match_struct(name))
            for name in features
        )
    )
    match_kind = (
        F.when(F.col("matched_term").isNull(), "none")
        .when(F.col("matched_term") == F.col("category"), "exact")
        .otherwise("loose")
    )
    unpivoted = explode_rows(
        {"feature": F.lit(name), "category": F.col(name)} for name in features
    )
    return (
        visits.select(unpivoted)
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.count("*").alias("visits"))
        .select("*", F.inline(F.array(match_struct)))
        .withColumn("match_kind", match_kind)
    )
