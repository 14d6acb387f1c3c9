"""Ordinal encoding of categorical features.

The mappings are joined from a lookup table rather than held in memory, because the cardinality of
sources and cities grows with traffic.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from clickyield.operators.frequencies import count_values_by_dimension
from clickyield.operators.joins import estimate_row_bytes, broadcast_or_salted_join
from clickyield.operators.ranking import with_row_index
from clickyield.schemas import CATEGORY_FIELDS, build_schema
from clickyield.scratch import materialize

MISSING_CATEGORY = "unknown"
ENCODED_COLUMNS = tuple(f"{name}_enc" for name in CATEGORY_FIELDS)
CODE_TABLE_SCHEMA = build_schema(
    feature=StringType(), category=StringType(), code=IntegerType(), visits=LongType()
)


def build_code_table(visits: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 in code point order, treating null as `unknown`."""
    filled = visits.fillna(MISSING_CATEGORY, list(CATEGORY_FIELDS))
    counts = count_values_by_dimension(filled, CATEGORY_FIELDS, "feature", "category")
    ranked = with_row_index(counts, "code", ["category"], by=["feature"])
    return ranked.select("feature", "category", F.col("code").cast("int"), "visits")


class CategoryEncoder:
    """Encodes visits and requests using a materialized lookup table from `build_code_table`."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(cls, visits: DataFrame) -> CategoryEncoder:
        return cls(materialize(build_code_table(visits)))

    @cached_property
    def _summaries(self) -> dict[str, Row]:
        per_feature = self.table.filter(
            F.col("feature").isin(*CATEGORY_FIELDS)
        ).groupBy("feature")
        rows = per_feature.agg(
            F.count("*").alias("categories"),
            F.sum(estimate_row_bytes(self.table)).alias("size"),
            F.bit_xor(F.xxhash64("category", "code")).alias("digest"),
        ).collect()
        empty_summary = Row(categories=0, size=0, digest=0)
        return dict.fromkeys(CATEGORY_FIELDS, empty_summary) | {
            row.feature: row for row in rows
        }

    def fingerprint(self) -> dict[str, int]:
        """Return a checksum of each feature's mapping, used to verify a saved copy is complete."""
        return {feature: summary.digest for feature, summary in self._summaries.items()}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `ENCODED_COLUMNS`. Unseen categories map to the feature's next unused code."""
        encoded = df
        for feature, column in zip(CATEGORY_FIELDS, ENCODED_COLUMNS):
            summary = self._summaries[feature]
            lookup = self.table.filter(F.col("feature") == feature).select(
                F.col("category").alias("_category"), F.col("code").alias(column)
            )
            category = F.coalesce(feature, F.lit(MISSING_CATEGORY)).alias("_category")
            keyed = encoded.select("*", category)
            join_keys = df.select(category)
            joined = broadcast_or_salted_join(
                keyed, lookup, summary.size, "_category", "left", join_keys
            )
            encoded = joined.drop("_category").fillna({column: summary.categories})
        return encoded


def compute_category_coverage(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """For each feature, count the requests whose category is null or not seen in `visits`."""
    request_categories = requests.unpivot(
        [], list(CATEGORY_FIELDS), "feature", "category"
    )
    known_categories = count_values_by_dimension(
        visits, CATEGORY_FIELDS, "feature", "category"
    )
    # A zero count per feature keeps all five rows when there are no requests.
    zero_counts = requests.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CATEGORY_FIELDS))).alias("feature"),
        F.lit(0).alias("count"),
    )
    is_missing = F.col("category").isNull()
    is_unseen = ~is_missing & F.col("visits").isNull()
    return (
        request_categories.groupBy("feature", "category")
        .count()
        .join(known_categories, ["feature", "category"], "left")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.sum("count").alias("request_count"),
            F.sum(F.col("count") * is_missing.cast("int")).alias("missing_requests"),
            F.sum(F.col("count") * is_unseen.cast("int")).alias("unseen_requests"),
            F.count_if(is_unseen).alias("unseen_values"),
        )
    )
