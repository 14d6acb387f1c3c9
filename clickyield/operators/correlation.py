"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.segments import device_code, segment_flags
from clickyield.terms import BusinessTerms


def build_correlation_variables(terms: BusinessTerms) -> dict[str, Column]:
    """Return the expressions to correlate over labelled visits, keyed by variable name."""
    flags = segment_flags(terms)
    return {
        "visit_number": F.col("visit_number"),
        "device": device_code(F.col("device_category")),
        "organic": flags["is_organic"],
        "presence_city": flags["is_presence_city"],
        "target": F.col("converted"),
    }


def compute_pairwise_correlations(
    df: DataFrame, variables: Mapping[str, Column]
) -> DataFrame:
    """Return the full correlation matrix in long format: variable_x, variable_y, pair_count and r.

    `r` is null if either variable is constant over the rows where both are non-null.
    """

    def correlate_pair(x_col: str, y_col: str) -> Column:
        both_not_null = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
        x = F.when(both_not_null, F.col(x_col))
        y = F.when(both_not_null, F.col(y_col))
        # Detect constants with min/max, since merging partial variances adds floating-point error.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        raw_r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
        r = (
            F.lit(1.0)
            if x_col == y_col
            else F.greatest(F.least(raw_r, F.lit(1.0)), F.lit(-1.0))
        )
        return F.struct(
            F.lit([x_col, y_col]).alias("pair"),
            F.count(x).alias("pair_count"),
            F.when(both_vary, r).alias("r"),
        )

    values = df.select(
        *(column.cast("double").alias(name) for name, column in variables.items())
    )
    upper_triangle = F.array(
        *(correlate_pair(*pair) for pair in combinations_with_replacement(variables, 2))
    )
    correlations = values.agg(upper_triangle.alias("cells")).select(F.inline("cells"))
    symmetric_pairs = F.explode(F.array_distinct(F.array("pair", F.reverse("pair"))))
    return correlations.withColumn("pair", symmetric_pairs).select(
        F.get("pair", 0).alias("variable_x"),
        F.get("pair", 1).alias("variable_y"),
        "pair_count",
        "r",
    )
