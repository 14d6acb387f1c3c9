"""Statistics for a 2x2 contingency table of visits: group vs. rest, converted vs. not."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.functions.numbers import to_decimal

MIN_P_VALUE = 1e-300


@dataclass(frozen=True)
class ContingencyTable:
    """Visit and conversion counts for a group and for all remaining visits."""

    group_visits: Column
    group_conversions: Column
    rest_visits: Column
    rest_conversions: Column

    def _lead(self) -> Column:
        """Return the determinant, which is positive if the group has the higher conversion rate."""
        group_cross_product = to_decimal(self.group_conversions) * to_decimal(
            self.rest_visits
        )
        rest_cross_product = to_decimal(self.rest_conversions) * to_decimal(
            self.group_visits
        )
        return group_cross_product - rest_cross_product

    def group_converts_better(self) -> Column:
        """Return whether the group's rate is strictly higher; false if either sample is empty."""
        return self._lead() > 0

    def chi_square(self) -> Column:
        """Compute chi-square with Yates' continuity correction; null if a marginal total is 0."""
        visits = (self.group_visits + self.rest_visits).cast("double")
        conversions = self.group_conversions + self.rest_conversions
        deviation = F.greatest(
            F.abs(self._lead()).cast("double") - visits / 2, F.lit(0.0)
        )
        margin_product = (
            (visits - conversions) * conversions * self.group_visits * self.rest_visits
        )
        return F.try_divide(visits * deviation * deviation, margin_product)


def p_value(chi_square: Column) -> Column:
    """Return the upper-tail p-value at one degree of freedom, or 0 near double underflow."""
    # Spark SQL has no erfc, but Spark bundles Commons Math. The call does not accept null.
    tail_prob = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.sqrt(F.coalesce(chi_square, F.lit(0.0)) / 2),
    ).cast("double")
    return F.when(
        chi_square.isNotNull(),
        F.when(tail_prob < MIN_P_VALUE, 0.0).otherwise(tail_prob),
    )


def cramers_v(chi_square: Column, visits: Column) -> Column:
    """Compute the Cramer's V effect size, from 0 (no association) to 1."""
    return F.sqrt(F.try_divide(chi_square, visits))
