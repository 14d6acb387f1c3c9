"""Significance tests for conversion rate differences. No multiple-testing correction is applied."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.contingency import ContingencyTable, cramers_v, p_value
from clickyield.functions.numbers import percent
from clickyield.functions.segments import segment_flags
from clickyield.operators.conversion import count_conversions
from clickyield.operators.ranking import with_row_index
from clickyield.scratch import materialize
from clickyield.terms import BusinessTerms

ALPHA = 0.05
COUNT_COLUMNS = ("group_visits", "group_conversions", "rest_visits", "rest_conversions")
TEST_RESULT_COLUMNS = ("chi2", "p_value", "significant")

# Predefined hypotheses and their segment flags. The order determines their numbers in the summary.
HYPOTHESES = {
    "organic": "is_organic",
    "mobile": "is_mobile",
    "presence_city": "is_presence_city",
}


def _table(count_cols: Sequence[str] = COUNT_COLUMNS) -> ContingencyTable:
    return ContingencyTable(*map(F.col, count_cols))


def build_contingency_tables(
    labelled: DataFrame, groups: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for each flag (true vs. false) in a single pass, ignoring nulls."""
    table_structs = [
        F.struct(
            F.lit(name).alias("hypothesis"),
            F.count_if(is_member).alias("group_visits"),
            F.count_if(is_member & F.col("converted")).alias("group_conversions"),
            F.count_if(~is_member).alias("rest_visits"),
            F.count_if(~is_member & F.col("converted")).alias("rest_conversions"),
        )
        for name, is_member in groups.items()
    ]
    tables = labelled.groupBy(*by).agg(F.array(*table_structs).alias("tables"))
    return tables.select(*by, F.inline("tables"))


def with_chi_square(
    tables: DataFrame, count_cols: Sequence[str] = COUNT_COLUMNS, alpha: float = ALPHA
) -> DataFrame:
    """Add `TEST_RESULT_COLUMNS`, which are null for a table with a zero row or column total."""
    return (
        tables.withColumn("chi2", _table(count_cols).chi_square())
        .withColumn("p_value", p_value(F.col("chi2")))
        .withColumn("significant", F.col("p_value") < alpha)
    )


def run_hypothesis_tests(
    labelled: DataFrame,
    terms: BusinessTerms,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run `compare_groups` for the three predefined hypotheses."""
    flags = segment_flags(terms)
    groups = {name: flags[flag] for name, flag in HYPOTHESES.items()}
    return compare_groups(labelled, groups, by, alpha)


def compare_groups(
    labelled: DataFrame,
    groups: Mapping[str, Column],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run `compare_flags` for each `hypothesis` against the rest, treating null flags as false."""
    membership_flags = {name: flag.eqNullSafe(True) for name, flag in groups.items()}
    return compare_flags(labelled, membership_flags, by, alpha).withColumnRenamed(
        "flag_name", "hypothesis"
    )


def compare_flags(
    labelled: DataFrame,
    flags: Mapping[str, Column],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Return counts, rates, chi-square results and effect size for each boolean flag, per `by`.

    Visits with a true flag form the group and those with a false flag the rest. Nulls are excluded.
    """
    return with_chi_square(
        build_contingency_tables(labelled, flags, by), alpha=alpha
    ).select(
        *by,
        F.col("hypothesis").alias("flag_name"),
        *COUNT_COLUMNS,
        F.try_divide("group_conversions", "group_visits").alias("group_cr"),
        F.try_divide("rest_conversions", "rest_visits").alias("rest_cr"),
        "chi2",
        "p_value",
        cramers_v(F.col("chi2"), F.col("group_visits") + F.col("rest_visits")).alias(
            "cramers_v"
        ),
        "significant",
    )


def summarize_hypotheses(results: DataFrame) -> DataFrame:
    """Summarize `run_hypothesis_tests` in one row: overall conversion and significance per test."""
    visits = F.max(F.col("group_visits") + F.col("rest_visits"))
    conversions = F.max(F.col("group_conversions") + F.col("rest_conversions"))
    significance_flags = [
        F.max(F.when(F.col("hypothesis") == name, F.col("significant"))).alias(
            f"hypothesis_{number}_significant"
        )
        for number, name in enumerate(HYPOTHESES, start=1)
    ]
    return results.agg(
        visits.alias("total_sessions"),
        conversions.alias("total_conversions"),
        percent(conversions, visits).alias("overall_cr"),
        *significance_flags,
    )


def compare_one_vs_rest(
    labelled: DataFrame, dimension: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each value of `dimension` against all other visits, including those where it is null."""
    group_counts = materialize(
        labelled.groupBy(dimension).agg(
            F.count("*").alias("group_visits"),
            F.count_if("converted").alias("group_conversions"),
        )
    )
    total_visits, total_conversions = group_counts.agg(
        F.sum("group_visits"), F.sum("group_conversions")
    ).first()
    tables = group_counts.filter(F.col(dimension).isNotNull()).withColumns(
        {
            "rest_visits": (total_visits or 0) - F.col("group_visits"),
            "rest_conversions": (total_conversions or 0) - F.col("group_conversions"),
        }
    )
    results = with_chi_square(tables, alpha=alpha)
    return results.withColumn("above_rest", _table().group_converts_better())


def compare_pairwise(
    labelled: DataFrame, dimension: str, prefix: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each pair of values of a low-cardinality dimension, as `<prefix>_a` and `<prefix>_b`.

    Visits are first aggregated to one indexed row per value. Each row is then equi-joined to the
    rows with a lower index, so only the required pairs are generated.
    """
    indexed_counts = with_row_index(
        count_conversions(labelled, dimension), "position", [dimension]
    )

    def select_side(suffix: str, join_key: Column) -> DataFrame:
        return indexed_counts.select(
            join_key.alias("link"),
            F.col(dimension).alias(f"{prefix}_{suffix}"),
            F.col("visits").alias(f"visits_{suffix}"),
            F.col("conversions").alias(f"conversions_{suffix}"),
        )

    position = F.col("position")
    preceding_positions = F.explode(
        F.when(position > 0, F.sequence(F.lit(0), position - 1))
    )
    count_cols = ("visits_a", "conversions_a", "visits_b", "conversions_b")
    pairs = select_side("a", position).join(
        select_side("b", preceding_positions), "link"
    )
    return with_chi_square(
        pairs.select(f"{prefix}_a", f"{prefix}_b", *count_cols), count_cols, alpha
    )


def recommend_segment(labelled: DataFrame, name: str, is_member: Column) -> DataFrame:
    """Recommend a segment if it converts strictly better than the rest. Return no rows if empty."""
    return (
        build_contingency_tables(labelled, {name: is_member.eqNullSafe(True)})
        .filter("group_visits > 0")
        .select(
            F.col("group_visits").alias(f"{name}_visits"),
            "rest_visits",
            percent(F.col("group_conversions"), F.col("group_visits")).alias(
                f"{name}_cr_pct"
            ),
            percent(F.col("rest_conversions"), F.col("rest_visits")).alias(
                "rest_cr_pct"
            ),
            _table().group_converts_better().alias("recommended"),
        )
    )
