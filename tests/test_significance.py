import math
import statistics

import pytest
from pyspark.sql import functions as F

from clickyield.functions.contingency import p_value
from clickyield.operators import significance
from clickyield.operators.correlation import compute_pairwise_correlations
from clickyield.terms import BusinessTerms
from tests.support import make_df

COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in significance.COUNT_COLUMNS)


def run_chi_square(spark, *counts):
    return significance.with_chi_square(make_df(spark, COUNTS_SCHEMA, [counts])).first()


def labelled(spark, **counts_by_medium):
    """Build a DataFrame of labelled visits from `medium=(conversions, visits)` arguments."""
    visits = [
        {"utm_medium": medium, "converted": i < num_conversions}
        for medium, (num_conversions, num_visits) in counts_by_medium.items()
        for i in range(num_visits)
    ]
    schema = (
        "utm_medium string, device_category string, geo_city string, converted boolean"
    )
    return make_df(spark, schema, visits)


def test_chi_square_applies_continuity_correction(spark):
    visits_df = labelled(spark, organic=(30, 100), cpc=(15, 100))
    organic, mobile, _ = significance.run_hypothesis_tests(
        visits_df, BusinessTerms()
    ).collect()
    assert (organic.group_cr, organic.rest_cr, organic.significant) == (0.3, 0.15, True)
    actual = (organic.chi2, organic.p_value, organic.cramers_v)
    assert actual == pytest.approx((5.620072, 0.017756, 0.167632), abs=1e-6)
    assert tuple(mobile) == (
        "mobile",
        0,
        0,
        200,
        45,
        None,
        0.225,
        None,
        None,
        None,
        None,
    )


def test_continuity_correction_is_clamped_at_zero(spark):
    assert run_chi_square(spark, 10, 5, 11, 5)[-3:] == (0.0, 1.0, False)


def test_large_counts_do_not_overflow(spark):
    assert run_chi_square(
        spark, 1_474_871, 38_379, 385_171, 11_935
    ).chi2 == pytest.approx(285.797115)
    result = run_chi_square(spark, 10**12, 3 * 10**11, 10**12, 15 * 10**10)
    assert result.chi2 == pytest.approx(6.451613e10)


@pytest.mark.parametrize(
    "counts", [(0, 0, 9, 3), (9, 3, 0, 0), (5, 0, 9, 0), (5, 5, 9, 9)]
)
def test_zero_marginal_total_returns_nulls(spark, counts):
    assert run_chi_square(spark, *counts)[-3:] == (None, None, None)


def test_p_values_are_accurate_in_extreme_tail(spark):
    values = [0.0, 1e-9, 0.5, 3.841458820694124, 30.0, 1_300.0]
    chi2_df = make_df(
        spark, "chi2 double", [(value,) for value in [*values, 1_400.0, 1e12]]
    )
    actual = [p for (p,) in chi2_df.select(p_value(F.col("chi2"))).collect()]
    expected = [math.erfc(math.sqrt(value / 2)) for value in values] + [0.0, 0.0]
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize(
    ("mediums", "expected"),
    [
        ({"mail": (2, 3), "cpc": (1, 3)}, [True]),
        ({"mail": (1, 3), "cpc": (3, 9)}, [False]),
        ({"mail": (1, 3)}, [False]),
        ({"cpc": (1, 3)}, []),
    ],
)
def test_segment_recommendation_requires_strictly_higher_conversion_rate(
    spark, mediums, expected
):
    in_segment = F.col("utm_medium") == "mail"
    recommendation_df = significance.recommend_segment(
        labelled(spark, **mediums), "mail", in_segment
    )
    assert [row.recommended for row in recommendation_df.collect()] == expected


def test_correlations_drop_nulls_pairwise_and_are_null_for_constants(spark):
    data = [
        (n * 1e3 + 1e12, (n * 7) % 5 if n % 4 else None, n % 3, 0.1) for n in range(49)
    ]
    df = make_df(spark, "a double, b int, c int, d double", data)
    matrix = compute_pairwise_correlations(
        df, {name: F.col(name) for name in "abcd"}
    ).collect()
    cells = {(x, y): (count, r) for x, y, count, r in matrix}
    assert len(matrix) == 16
    for i, x in enumerate("abc"):
        assert cells[x, "d"][1] is None
        for j, y in enumerate("abc"):
            complete_pairs = [
                (row[i], row[j]) for row in data if None not in (row[i], row[j])
            ]
            assert cells[x, y] == (
                len(complete_pairs),
                pytest.approx(statistics.correlation(*zip(*complete_pairs))),
            )
    assert cells["d", "d"] == (49, None)


def test_compare_groups_runs_chi_square_on_custom_flag(spark):
    visits_df = spark.range(100).selectExpr(
        "id < 50 AS early", "id < 20 OR id >= 95 AS converted"
    )
    [result] = significance.compare_groups(
        visits_df, {"early": F.col("early")}, alpha=0.001
    ).collect()
    assert (result.group_cr, result.rest_cr, result.significant) == (0.4, 0.1, False)
    assert (result.chi2, result.cramers_v) == pytest.approx(
        (784 / 75, (784 / 7_500) ** 0.5)
    )
