"""DuckDB reference queries for `hypotheses`."""

from clickyield.plans.common_sql import LABELLED_CTE

_COUNT_COLUMNS = "group_visits, group_conversions, rest_visits, rest_conversions"

# DuckDB has no erfc, so the tail probability uses a power series for small statistics and a
# continued fraction for large ones (Abramowitz and Stegun 26.2.11 and 26.2.14).
_CHI_SQUARE_CTE = """
statistic AS (
    SELECT *,
        (group_visits + rest_visits)::DOUBLE AS n,
        (group_conversions + rest_conversions)::DOUBLE AS k,
        greatest(abs(group_conversions - group_visits * k / nullif(n, 0)) - 0.5, 0) ** 2 * n ** 3
            / nullif(k * (n - k) * group_visits * rest_visits, 0) AS chi2
    FROM tables
),
tail AS (
    SELECT *, sqrt(2 / pi()) * exp(-chi2 / 2) AS density, CASE
        WHEN chi2 < 9 THEN 1 - density * sqrt(chi2) * list_reduce(
            range(80, 0, -1)::DOUBLE[], lambda total, i: 1 + total * chi2 / (2 * i + 1)
        )
        ELSE density / list_reduce(
            range(200, 0, -1)::DOUBLE[], lambda rest, i: sqrt(chi2) + i / rest
        )
    END AS p
    FROM statistic
),
tested AS (SELECT *, if(p < 1e-300, 0, p) AS p_value, p < 0.05 AS significant FROM tail)"""

_HYPOTHESES = {
    "organic": "is_organic",
    "mobile": "is_mobile",
    "presence_city": "is_presence_city",
}
_FLAGS = {
    "is_social": "is_social",
    "has_campaign": "(utm_campaign IS NOT NULL)",
    "is_first_visit": "is_first_visit",
    "is_weekend": "coalesce(weekday >= 5, false)",
    "viewed_car": "viewed_product",
    "mobile_vs_desktop": "(CASE WHEN is_mobile THEN true WHEN is_desktop THEN false END)",
}

_RESULT_COLUMNS = f"""{_COUNT_COLUMNS},
    group_conversions / nullif(group_visits, 0) AS group_cr,
    rest_conversions / nullif(rest_visits, 0) AS rest_cr,
    chi2, p_value, sqrt(chi2 / n) AS cramers_v, significant"""


def _tables(flags: dict[str, str], period_select: str = "") -> str:
    return " UNION ALL ".join(f"""
    SELECT {period_select} '{name}' AS hypothesis,
        count(*) FILTER ({flag}) AS group_visits,
        count(*) FILTER ({flag} AND converted) AS group_conversions,
        count(*) FILTER (NOT {flag}) AS rest_visits,
        count(*) FILTER (NOT {flag} AND converted) AS rest_conversions
    FROM labelled {"WHERE visit_date IS NOT NULL GROUP BY visit_period" if period_select else ""}
""" for name, flag in flags.items())


HYPOTHESIS_SUITE = f"""
WITH {LABELLED_CTE}, tables AS ({_tables(_HYPOTHESES)}), {_CHI_SQUARE_CTE}
SELECT hypothesis, {_RESULT_COLUMNS} FROM tested
"""

FLAG_HYPOTHESIS_TESTS = f"""
WITH {LABELLED_CTE}, tables AS ({_tables(_FLAGS)}), {_CHI_SQUARE_CTE}
SELECT hypothesis AS flag_name, {_RESULT_COLUMNS} FROM tested
"""

MONTHLY_HYPOTHESIS_TESTS = f"""
WITH {LABELLED_CTE}, tables AS ({_tables(_HYPOTHESES, "visit_period,")}), {_CHI_SQUARE_CTE}
SELECT visit_period, hypothesis, {_COUNT_COLUMNS}, chi2, p_value, significant FROM tested
"""

DEVICE_PAIR_TESTS = f"""
WITH {LABELLED_CTE},
devices AS (
    SELECT device_category AS device, count(*) AS seen, count(*) FILTER (converted) AS won
    FROM labelled
    GROUP BY ALL
),
tables(device_a, device_b, {_COUNT_COLUMNS}) AS (
    SELECT a.device, b.device, a.seen, a.won, b.seen, b.won
    FROM devices AS a JOIN devices AS b ON a.device < b.device
),
{_CHI_SQUARE_CTE}
SELECT device_a, device_b,
    group_visits AS visits_a, group_conversions AS conversions_a,
    rest_visits AS visits_b, rest_conversions AS conversions_b,
    chi2, p_value, significant
FROM tested
"""

SOURCE_SIGNIFICANCE_SCREEN = f"""
WITH {LABELLED_CTE},
tables AS (
    SELECT utm_source,
        count(*) AS group_visits,
        count(*) FILTER (converted) AS group_conversions,
        (SELECT count(*) FROM labelled) - group_visits AS rest_visits,
        (SELECT count(*) FROM labelled WHERE converted) - group_conversions AS rest_conversions
    FROM labelled
    WHERE utm_source IS NOT NULL
    GROUP BY utm_source
),
{_CHI_SQUARE_CTE}
SELECT utm_source, {_COUNT_COLUMNS}, chi2, p_value, significant,
    group_conversions::HUGEINT * rest_visits > rest_conversions::HUGEINT * group_visits
        AS above_rest
FROM tested
"""

SOCIAL_RECOMMENDATION = f"""
WITH {LABELLED_CTE}
SELECT
    count(*) FILTER (is_social) AS social_visits,
    count(*) FILTER (NOT is_social) AS rest_visits,
    100.0 * count(*) FILTER (is_social AND converted) / nullif(social_visits, 0) AS social_cr_pct,
    100.0 * count(*) FILTER (NOT is_social AND converted) / nullif(rest_visits, 0) AS rest_cr_pct,
    coalesce(social_cr_pct > rest_cr_pct, false) AS recommended
FROM labelled
HAVING social_visits > 0
"""

CORRELATION_MATRIX = f"""
WITH {LABELLED_CTE},
variables AS (
    SELECT [visit_number, device_code, is_organic::INT, is_presence_city::INT, converted::INT] AS v
    FROM labelled
    UNION ALL
    SELECT NULL
),
names AS (
    SELECT unnest(['visit_number', 'device', 'organic', 'presence_city', 'target']) AS name,
        unnest(range(1, 6)) AS place
),
pairs AS (
    SELECT a.name AS variable_x, b.name AS variable_y,
        v[a.place] + 0 * v[b.place] AS x, v[b.place] + 0 * v[a.place] AS y
    FROM variables, names AS a, names AS b
)
SELECT variable_x, variable_y, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
"""
