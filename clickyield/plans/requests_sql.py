"""DuckDB SQL equivalents of the queries in `requests`."""

from clickyield.plans.common_sql import REQUESTS_CTE, VISITS_CTE, in_business_list
from clickyield.schemas import CATEGORY_FIELDS, DESCRIPTIVE_FIELDS
from clickyield.sources.requests import REQUEST_FIELDS

PARSE_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, error,
    {", ".join(f"if(error IS NULL, {name}, NULL) AS {name}" for name in REQUEST_FIELDS)}
FROM requests
"""

_VOCABULARY_CODES = ", ".join(f"""(
        SELECT coalesce(
            min(place) FILTER (contains(term, lower({name})) OR contains(lower({name}), term)),
            count(*)
        )::INT
        FROM vocabularies
        WHERE list_name = '{name}'
    ) AS {name}_enc""" for name in CATEGORY_FIELDS)

REQUEST_VOCABULARY_FEATURES = f"""
WITH {REQUESTS_CTE},
vocabularies AS (
    SELECT list_name, lower(term) AS term,
        row_number() OVER (PARTITION BY list_name ORDER BY term_id) - 1 AS place
    FROM business_terms
)
SELECT
    request_id,
    {in_business_list("utm_medium", "organic_medium")}::INT AS is_organic,
    (device_category IS NOT DISTINCT FROM 'mobile')::INT AS is_mobile,
    (device_category IS NOT DISTINCT FROM 'desktop')::INT AS is_desktop,
    {_VOCABULARY_CODES}
FROM requests
WHERE doc IS NOT NULL
"""

REQUEST_CATEGORY_COVERAGE = f"WITH {REQUESTS_CTE}, {VISITS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature,
    count(*) AS request_count,
    count(*) - count({name}) AS missing_requests,
    count({name}) FILTER (known IS NULL) AS unseen_requests,
    count(DISTINCT {name}) FILTER (known IS NULL) AS unseen_values
FROM requests LEFT JOIN (SELECT DISTINCT {name} AS known FROM visits) ON {name} = known
WHERE doc IS NOT NULL
""" for name in CATEGORY_FIELDS
)

SERVING_VOCABULARY_AUDIT = f"""
WITH {VISITS_CTE},
categories AS (
    SELECT feature, category, count(*) AS seen
    FROM visits UNPIVOT (category FOR feature IN ({", ".join(DESCRIPTIVE_FIELDS)}))
    GROUP BY ALL
),
vocabularies AS (
    SELECT list_name AS feature, list(term ORDER BY term_id) AS own FROM business_terms GROUP BY ALL
),
offered AS (
    SELECT *, coalesce(own, ['unknown']) AS terms
    FROM categories LEFT JOIN vocabularies USING (feature)
),
placed AS (
    SELECT *, list_position([
        contains(lower(term), lower(category)) OR contains(lower(category), lower(term))
        FOR term IN terms
    ], true) AS place
    FROM offered
)
SELECT feature, category, seen AS visits, own IS NULL AS uses_fallback,
    terms[place] AS matched_term,
    coalesce(place - 1, len(terms))::INT AS serving_code,
    if(place IS NULL, 'none', if(terms[place] = category, 'exact', 'loose')) AS match_kind
FROM placed
"""
