"""DuckDB reference queries for `features`, excluding those that use random sampling."""

from clickyield.plans.common_sql import LABELLED_CTE, VISITS_CTE
from clickyield.schemas import CATEGORY_FIELDS

_ENCODED_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'unknown')) - 1)::INT AS {name}_enc"
    for name in CATEGORY_FIELDS
)

BALANCED_CLASS_WEIGHTS = f"""
WITH {LABELLED_CTE}
SELECT session_id, converted::INT AS target,
    count(*) OVER (PARTITION BY converted) AS class_visits,
    count(*) OVER () / (count(DISTINCT converted) OVER () * class_visits) AS weight
FROM labelled
"""

CATEGORY_CODES = f"""
WITH {VISITS_CTE},
long AS (
    SELECT unnest({list(CATEGORY_FIELDS)}) AS feature,
        coalesce(unnest([{", ".join(CATEGORY_FIELDS)}]), 'unknown') AS category
    FROM visits
)
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
    count(*) AS visits
FROM long
GROUP BY feature, category
"""

FEATURES_COMPACT = f"""
WITH {LABELLED_CTE}
SELECT
    session_id,
    converted::INT AS target,
    coalesce(visit_number, 0) AS visit_number,
    coalesce(stated_hour, 12) AS visit_hour,
    coalesce(weekday, 0) AS visit_dayofweek,
    is_organic::INT AS is_organic,
    is_mobile::INT AS is_mobile,
    is_desktop::INT AS is_desktop,
    is_first_visit::INT AS is_first_visit,
    {_ENCODED_COLUMNS}
FROM labelled
"""

FEATURES_FULL = f"""
WITH {LABELLED_CTE}
SELECT
    session_id,
    converted::INT AS target,
    coalesce(visit_number, 0) AS visit_number,
    ln(1 + greatest(visit_number, 0)::DOUBLE) AS visit_number_log,
    coalesce(stated_hour, 12) AS visit_hour,
    coalesce(weekday, 0) AS visit_dayofweek,
    coalesce(month(visit_date), 0)::INT AS visit_month,
    coalesce(weekday >= 5, false)::INT AS is_weekend,
    is_organic::INT AS is_organic,
    is_social::INT AS is_social,
    is_presence_city::INT AS is_presence_city,
    is_mobile::INT AS is_mobile,
    is_desktop::INT AS is_desktop,
    (utm_campaign IS NOT NULL)::INT AS has_campaign,
    (utm_keyword IS NOT NULL)::INT AS has_keyword,
    is_first_visit::INT AS is_first_visit,
    total_events,
    {_ENCODED_COLUMNS}
FROM labelled
"""
