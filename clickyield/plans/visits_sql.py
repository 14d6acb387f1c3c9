"""DuckDB SQL equivalents of the queries in `visits`."""

from clickyield.plans.common_sql import (
    LABELLED_CTE,
    MARKED_HITS_CTE,
    SESSION_COLUMNS,
    VISITS_CTE,
)

LABEL_VISITS = f"WITH {LABELLED_CTE} SELECT {SESSION_COLUMNS}, converted FROM labelled"

CONVERTING_SESSIONS = f"""
WITH {MARKED_HITS_CTE}
SELECT DISTINCT session_id FROM marked_hits WHERE is_target AND session_id IS NOT NULL
"""

VISIT_HIT_COUNTS = f"""
WITH {LABELLED_CTE}
SELECT session_id, total_events, target_events, total_events > 0 AS has_hits FROM labelled
"""

HITS_BEFORE_CONVERSION = f"""
WITH {VISITS_CTE}, {MARKED_HITS_CTE},
steps AS (
    SELECT *,
        min(hit_number) FILTER (is_target) OVER (PARTITION BY session_id) AS first_target,
        coalesce(hit_number < first_target, true) AS is_prior
    FROM marked_hits
    WHERE hit_number IS NOT NULL
)
SELECT
    session_id,
    min(first_target) AS first_target_number,
    count(*) FILTER (is_prior) AS prior_hits,
    count(*) FILTER (is_prior AND on_product) AS prior_product_hits
FROM visits LEFT JOIN steps USING (session_id)
GROUP BY session_id
"""

PRODUCT_VIEWERS = f"""
WITH {LABELLED_CTE}
SELECT session_id, client_id, visit_date, utm_source, utm_campaign
FROM labelled
WHERE viewed_product
"""

VISIT_SEGMENT_FLAGS = f"""
WITH {LABELLED_CTE}
SELECT
    session_id, is_organic, is_social, is_presence_city, is_mobile, is_desktop,
    utm_campaign IS NOT NULL AS has_campaign, utm_keyword IS NOT NULL AS has_keyword,
    is_first_visit, device_code
FROM labelled
"""

VISIT_TIME_FEATURES = f"""
WITH {VISITS_CTE}
SELECT
    session_id,
    visit_period,
    month(visit_date)::INT AS visit_month,
    weekday AS visit_dayofweek,
    coalesce(weekday >= 5, false) AS is_weekend,
    coalesce(stated_hour, 12) AS visit_hour,
    CASE WHEN visit_number >= 0 THEN ln(1 + visit_number::DOUBLE) END AS visit_number_log
FROM visits
"""
