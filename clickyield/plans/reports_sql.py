"""DuckDB SQL equivalents of the queries in `reports`."""

from clickyield.plans.common_sql import (
    CONVERSION_COLUMNS,
    LABELLED_CTE,
    MARKED_HITS_CTE,
    VISITS_CTE,
)

VISITS_BY_MONTH = f"""
WITH {VISITS_CTE}
SELECT visit_period, count(*) AS visits FROM visits WHERE visit_date IS NOT NULL GROUP BY ALL
"""

TRAFFIC_VALUE_COUNTS = f"""
WITH {VISITS_CTE},
long AS (
    UNPIVOT visits ON device_category, utm_medium, utm_source, geo_city
    INTO NAME dimension VALUE dimension_value
)
SELECT dimension, dimension_value, count(*) AS visits,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, dimension_value)::INT AS place
FROM long
GROUP BY dimension, dimension_value
QUALIFY place <= CASE dimension WHEN 'utm_source' THEN 10 WHEN 'geo_city' THEN 15 ELSE place END
"""

TOP_MEDIUM_SHARES = f"""
WITH {VISITS_CTE},
leaders AS (
    SELECT utm_medium, row_number() OVER (ORDER BY count(*) DESC, utm_medium)::INT AS place,
        count(*) AS visits
    FROM visits
    WHERE utm_medium IS NOT NULL
    GROUP BY utm_medium
    QUALIFY place <= 6
)
SELECT *, 100.0 * visits / sum(visits) OVER () AS share_pct FROM leaders
"""

PAGE_TYPE_REACH = f"""
WITH {MARKED_HITS_CTE}
SELECT
    if(on_product, 'car_card', 'other') AS page_type,
    count(*) AS hit_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (is_target) AS target_sessions
FROM marked_hits
WHERE hit_page_path IS NOT NULL
GROUP BY ALL
"""

OVERALL_CONVERSION = f"WITH {LABELLED_CTE} SELECT {CONVERSION_COLUMNS} FROM labelled"

CONVERSION_BY_DEVICE = f"""
WITH {LABELLED_CTE}
SELECT device_category, {CONVERSION_COLUMNS}
FROM labelled
WHERE device_category IS NOT NULL
GROUP BY ALL
"""

CONVERSION_BY_SEGMENT = f"""
WITH {LABELLED_CTE},
sides AS (
    SELECT 'traffic_type' AS comparison, if(is_organic, 'organic', 'paid') AS segment, converted
    FROM labelled
    UNION ALL
    SELECT 'region', if(is_presence_city, 'presence', 'other'), converted FROM labelled
    UNION ALL
    SELECT 'source_type', if(is_social, 'social', 'other'), converted FROM labelled
)
SELECT comparison, segment, {CONVERSION_COLUMNS} FROM sides GROUP BY ALL
"""

SEGMENT_CONVERSION_TOTALS = f"""
WITH {LABELLED_CTE},
cells AS (
    SELECT device_category AS device, if(is_organic, 'organic', 'paid') AS traffic,
        if(is_presence_city, 'presence', 'other') AS place, converted
    FROM labelled
)
SELECT
    grouping(device) = 0 AS by_device,
    coalesce(device, 'all') AS device_category,
    coalesce(traffic, 'all') AS traffic_type,
    coalesce(place, 'all') AS region_type,
    {CONVERSION_COLUMNS}
FROM cells
GROUP BY CUBE (device, traffic, place)
HAVING count(*) > 0 AND (grouping(device) = 1 OR device IS NOT NULL)
"""

CONVERSION_BY_WEEKDAY_HOUR = f"""
WITH {LABELLED_CTE}
SELECT weekday AS visit_dayofweek, coalesce(stated_hour, 12) AS visit_hour, {CONVERSION_COLUMNS},
    count(*) FILTER (stated_hour IS NULL) AS defaulted_visits
FROM labelled
WHERE visit_date IS NOT NULL
GROUP BY ALL
"""

CONVERSION_FUNNEL_BY_MEDIUM = f"""
WITH {LABELLED_CTE}
SELECT
    utm_medium,
    count(*) AS visits,
    count(*) FILTER (total_events > 0) AS active_visits,
    count(*) FILTER (viewed_product) AS viewer_visits,
    count(*) FILTER (viewed_product AND converted) AS viewer_conversions,
    count(*) FILTER (NOT viewed_product AND converted) AS other_conversions
FROM labelled
WHERE utm_medium IS NOT NULL
GROUP BY ALL
"""


def _build_top_ten_query(dimension: str, condition: str = "true") -> str:
    return f"""
WITH {LABELLED_CTE}
SELECT {dimension}, row_number() OVER (ORDER BY count(*) DESC, {dimension})::INT AS place,
    {CONVERSION_COLUMNS}
FROM labelled
WHERE {dimension} IS NOT NULL AND {condition}
GROUP BY {dimension}
QUALIFY place <= 10
"""


TOP_SOURCES_CONVERSION = _build_top_ten_query("utm_source")
TOP_CITIES_CONVERSION = _build_top_ten_query("geo_city")
TOP_CAMPAIGNS_CONVERSION = _build_top_ten_query("utm_campaign")
TOP_CAMPAIGNS_PRODUCT_VIEWERS = _build_top_ten_query("utm_campaign", "viewed_product")

CAR_MODEL_DEMAND = f"""
WITH {LABELLED_CTE},
shown AS (
    SELECT session_id,
        regexp_extract(regexp_extract(hit_page_path, '^[^?#]*'), '(?s)/(?:cars|auto)/(.*)', 1)
            AS rest
    FROM web_hits
)
SELECT split_part(rest, '/', 1) AS car_make, split_part(rest, '/', 2) AS car_model,
    count(*) AS hit_count,
    count(DISTINCT session_id) AS visits,
    count(DISTINCT session_id) FILTER (converted) AS conversions,
    100.0 * conversions / count(DISTINCT session_id) AS cr_pct
FROM shown JOIN labelled USING (session_id)
WHERE car_make <> '' AND car_model <> ''
GROUP BY car_make, car_model
"""

SOURCE_ATTRIBUTION_JOB = f"""
WITH {LABELLED_CTE},
histories AS (
    SELECT coalesce(utm_source, 'unknown') AS source, converted,
        if(client_id IS NULL OR visit_date IS NULL, 's' || session_id, 'c' || client_id) AS client,
        row_number() OVER (ORDER BY visit_date, visit_number NULLS LAST, line_no) AS step
    FROM labelled
),
journeys AS (
    SELECT *, sum(converted::INT) OVER (PARTITION BY client ORDER BY step DESC) AS journey
    FROM histories
),
shares AS (
    SELECT *, 1 / count(*) OVER whole AS share, min(step) OVER whole AS first_step
    FROM journeys
    WINDOW whole AS (PARTITION BY client, journey)
)
SELECT source AS utm_source,
    count(*) AS visits,
    count(*) FILTER (journey > 0 AND step = first_step) AS first_touch,
    count(*) FILTER (converted) AS last_touch,
    count(DISTINCT first_step) FILTER (journey > 0 AND NOT converted) AS assists,
    coalesce(sum(share) FILTER (journey > 0), 0) AS linear_credit
FROM shares
GROUP BY source
"""
