"""DuckDB reference queries for `exports`."""

from clickyield.plans.common_sql import (
    CSV_RECORDS_CTE,
    LABELLED_CTE,
    ON_PRODUCT_PAGE,
    SESSION_COLUMNS,
    VISITS_CTE,
    in_business_list,
)
from clickyield.plans.hypotheses_sql import HYPOTHESIS_SUITE
from clickyield.schemas import SESSION_SCHEMA

CONVERSION_ANALYSIS_JOB = f"""
SELECT
    max(group_visits + rest_visits) AS total_sessions,
    max(group_conversions + rest_conversions) AS total_conversions,
    100.0 * total_conversions / nullif(total_sessions, 0) AS overall_cr,
    max(significant) FILTER (hypothesis = 'organic') AS hypothesis_1_significant,
    max(significant) FILTER (hypothesis = 'mobile') AS hypothesis_2_significant,
    max(significant) FILTER (hypothesis = 'presence_city') AS hypothesis_3_significant
FROM ({HYPOTHESIS_SUITE})
"""

_EMPTY_TEXT_AS_NULL = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType.simpleString() == "string"
        else field.name
    )
    for field in SESSION_SCHEMA
)

LABELLED_VISITS_CSV_EXPORT = f"""
WITH {LABELLED_CTE} SELECT {_EMPTY_TEXT_AS_NULL}, converted FROM labelled
"""

ENVELOPE_EXPORT = f"""
WITH {VISITS_CTE},
sizes AS (
    SELECT session_id, count(*) AS hits, sum(length(hit_page_path)) AS characters
    FROM web_hits
    GROUP BY session_id
)
SELECT {SESSION_COLUMNS},
    coalesce(hits, 0) AS hit_count, coalesce(characters, 0)::BIGINT AS path_chars
FROM visits LEFT JOIN sizes USING (session_id)
"""

CSV_LABELLING_JOB = f"""
WITH {CSV_RECORDS_CTE},
activity AS (
    SELECT session_id, count(*) AS hits,
        bool_or({in_business_list("event_action", "target_action")}) AS has_target,
        bool_or({ON_PRODUCT_PAGE}) AS on_product
    FROM csv_hits
    GROUP BY session_id
)
SELECT {SESSION_COLUMNS}, file_name AS source_file, coalesce(hits, 0) AS total_events,
    coalesce(has_target, false) AS converted, coalesce(on_product, false) AS viewed_car
FROM csv_sessions LEFT JOIN activity USING (session_id)
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY file_name, record_no) = 1
"""
