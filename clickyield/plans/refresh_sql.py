"""DuckDB SQL equivalents of the queries in `refresh`, each computed as a full rebuild."""

from clickyield.plans.common_sql import (
    CONVERSION_COLUMNS,
    INBOX_CTE,
    LABELLED_CTE,
    in_business_list,
)

_LATE_HITS_CTE = f"""
late_hits AS (
    SELECT session_id, {in_business_list("event_action", "target_action")} AS is_target FROM inbox_hits
)"""

LATE_HIT_RELABEL = f"""
WITH {LABELLED_CTE}, {INBOX_CTE}, {_LATE_HITS_CTE}
SELECT session_id,
    total_events AS hits_before, total_events + count(*) AS hits_after,
    converted AS converted_before, converted OR bool_or(is_target) AS converted_after
FROM labelled JOIN late_hits USING (session_id)
GROUP BY session_id, total_events, converted
"""

DAILY_CONVERSION_UPSERT = f"""
WITH {LABELLED_CTE}, {INBOX_CTE}, {_LATE_HITS_CTE},
all_targets AS (
    SELECT session_id FROM marked_hits WHERE is_target
    UNION
    SELECT session_id FROM late_hits WHERE is_target
),
all_visits AS (
    SELECT visit_date, session_id IN (SELECT session_id FROM all_targets) AS converted
    FROM (
        SELECT session_id, visit_date FROM visits
        UNION ALL
        SELECT session_id, visit_date FROM first_offers ANTI JOIN visits USING (session_id)
    )
),
earlier AS (SELECT visit_date, {CONVERSION_COLUMNS} FROM labelled GROUP BY ALL),
later AS (SELECT visit_date, {CONVERSION_COLUMNS} FROM all_visits GROUP BY ALL)
SELECT later.*,
    CASE
        WHEN earlier.visits IS NULL THEN 'inserted'
        WHEN (earlier.visits, earlier.conversions) = (later.visits, later.conversions)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM later LEFT JOIN earlier USING (visit_date)
WHERE visit_date IS NOT NULL
"""
