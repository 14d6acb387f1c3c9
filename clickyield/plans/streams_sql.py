"""DuckDB SQL equivalents of the final results of `streams`, each computed as a single batch."""

from clickyield.plans.common_sql import (
    CONVERSION_COLUMNS,
    INBOX_CTE,
    LABELLED_CTE,
    MARKED_HITS_CTE,
    REQUESTS_CTE,
    SESSION_COLUMNS,
    VISITS_CTE,
    in_business_list,
)

STREAM_INBOX_INGEST = f"""
WITH {INBOX_CTE},
activity AS (
    SELECT session_id, count(*) AS hits, bool_or(is_target) AS has_target
    FROM (SELECT session_id, {in_business_list("event_action", "target_action")} AS is_target FROM inbox_hits)
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_id, file_name AS source_file, utm_medium,
    coalesce(hits, 0) AS hit_count, coalesce(has_target, false) AS converted
FROM first_offers FULL JOIN activity USING (session_id)
"""

STREAM_SESSION_DEDUP = (
    f"WITH {VISITS_CTE} SELECT line_no, {SESSION_COLUMNS} FROM visits"
)

STREAM_SESSION_OUTCOMES = f"""
WITH {MARKED_HITS_CTE}
SELECT session_id, count(*) AS total_events, count(*) FILTER (is_target) AS target_events,
    bool_or(is_target) AS converted, max(hit_date) AS last_hit_date
FROM marked_hits
WHERE session_id IS NOT NULL
GROUP BY session_id
"""

STREAM_DAILY_TARGET_HITS = f"""
WITH {MARKED_HITS_CTE}
SELECT hit_date, event_action, count(*) AS hit_count, count(DISTINCT session_id) AS session_count
FROM marked_hits
WHERE is_target AND hit_date IS NOT NULL
GROUP BY ALL
"""

STREAM_SOURCE_CONVERSION = f"""
WITH {LABELLED_CTE}
SELECT utm_source, {CONVERSION_COLUMNS} FROM labelled WHERE utm_source IS NOT NULL GROUP BY ALL
"""

STREAM_REQUEST_HEALTH = f"""
WITH {REQUESTS_CTE},
timed AS (SELECT error, make_timestamp(epoch_us(received_at)) AS utc_time FROM requests)
SELECT utc_time::DATE AS request_date, hour(utc_time)::INT AS request_hour,
    count(*) AS request_count,
    count(*) FILTER (error = 'bad_body') AS bad_bodies,
    count(*) FILTER (error <> 'bad_body') AS bad_fields,
    100.0 * count(error) / count(*) AS error_pct
FROM timed
GROUP BY ALL
"""
