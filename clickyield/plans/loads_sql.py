"""DuckDB SQL equivalents of the queries in `loads`."""

from clickyield.plans.common_sql import (
    CONVERSION_COLUMNS,
    CSV_RECORDS_CTE,
    HIT_COLUMNS,
    INBOX_CTE,
    SESSION_COLUMNS,
    VISITS_CTE,
    in_business_list,
)
from clickyield.store.traffic_store import STORED_SCHEMAS

STORE_SETUP_JOB = f"""
WITH {VISITS_CTE},
sessions AS (SELECT *, now() AS created_at FROM visits),
hits AS (SELECT *, row_number() OVER () AS id, now() AS created_at FROM web_hits)
""" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_no,
    '{field.dataType.simpleString()}' AS column_type,
    count(*) AS row_count, count(*) - count({field.name}) AS null_count
FROM {table}
"""
    for table, schema in STORED_SCHEMAS.items()
    for position, field in enumerate(schema, start=1)
)

LOOKUP_READY_STORE = f"""
WITH {VISITS_CTE},
lookups(lookup_name, lookup_value) AS (
    SELECT 'hits_by_session', session_id FROM web_hits
    UNION ALL
    SELECT 'sessions_by_date', strftime(visit_date, '%Y-%m-%d') FROM visits
    UNION ALL
    SELECT 'sessions_by_source', utm_source FROM visits
)
SELECT *, count(*) AS row_count FROM lookups WHERE lookup_value IS NOT NULL GROUP BY ALL
"""

CSV_BULK_LOAD_JOB = f"""
WITH {CSV_RECORDS_CTE},
fates AS (
    SELECT file_name, malformed OR session_id IS NULL AS rejected,
        row_number() OVER (PARTITION BY session_id, rejected ORDER BY file_name, record_no) > 1
            AS repeated
    FROM csv_sessions
    UNION ALL
    SELECT file_name, malformed, false FROM csv_hits
)
SELECT file_name, kind,
    count(rejected) AS record_count,
    count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (NOT rejected AND repeated) AS duplicate_rows,
    count(*) FILTER (NOT rejected AND NOT repeated) AS stored_rows
FROM export_files LEFT JOIN fates USING (file_name)
WHERE kind IN ('sessions', 'hits')
GROUP BY ALL
"""

# The next two queries omit `created_at` because it is the load timestamp.
MERGED_SESSIONS = f"""
WITH {VISITS_CTE}, {INBOX_CTE}
SELECT {SESSION_COLUMNS}, NULL AS source_file FROM visits
UNION ALL
SELECT {SESSION_COLUMNS}, file_name FROM first_offers ANTI JOIN visits USING (session_id)
"""

APPENDED_HITS = f"""
WITH {INBOX_CTE}
SELECT
    (SELECT count(*) FROM web_hits) + row_number() OVER (ORDER BY arrived_at, file_name, record_no)
        AS id,
    file_name AS source_file,
    {HIT_COLUMNS},
    created_at IS NOT NULL AS stamp_supplied
FROM inbox_hits
"""

SESSION_KEY_CONFLICTS = f"""
WITH {INBOX_CTE},
offered AS (
    SELECT session_id,
        count(*) AS offers,
        count(DISTINCT file_name) AS file_count,
        first(file_name ORDER BY arrived_at, file_name) AS first_file,
        coalesce(session_id IN (SELECT session_id FROM web_sessions), false) AS already_stored
    FROM inbox_sessions
    GROUP BY session_id
)
SELECT * FROM offered WHERE already_stored OR offers > 1
"""

_FILE_COUNTS_CTE = """
files AS (
    SELECT file_name, f.arrived_at,
        CASE WHEN c.file_name IS NULL THEN 'ignored' WHEN reason IS NOT NULL THEN 'rejected' END
            AS refusal,
        (SELECT count(*) FROM inbox_sessions AS s WHERE s.file_name = f.file_name) AS sessions,
        (SELECT count(*) FROM inbox_hits AS h WHERE h.file_name = f.file_name) AS hits
    FROM inbox_files AS f LEFT JOIN checked_files AS c USING (file_name)
)"""

INBOX_INGEST_JOB = f"""
WITH {INBOX_CTE}, {_FILE_COUNTS_CTE},
inserted AS (
    SELECT file_name, count(*) AS new_sessions
    FROM first_offers ANTI JOIN web_sessions USING (session_id)
    GROUP BY file_name
)
SELECT file_name, coalesce(refusal, 'loaded') AS status, sessions AS sessions_offered,
    hits AS hits_offered, coalesce(new_sessions, 0) AS sessions_inserted
FROM files LEFT JOIN inserted USING (file_name)
"""

# The recursive CTE processes files in arrival order, accumulating the loaded session IDs.
INBOX_STRICT_INGEST_JOB = f"""
WITH RECURSIVE {INBOX_CTE}, {_FILE_COUNTS_CTE},
queue AS MATERIALIZED (
    SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) AS turn,
        list(session_id) AS ids,
        count(*) > count(DISTINCT session_id) OR bool_or(stored IS NOT NULL) AS hopeless
    FROM inbox_sessions
    LEFT JOIN (SELECT DISTINCT session_id AS stored FROM web_sessions) ON session_id = stored
    GROUP BY file_name, arrived_at
),
turns(turn, file_name, fails, taken) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, false, []::VARCHAR[]
    UNION ALL
    SELECT queue.turn, queue.file_name, hopeless OR list_has_any(ids, taken) AS clashes,
        if(clashes, taken, taken || ids)
    FROM turns JOIN queue ON queue.turn = turns.turn + 1
)
SELECT file_name, coalesce(refusal, if(fails, 'conflict', 'loaded')) AS status,
    if(fails, 0, sessions) AS sessions_added, if(fails, 0, hits) AS hits_added
FROM files LEFT JOIN turns USING (file_name)
"""

LOAD_INGEST_AND_REPORT = f"""
WITH {CSV_RECORDS_CTE}, {INBOX_CTE},
offers AS (
    SELECT NULL AS arrived_at, file_name, record_no, session_id, utm_medium
    FROM csv_sessions
    WHERE NOT malformed AND session_id IS NOT NULL
    UNION ALL
    SELECT arrived_at, file_name, record_no, session_id, utm_medium FROM inbox_sessions
),
hits AS (
    SELECT session_id, event_action FROM csv_hits WHERE NOT malformed
    UNION ALL
    SELECT session_id, event_action FROM inbox_hits
),
stored AS (
    SELECT utm_medium,
        session_id IN (SELECT session_id FROM hits WHERE {in_business_list("event_action", "target_action")})
            AS converted
    FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY arrived_at NULLS FIRST, file_name, record_no
    ) = 1
)
SELECT utm_medium, {CONVERSION_COLUMNS} FROM stored WHERE utm_medium IS NOT NULL GROUP BY ALL
"""
