"""DuckDB SQL fragments shared by the `_sql` modules. Each table is a view with the same name."""

from clickyield.schemas import (
    CREATED_AT_FIELD,
    HIT_FIELDS,
    RECORD_SCHEMAS,
    SESSION_FIELDS,
)

SESSION_COLUMNS = ", ".join(SESSION_FIELDS)
HIT_COLUMNS = ", ".join(HIT_FIELDS)


def in_business_list(column: str, list_name: str) -> str:
    """Build a SQL predicate for membership in a business list. It never evaluates to null."""
    terms_query = f"SELECT term FROM business_terms WHERE list_name = '{list_name}'"
    return f"coalesce({column} IN ({terms_query}), false)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


CONVERSION_COLUMNS = f"""
    count(*) AS visits,
    {count_where("converted")} AS conversions,
    100.0 * {count_where("converted")} / nullif(count(*), 0) AS cr_pct
"""

ON_PRODUCT_PAGE = (
    "(contains(hit_page_path, '/cars/') OR contains(hit_page_path, '/auto/'))"
)

VISITS_CTE = """
visits AS (
    SELECT
        *,
        strftime(visit_date, '%Y-%m') AS visit_period,
        (isodow(visit_date) - 1)::INT AS weekday,
        CASE WHEN regexp_full_match(visit_time, '([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}')
            THEN split_part(visit_time, ':', 1)::INT
        END AS stated_hour
    FROM web_sessions
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY line_no) = 1
)"""

MARKED_HITS_CTE = f"""
marked_hits AS (
    SELECT *,
        {in_business_list("event_action", "target_action")} AS is_target,
        {ON_PRODUCT_PAGE} AS on_product
    FROM web_hits
)"""

LABELLED_CTE = f"""
{VISITS_CTE},
{MARKED_HITS_CTE},
activity AS (
    SELECT
        session_id,
        count(*) AS hits,
        {count_where("is_target")} AS targets,
        bool_or(on_product) AS on_product,
        max(hit_time) FILTER (isfinite(hit_time)) AS last_hit_time
    FROM marked_hits
    GROUP BY session_id
),
labelled AS (
    SELECT
        visits.*,
        coalesce(hits, 0) AS total_events,
        coalesce(targets, 0) AS target_events,
        coalesce(targets > 0, false) AS converted,
        coalesce(on_product, false) AS viewed_product,
        last_hit_time,
        {in_business_list("utm_medium", "organic_medium")} AS is_organic,
        {in_business_list("utm_source", "social_source")} AS is_social,
        {in_business_list("geo_city", "presence_city")} AS is_presence_city,
        device_category IS NOT DISTINCT FROM 'mobile' AS is_mobile,
        device_category IS NOT DISTINCT FROM 'desktop' AS is_desktop,
        visit_number IS NOT DISTINCT FROM 1 AS is_first_visit,
        CASE device_category WHEN 'desktop' THEN 0 WHEN 'mobile' THEN 1 WHEN 'tablet' THEN 2 END
            AS device_code
    FROM visits LEFT JOIN activity USING (session_id)
)"""

_TYPE_PATTERNS = {
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}


def cast_or_null(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to `data_type`, or yields null if it is malformed."""
    if data_type == "string":
        return expr
    format_check = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}')"
    if data_type in ("date", "timestamp"):
        format_check += f" AND NOT starts_with({expr}, '0000')"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS {data_type}) END"


CSV_CELLS_CTE = r"""
csv_lines AS (
    SELECT file_name, kind, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (
        SELECT *, regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM export_files
    )
),
csv_fields AS (
    SELECT file_name, kind, record_no, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
),
csv_headers AS (
    SELECT file_name, kind, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
    FROM csv_fields
    WHERE record_no = 0
),
csv_cells AS (
    SELECT file_name, kind, record_no, column_name,
        CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')
            THEN fields[place]
        END AS cell
    FROM csv_fields JOIN csv_headers USING (file_name, kind)
    WHERE record_no > 0
)"""


def _build_csv_records_cte(table: str) -> str:
    types = {
        field.name: field.dataType.simpleString() for field in RECORD_SCHEMAS[table]
    }
    raw_exprs = {name: f"max(cell) FILTER (column_name = '{name}')" for name in types}
    cast_exprs = {name: cast_or_null(raw_exprs[name], types[name]) for name in types}
    is_malformed = " OR ".join(
        f"({raw_exprs[name]} IS NOT NULL AND {cast_exprs[name]} IS NULL)"
        for name in types
    )
    columns = ", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    return f"""
csv_{table} AS (
    SELECT file_name, record_no, {columns}, {is_malformed} AS malformed
    FROM csv_cells
    WHERE kind = '{table}'
    GROUP BY file_name, record_no
)"""


CSV_RECORDS_CTE = f"{CSV_CELLS_CTE}, {_build_csv_records_cte('sessions')}, {_build_csv_records_cte('hits')}"

# DuckDB accepts trailing commas, NaN and Infinity, so check for them outside string literals.
IS_STRICT_JSON = r"""(
    json_valid(body)
    AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    )
)"""

_FIELD_TYPES = ", ".join(
    f"('{table}', '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in RECORD_SCHEMAS.items()
    for field in (*schema, CREATED_AT_FIELD)
)


def _build_inbox_records_cte(table: str) -> str:
    columns = ", ".join(
        f"try_cast(record ->> '{field.name}' AS {field.dataType.simpleString()}) AS {field.name}"
        for field in (*RECORD_SCHEMAS[table], CREATED_AT_FIELD)
    )
    return f"""
inbox_{table} AS (
    SELECT file_name, arrived_at, record_no, {columns}
    FROM json_records JOIN checked_files USING (file_name)
    WHERE table_name = '{table}' AND reason IS NULL
)"""


INBOX_CTE = rf"""
json_files AS MATERIALIZED (
    SELECT file_name, arrived_at,
        CASE WHEN {IS_STRICT_JSON}
            THEN regexp_replace(body, '("client_id"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')
        END AS doc
    FROM inbox_files
    WHERE ends_with(file_name, '.json')
),
json_arrays AS (
    SELECT file_name, table_name, doc -> table_name AS member
    FROM (SELECT *, unnest(['sessions', 'hits']) AS table_name FROM json_files)
),
json_records AS (
    SELECT file_name, table_name,
        generate_subscripts(items, 1) AS record_no, unnest(items) AS record
    FROM (SELECT *, json_extract(member, '$[*]') AS items FROM json_arrays)
),
json_members AS (
    SELECT file_name, kind, json_type(value) AS json_kind, value ->> '$' AS text
    FROM (SELECT file_name, table_name, key, value FROM json_records, json_each(record))
    LEFT JOIN (VALUES {_FIELD_TYPES}) AS fields(table_name, key, kind) USING (table_name, key)
),
json_faults AS (
    SELECT file_name, 1 AS rank, 'not_json' AS reason FROM json_files WHERE doc IS NULL
    UNION ALL
    SELECT file_name, 2, 'bad_shape' FROM json_files WHERE json_type(doc) <> 'OBJECT'
    UNION ALL
    SELECT file_name, 2, 'bad_shape' FROM json_arrays
    WHERE json_type(member) NOT IN ('ARRAY', 'NULL')
    UNION ALL
    SELECT file_name, 2, 'bad_shape' FROM json_records
    WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT file_name, 3, 'unknown_field' FROM json_members WHERE kind IS NULL
    UNION ALL
    SELECT file_name, 4, 'bad_value' FROM json_members
    WHERE json_kind <> 'NULL' AND NOT CASE kind
        WHEN 'string' THEN json_kind = 'VARCHAR'
        WHEN 'bigint' THEN json_kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'double' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'date' THEN {cast_or_null("text", "date")} IS NOT NULL
        WHEN 'timestamp' THEN {cast_or_null("text", "timestamp")} IS NOT NULL
    END
    UNION ALL
    SELECT file_name, 5, 'missing_session_id' FROM json_records
    WHERE table_name = 'sessions' AND (record ->> 'session_id') IS NULL
),
checked_files AS (
    SELECT file_name, arrived_at, arg_min(reason, rank) AS reason
    FROM json_files LEFT JOIN json_faults USING (file_name)
    GROUP BY file_name, arrived_at
),
{_build_inbox_records_cte("sessions")},
{_build_inbox_records_cte("hits")},
first_offers AS (
    SELECT * FROM inbox_sessions
    QUALIFY rank() OVER (PARTITION BY session_id ORDER BY arrived_at, file_name, record_no) = 1
)"""


def _build_request_number_sql(field_name: str, default: int) -> str:
    raw_expr = f"(doc ->> '{field_name}')"
    return f"""CASE coalesce(json_type(doc, '$.{field_name}'), 'absent')
            WHEN 'absent' THEN {default}
            WHEN 'BOOLEAN' THEN ({raw_expr} = 'true')::INT
            WHEN 'VARCHAR' THEN try_cast({cast_or_null(f"trim({raw_expr}, ' ')", "bigint")} AS INT)
            ELSE try_cast(trunc(try_cast({raw_expr} AS DOUBLE)) AS INT)
        END AS {field_name}"""


REQUESTS_CTE = f"""
request_objects AS MATERIALIZED (
    SELECT request_id, received_at,
        CASE WHEN {IS_STRICT_JSON} AND regexp_matches(body, '^\\s*[{{]') THEN body END AS doc
    FROM score_requests
),
requests AS (
    SELECT request_id, received_at, doc,
        {_build_request_number_sql("visit_number", 1)},
        {_build_request_number_sql("visit_hour", 12)},
        {_build_request_number_sql("visit_dayofweek", 0)},
        doc ->> 'device_category' AS device_category,
        doc ->> 'utm_medium' AS utm_medium,
        doc ->> 'utm_source' AS utm_source,
        doc ->> 'geo_country' AS geo_country,
        doc ->> 'geo_city' AS geo_city,
        CASE
            WHEN doc IS NULL THEN 'bad_body'
            WHEN visit_number IS NULL THEN 'visit_number'
            WHEN visit_hour IS NULL THEN 'visit_hour'
            WHEN visit_dayofweek IS NULL THEN 'visit_dayofweek'
        END AS error
    FROM request_objects
)"""
