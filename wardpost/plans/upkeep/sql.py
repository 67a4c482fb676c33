"""DuckDB SQL equivalents of the maintenance queries. The session time zone must be UTC."""

from wardpost.plans.sql_text import same
from wardpost.plans.workqueue.sql import APPLY_REQUEST_UPDATES

_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for table in ("worklist", "requests", "facility_map", "exception_list")
)

CHECK_CONSTRAINTS = f"""
WITH cells AS (
    SELECT *,
        table_name || '.' || column_name IN (
            'requests.req_id', 'facility_map.map_id', 'facility_map.facility_code',
            'exception_list.exception_id', 'exception_list.facility_code'
        ) AS is_key,
        CASE
            WHEN column_name = 'facility_code' THEN 4
            WHEN column_name = 'request_type' THEN 5
            WHEN column_name = 'account_type' THEN 10
            WHEN column_name IN ('address_city', 'address_state', 'zip_code') THEN 20
            WHEN column_name IN ('request_no', 'mrn', 'account_no', 'account_number', 'user_name') THEN 40
            WHEN column_name = 'application_name' THEN 60
            WHEN column_name IN ('patient_name', 'guarantor_name', 'address_line1', 'address_line2', 'facility_name')
                THEN 100
            WHEN column_name = 'hospital_name' THEN 120
        END AS width
    FROM ({_CELLS})
),
verdicts AS (
    SELECT table_name, column_name, 'not_null' AS rule, cell IS NULL AS broken
    FROM cells WHERE is_key OR column_name = 'hospital_name'
    UNION ALL
    SELECT table_name, column_name, 'unique',
        count(cell) OVER (PARTITION BY table_name, column_name, upper(rtrim(cell, ' '))) > 1
    FROM cells WHERE is_key
    UNION ALL
    SELECT table_name, column_name, 'width', length(rtrim(cell, ' ')) > width FROM cells WHERE width IS NOT NULL
)
SELECT table_name, column_name, rule, count(*) FILTER (broken) AS violations FROM verdicts GROUP BY ALL
"""

ARCHIVE_SETTLED_REQUESTS = f"""
WITH archived AS (
    SELECT *,
        greatest(
            req_date,
            (SELECT max(posted_date) FROM charges WHERE req_id = r.req_id),
            (SELECT max(issued_at)::DATE FROM request_updates WHERE req_id = r.req_id),
            (SELECT max(greatest(started_at, ended_at))::DATE FROM fulfil_attempts WHERE req_id = r.req_id)
        ) AS last_activity
    FROM requests r
    WHERE status_code IN (3, 4) AND req_id IN (SELECT req_id FROM ({APPLY_REQUEST_UPDATES}) WHERE status_code IN (3, 4))
),
due AS (FROM archived WHERE last_activity < DATE '2023-10-01'),
moved_tasks AS (
    SELECT min(req_id) AS req_id
    FROM worklist w JOIN due r ON {same("w.facility_code", "r.facility_code")} AND w.req_date = r.req_date
        AND {same("w.account_no", "r.account_number")} AND {same("w.mrn", "r.mrn")}
    WHERE w.status_code <> 1 GROUP BY worklist_id
)
SELECT req_id, status_code, last_activity,
    (SELECT count(*) FROM moved_tasks WHERE req_id = r.req_id) AS task_rows,
    (SELECT count(*) FROM charges WHERE req_id = r.req_id) AS charge_rows,
    (SELECT count(*) FROM request_updates WHERE req_id = r.req_id) AS update_rows,
    (SELECT count(*) FROM fulfil_attempts WHERE req_id = r.req_id) AS attempt_rows
FROM due r
"""
