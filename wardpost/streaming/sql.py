"""DuckDB reference queries for the final output of each streaming job. The session time zone must be UTC."""

from wardpost.plans.fulfilment.sql import FULFIL_REQUESTS
from wardpost.plans.intake.sql import REQUEST_CTES, TASK_CTES
from wardpost.plans.sql_text import same
from wardpost.plans.workqueue.sql import REQUESTS_WITH_COMMANDS

# IDs assigned by the two ingestion streams depend on micro-batch boundaries, so they are excluded.
STREAMED_TASKS_WITHOUT_IDS = (
    f"WITH {TASK_CTES} SELECT * EXCLUDE (received_at, asked_type) FROM tasks"
)

STREAMED_REQUESTS_WITHOUT_IDS = f"""
WITH {REQUEST_CTES}
SELECT *,
    (SELECT count(*) FROM summary_rows WHERE doc_id = r.doc_id) AS summary_rows,
    (SELECT count(*) FROM charge_rows WHERE doc_id = r.doc_id) AS charge_rows,
    (SELECT count(*) FROM payment_rows WHERE doc_id = r.doc_id) AS payment_rows,
    (SELECT count(*) FROM adjustment_rows WHERE doc_id = r.doc_id) AS adjustment_rows
FROM new_requests r
"""

STREAM_FULFIL = FULFIL_REQUESTS

STREAM_REQUEST_UPDATES = f"""
{REQUESTS_WITH_COMMANDS}
SELECT r.req_id, coalesce(g.new_code, r.stage_code) AS stage_code, g.issued_at AS stage_set_at,
    coalesce(s.new_code, r.status_code) AS status_code, s.issued_at AS status_set_at
WHERE g.req_id IS NOT NULL OR s.req_id IS NOT NULL
"""

STREAM_ERROR_COUNTS = """
SELECT process_name, date_trunc('hour', logged_at) AS hour_start, count(*) AS event_count,
    count(*) FILTER (upper(log_level) = 'WARN') AS warning_count,
    count(*) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS error_count,
    max(logged_at) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS last_error_at
FROM (SELECT DISTINCT * FROM run_events) GROUP BY ALL
"""

STREAM_UNANSWERED_TASKS = f"""
WITH {TASK_CTES}
SELECT doc_id, task_no, received_at AS listed_at, facility_code, account_no, request_type
FROM tasks t
WHERE status_code = 1 AND NOT EXISTS (
    FROM account_documents d
    WHERE {same("d.facility_code", "t.facility_code")} AND {same("d.account_no", "t.account_no")}
        AND {same("d.request_type", "t.request_type")} AND d.call_error IS NULL AND rtrim(d.payload, ' ') <> ''
        AND d.received_at BETWEEN t.received_at AND t.received_at + INTERVAL 1 HOUR
)
"""

STREAM_WORKER_HEALTH = """
SELECT host_name, process_name, max(logged_at) AS last_seen_at,
    last(message ORDER BY logged_at, event_id) AS last_message,
    max(logged_at) FILTER (message = 'Run started') AS last_started_at,
    max(logged_at) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS last_error_at,
    CASE WHEN last_message = 'Run ended' THEN 'idle' WHEN last_seen_at >= '2023-12-31 23:30:00' THEN 'running'
        ELSE 'stalled' END AS state
FROM run_events GROUP BY host_name, process_name
"""
