"""DuckDB SQL equivalents of the monitoring queries. The session time zone must be UTC."""

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM run_events)"
_WORKER_WINDOW = "PARTITION BY host_name, process_name ORDER BY logged_at, event_id"

WRITE_RUN_LOG = f"""
SELECT * FROM (
    SELECT strftime(logged_at, '%m.%d.%Y') AS log_date, nullif(host_name, '') AS host_name,
        nullif(process_name, '') AS process_name, coalesce(upper(log_level), 'INFO') AS log_level,
        strftime(logged_at, '%Y/%m/%d %H:%M:%S') AS log_timestamp, nullif(current_task, '') AS current_task, message
    FROM {_DISTINCT_EVENTS}
)
WHERE log_level IN ('INFO', 'WARN', 'ERROR', 'FATAL', 'DEBUG', 'EXECUTION') AND message <> ''
"""

WORKER_RUNS = f"""
WITH marked AS (
    SELECT *, message = 'Run started' OR lag(message) OVER log = 'Run ended'
        OR logged_at > lag(logged_at) OVER log + INTERVAL 30 MINUTE AS begins
    FROM {_DISTINCT_EVENTS} WINDOW log AS ({_WORKER_WINDOW})
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER ({_WORKER_WINDOW}) AS run_no FROM marked)
SELECT first(event_id ORDER BY logged_at, event_id) AS first_event_id, host_name, process_name,
    min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS event_count,
    count(*) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS error_count,
    first(message ORDER BY logged_at, event_id) IS NOT DISTINCT FROM 'Run started' AS has_start,
    last(message ORDER BY logged_at, event_id) IS NOT DISTINCT FROM 'Run ended' AS has_end
FROM numbered GROUP BY host_name, process_name, run_no
"""

ERROR_CAUSES = f"""
WITH paired AS (
    SELECT *, lead(message) OVER log AS next_message, lead(log_level) OVER log AS next_level
    FROM {_DISTINCT_EVENTS} WINDOW log AS ({_WORKER_WINDOW})
)
SELECT process_name, left(message, strpos(message, ' failed for ') - 1) AS step,
    CASE WHEN upper(next_level) = 'ERROR' AND next_message NOT LIKE '% failed for %'
        THEN regexp_replace(next_message, '[0-9]+', '#', 'g') END AS cause,
    count(*) AS failures, count(DISTINCT host_name) AS host_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM paired WHERE upper(log_level) = 'ERROR' AND message LIKE '% failed for %'
GROUP BY ALL
"""

CHECKOUT_LATENCY = f"""
WITH steps AS (
    SELECT *, unnest(regexp_extract(
        message, '^Checkout (sent|answered|failed) for task ([0-9]+) at ([A-Za-z0-9]+)$', ['verb', 'task', 'facility']
    ))
    FROM {_DISTINCT_EVENTS}
),
replies AS (
    SELECT *, lead(verb) OVER talk AS reply, (epoch_us(lead(logged_at) OVER talk) - epoch_us(logged_at)) / 1000 AS ms
    FROM steps WHERE verb <> ''
    WINDOW talk AS (PARTITION BY host_name, process_name, task, facility ORDER BY logged_at, event_id)
)
SELECT upper(facility) AS facility_code, count(*) AS calls, count(*) FILTER (reply = 'answered') AS answered,
    count(*) FILTER (reply = 'failed') AS failed, calls - answered - failed AS lost,
    avg(ms) FILTER (reply = 'answered') AS mean_ms, max(ms) FILTER (reply = 'answered') AS max_ms
FROM replies WHERE verb = 'sent' GROUP BY 1
"""

ATTEMPT_FAILURE_RATES = """
WITH results AS (
    SELECT started_at::DATE AS attempt_date,
        list_position([
            ended_at IS NULL, template_error IS NOT NULL, write_error IS NOT NULL, stage_error IS NOT NULL,
            delivery_error IS NOT NULL, status_error IS NOT NULL, true
        ], true) AS result
    FROM fulfil_attempts
),
daily AS (
    SELECT attempt_date, count(*) AS attempts, count(*) FILTER (result = 7) AS passed,
        count(*) FILTER (result = 1) AS unfinished, count(*) FILTER (result = 2) AS template_failures,
        count(*) FILTER (result = 3) AS write_failures, count(*) FILTER (result = 4) AS stage_failures,
        count(*) FILTER (result = 5) AS delivery_failures, count(*) FILTER (result = 6) AS status_failures
    FROM results GROUP BY attempt_date
)
SELECT *, sum(attempts - unfinished - passed) OVER seven_days / nullif(sum(attempts - unfinished) OVER seven_days, 0)
    AS week_failure_rate
FROM daily WINDOW seven_days AS (ORDER BY attempt_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

OVERLAPPING_ATTEMPTS = """
SELECT a.attempt_id, a.req_id, a.host_name, a.started_at, count(*) AS running, max(b.ended_at) AS busy_until
FROM fulfil_attempts a
JOIN fulfil_attempts b ON b.req_id = a.req_id AND (b.started_at, b.attempt_id) < (a.started_at, a.attempt_id)
    AND b.ended_at > a.started_at
GROUP BY ALL
"""

REQUEST_STATE_CONFLICTS = """
WITH compared AS (
    SELECT req_id, status_code, count(r.req_id) > 0 AS is_stored, count(attempt_id) AS attempts,
        count(delivered_at) AS deliveries, max(delivered_at) AS last_delivered_at
    FROM requests r FULL JOIN (
        SELECT req_id, attempt_id,
            if(coalesce(template_error, write_error, stage_error, delivery_error) IS NULL, ended_at, NULL) delivered_at
        FROM fulfil_attempts
    ) USING (req_id)
    GROUP BY ALL
)
SELECT req_id, finding, status_code, attempts, deliveries, last_delivered_at FROM (
    SELECT *, 'unknown_request' AS finding FROM compared WHERE NOT is_stored
    UNION ALL SELECT *, 'delivered_again' FROM compared WHERE deliveries > 1
    UNION ALL SELECT *, 'delivered_but_pending' FROM compared WHERE deliveries > 0 AND status_code = 1
    UNION ALL SELECT *, 'delivered_but_dismissed' FROM compared WHERE deliveries > 0 AND status_code = 3
    UNION ALL SELECT *, 'completed_without_delivery' FROM compared WHERE deliveries = 0 AND status_code = 4
)
"""
