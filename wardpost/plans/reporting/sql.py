"""DuckDB SQL equivalents of the reporting queries. The session time zone must be UTC."""

from wardpost.plans.sql_text import code
from wardpost.plans.workqueue.sql import MATCH_EXCEPTIONS

FACILITY_FUNNEL = f"""
WITH both_queues AS (
    SELECT facility_code, request_type, req_date, worklist_id, account_type FROM worklist
    UNION ALL BY NAME
    SELECT facility_code, request_type, req_date, req_id, status_code FROM requests
)
SELECT {code("facility_code")} AS facility_code, {code("request_type")} AS request_type,
    date_trunc('month', req_date)::DATE AS req_month,
    count(worklist_id) AS tasks,
    count(*) FILTER ({code("account_type")} = 'BD') AS bad_debt_tasks,
    count(*) FILTER (worklist_id IN (SELECT worklist_id FROM ({MATCH_EXCEPTIONS}))) AS exception_tasks,
    count(req_id) AS request_count,
    count(*) FILTER (status_code = 1) AS pending, count(*) FILTER (status_code = 2) AS in_review,
    count(*) FILTER (status_code = 3) AS dismissed, count(*) FILTER (status_code = 4) AS completed,
    request_count - pending - in_review - dismissed - completed AS other_status
FROM both_queues GROUP BY 1, 2, 3
"""

DISMISSAL_REASONS = """
WITH messages AS (
    SELECT 'worklist' AS source_table, validation_msg FROM worklist WHERE status_code = 3
    UNION ALL
    SELECT 'requests', validation_msg FROM requests WHERE status_code = 3
),
listed AS (
    SELECT source_table, count(*) OVER (PARTITION BY source_table) AS table_total,
        [lower(trim(piece, ' ')) FOR piece IN string_split(validation_msg, ';')] AS trimmed,
        list_distinct([piece FOR piece IN trimmed IF piece <> '']) AS pieces,
        if(len(pieces) > 0, pieces, ['(none)']) AS reasons
    FROM messages
)
SELECT source_table, reason, count(*) AS dismissed, count(*) FILTER (len(reasons) = 1) AS sole_reason,
    count(*) / any_value(table_total) AS share
FROM (SELECT *, unnest(reasons) AS reason FROM listed) GROUP BY source_table, reason
"""

BACKLOG_AGEING = f"""
SELECT facility AS facility_code,
    (SELECT arg_min(hospital_name, map_id) FROM facility_map m WHERE {code("m.facility_code")} = facility)
        AS hospital_name,
    count(*) AS open_requests, count(*) FILTER (age <= 7) AS up_to_7,
    count(*) FILTER (age BETWEEN 8 AND 30) AS up_to_30, count(*) FILTER (age BETWEEN 31 AND 90) AS up_to_90,
    count(*) FILTER (age > 90) AS over_90, count(*) FILTER (age IS NULL) AS undated,
    quantile_disc(age, 0.5) AS median_age, max(age) AS max_age
FROM (
    SELECT {code("facility_code")} AS facility, (DATE '2024-01-01' - req_date)::INT AS age
    FROM requests WHERE status_code IN (1, 2)
)
GROUP BY facility
"""

DAILY_BACKLOG = f"""
WITH lives AS (
    SELECT {code("facility_code")} AS facility, req_date,
        min(greatest(issued_at::DATE, req_date)) FILTER (target_field = 'status' AND new_code IN (3, 4)) AS closed_on
    FROM requests LEFT JOIN request_updates USING (req_id)
    WHERE status_code = 1 AND req_date IS NOT NULL
    GROUP BY req_id, facility_code, req_date
),
days AS (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS backlog_date)
SELECT facility AS facility_code, backlog_date, count(*) FILTER (req_date = backlog_date) AS opened,
    count(*) FILTER (closed_on = backlog_date) AS closed,
    count(*) FILTER (req_date <= backlog_date AND (closed_on IS NULL OR closed_on > backlog_date)) AS backlog
FROM lives, days GROUP BY 1, 2
"""

COMPLETION_TIMES = f"""
WITH durations AS (
    SELECT facility_code, request_type,
        min((epoch_us(issued_at) - epoch_us(req_date)) // 1000000)
            FILTER (target_field = 'status' AND new_code = 4 AND issued_at::DATE >= req_date) AS waited
    FROM requests LEFT JOIN request_updates USING (req_id)
    WHERE status_code = 1 AND req_date IS NOT NULL
    GROUP BY req_id, facility_code, request_type
)
SELECT {code("facility_code")} AS facility_code, {code("request_type")} AS request_type,
    count(*) AS request_count, count(waited) AS completed,
    list(waited ORDER BY waited)[(completed + 1) // 2] AS median_seconds,
    list(waited ORDER BY waited)[(completed * 9 + 9) // 10] AS p90_seconds,
    max(waited) AS max_seconds
FROM durations GROUP BY 1, 2
"""
