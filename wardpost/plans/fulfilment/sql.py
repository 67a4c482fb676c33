"""DuckDB SQL equivalents of the fulfilment outputs. The session time zone must be UTC."""

from wardpost.plans.intake.sql import CHECKOUT_CTES, REQUEST_CTES, TASK_CTES
from wardpost.plans.sql_text import code, code_or_null, same
from wardpost.plans.workqueue.sql import STATUS_FEED, USABLE_FACILITIES

_FORMS_SQL = f"""
SELECT *, upper(application_name || '.pdf') IN (SELECT upper(file_name) FROM template_files) AS has_template
FROM ({USABLE_FACILITIES})
"""

_PENDING_REQUESTS_SQL = rf"""
SELECT r.*, f.application_name AS doc_file_name, f.num_of_pages,
    CASE
        WHEN f.map_id IS NULL THEN 'unmapped'
        WHEN stage_code IS NULL OR stage_code NOT IN (0, 1) THEN 'skipped'
        WHEN NOT has_template THEN 'Fail'
        ELSE 'Pass'
    END AS outcome,
    regexp_replace(concat(patient_name, '_', account_number, '_', mrn, '.DAT'), '[/\\]', '_', 'g') AS mail_name
FROM requests r LEFT JOIN ({_FORMS_SQL}) f ON {same("r.facility_code", "f.facility_code")}
WHERE status_code = 1
"""

_FINAL_STATES_SQL = f"""
SELECT req_id, outcome, doc_file_name, outcome = 'Pass' AND p.stage_code = 0 AS mail_written,
    if(outcome = 'Pass', 4, 1)::SMALLINT AS status_code, if(outcome = 'Pass', 1, p.stage_code)::SMALLINT AS stage_code,
    1::SMALLINT AS lock_flag
FROM ({_PENDING_REQUESTS_SQL}) p
"""

FULFIL_REQUESTS = f"{_FINAL_STATES_SQL} WHERE p.lock_flag = 0"

RESUME_FULFILMENT = f"{_FINAL_STATES_SQL} WHERE p.lock_flag = 1"

# The mail folder starts empty, so a request that is already at stage 1 has its file written again.
FULFIL_TO_OUTBOX = f"""
WITH written AS (
    SELECT *, outcome = 'Pass' AND strlen(mail_name) <= 255 AS has_file, has_file AND stage_code = 0 AS mail_written
    FROM ({_PENDING_REQUESTS_SQL}) WHERE lock_flag = 0
),
delivered AS (
    SELECT *,
        CASE
            WHEN outcome = 'Fail' THEN 'Template file not found'
            WHEN outcome <> 'Pass' THEN NULL
            WHEN strlen(mail_name) > 255 THEN 'File name is longer than 255 bytes'
            WHEN req_id > min(req_id) OVER (PARTITION BY has_file, upper(mail_name))
                THEN 'Another request delivers a file of the same name'
        END AS failure
    FROM written
)
SELECT req_id, if(failure IS NULL, d.outcome, 'Fail') AS outcome, doc_file_name, mail_written,
    if(d.outcome = 'Pass' AND failure IS NULL, 4, 1)::SMALLINT AS status_code,
    if(mail_written, 1, d.stage_code)::SMALLINT AS stage_code, 1::SMALLINT AS lock_flag, failure
FROM delivered d
"""

FULFILMENT_PLAN = f"""
SELECT req_id, doc_file_name, num_of_pages, outcome = 'Pass' AND stage_code = 0 AS needs_write,
    outcome = 'Pass' AS needs_delivery, outcome, if(outcome = 'Fail', 'Template file not found', NULL) AS failure
FROM ({_PENDING_REQUESTS_SQL}) WHERE lock_flag = 0
"""

MAIL_RECORDS = f"""
SELECT req_id, strftime(req_date, '%m/%d/%Y') AS req_date, account_number, facility_code, request_type, patient_name,
    address_line1, address_line2, address_city, address_state, zip_code, doc_file_name, num_of_pages,
    'First Class' AS shipping_method, user_name
FROM ({_PENDING_REQUESTS_SQL}) WHERE lock_flag = 0 AND stage_code = 0 AND outcome = 'Pass'
"""

WRITE_MAIL_FILES = f"""
WITH records AS (
    SELECT req_id, list_value(unpack(COLUMNS(* EXCLUDE (req_id))::VARCHAR)) AS fields FROM ({MAIL_RECORDS})
)
SELECT req_id, req_id || '/' || mail_name AS path,
    array_to_string(['"' || replace(coalesce(field, ''), '"', '""') || '"' FOR field IN fields], ',') AS line
FROM records JOIN ({_PENDING_REQUESTS_SQL}) USING (req_id)
WHERE strlen(mail_name) <= 255
"""

DELIVERY_MANIFEST = f"""
WITH passed AS (FROM ({_PENDING_REQUESTS_SQL}) WHERE lock_flag = 0 AND outcome = 'Pass'),
items AS (
    SELECT req_id, 'mail' AS kind, 'mail/' || req_id || '/' || mail_name AS source, 'outbox/' || mail_name AS target
    FROM passed
    UNION ALL
    SELECT req_id, 'template', 'templates/' || doc_file_name || '.pdf', 'outbox/' || doc_file_name || '.pdf' FROM passed
)
SELECT *, count(DISTINCT upper(source)) OVER (PARTITION BY upper(target)) > 1 AS collides FROM items
"""

OUTCOME_REPORTS = """
SELECT attempt_id, a.user_name AS user_id, host_name AS bot_name, facility_code, account_number,
    'requests' AS process_name, if(failure IS NULL, 'Pass', 'Fail') AS process_status,
    'logs/' || strftime(started_at, '%m.%d.%Y') || '/' || host_name || '_requests.csv' AS log_file_path,
    strftime(started_at, '%Y-%m-%d %H:%M:%S:%g') AS start_process, failure AS status_description, request_type, mrn
FROM (
    SELECT *, coalesce(template_error, write_error, stage_error, delivery_error, status_error) AS failure
    FROM fulfil_attempts WHERE ended_at IS NOT NULL
) a JOIN requests USING (req_id)
"""

FACILITY_READINESS = f"""
WITH queue AS (
    SELECT {code("facility_code")} AS facility, count(*) AS waiting, min(req_date) AS oldest_req_date
    FROM requests WHERE status_code = 1 AND lock_flag = 0 GROUP BY 1
)
SELECT facility AS facility_code,
    CASE
        WHEN NOT EXISTS (FROM facility_map m WHERE {code("m.facility_code")} = facility) THEN 'unmapped'
        WHEN f.map_id IS NULL THEN 'incomplete'
        WHEN NOT has_template THEN 'no_template'
        ELSE 'ready'
    END AS readiness,
    waiting, oldest_req_date, application_name AS doc_file_name, waiting * num_of_pages AS total_pages
FROM queue LEFT JOIN ({_FORMS_SQL}) f ON {code("f.facility_code")} = facility
"""

DOCUMENTS_TO_STATUS_FEED = f"""
WITH {TASK_CTES}, {REQUEST_CTES}, stored_worklist AS (FROM worklist WHERE false), {CHECKOUT_CTES},
fulfilled AS (
    SELECT r.* REPLACE (if(r.status_code = 1 AND f.has_template, 4, r.status_code)::SMALLINT AS status_code)
    FROM checkouts c JOIN new_requests r ON r.doc_id = c.doc_id AND c.outcome = 'loaded'
    LEFT JOIN ({_FORMS_SQL}) f ON {same("r.facility_code", "f.facility_code")}
)
FROM (WITH requests AS (FROM fulfilled), worklist AS (FROM full_worklist) {STATUS_FEED})
"""

RUN_DAILY_CYCLES = f"""
WITH {TASK_CTES}, {REQUEST_CTES},
inserted AS (
    FROM tasks WHERE {code("asked_type")} IN ('CHRTY', 'CSUCF') AND {code_or_null("request_no")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {code("request_no")} ORDER BY received_at, doc_id, task_no) = 1
),
tries AS (
    SELECT request_no, greatest(req_date, d.received_at::DATE) AS cycle, d.doc_id, call_error
    FROM inserted t JOIN account_documents d ON {same("t.facility_code", "d.facility_code")}
        AND {same("t.account_no", "d.account_no")} AND {same("t.request_type", "d.request_type")}
    WHERE status_code = 1
    QUALIFY row_number() OVER (PARTITION BY request_no, cycle ORDER BY d.received_at DESC, d.doc_id DESC) = 1
),
loads AS (
    SELECT request_no, cycle AS loaded_on, doc_id AS response_doc_id,
        CASE
            WHEN status_code = 3 THEN 'dismissed'
            WHEN map_id IS NULL THEN 'unmapped'
            WHEN has_template THEN 'Pass'
            ELSE 'Fail'
        END AS ending
    FROM tries JOIN new_requests r USING (doc_id)
    LEFT JOIN ({_FORMS_SQL}) f ON {same("r.facility_code", "f.facility_code")}
    WHERE call_error IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY cycle) = 1
)
SELECT doc_id, task_no, request_no, req_date AS listed_on, loaded_on, response_doc_id,
    if(t.status_code = 3, 'bad_debt', coalesce(ending, 'waiting')) AS outcome,
    (CASE ending WHEN 'dismissed' THEN 3 WHEN 'Pass' THEN 4 ELSE t.status_code END)::SMALLINT AS status_code
FROM inserted t LEFT JOIN loads USING (request_no)
"""

REPAIR_MAIL_FOLDER = rf"""
WITH proper AS (
    SELECT req_id, status_code, coalesce(status_code = 1 AND stage_code = 1, false) AS is_due, map_id,
        regexp_replace(concat(patient_name, '_', account_number, '_', mrn, '.DAT'), '[/\\]', '_', 'g') AS name,
        array_to_string([
            '"' || replace(coalesce(field, ''), '"', '""') || '"' FOR field IN [
                strftime(req_date, '%m/%d/%Y'), account_number, r.facility_code, request_type, patient_name,
                address_line1, address_line2, address_city, address_state, zip_code, application_name,
                num_of_pages::VARCHAR, 'First Class', user_name
            ]
        ], ',') AS text
    FROM requests r LEFT JOIN ({USABLE_FACILITIES}) f ON {same("r.facility_code", "f.facility_code")}
),
judged AS (
    SELECT *,
        CASE
            WHEN is_due IS NULL THEN 'orphan'
            WHEN status_code IN (3, 4) THEN 'removed'
            WHEN NOT is_due THEN 'kept'
            WHEN map_id IS NULL OR strlen(name) > 255 THEN 'blocked'
            WHEN old_name IS NULL THEN 'rebuilt'
            WHEN old_name <> name OR old_text <> text THEN 'replaced'
            ELSE 'intact'
        END AS action
    FROM proper
    FULL JOIN (SELECT req_id, file_name AS old_name, regexp_replace(content, '\r?\n\z', '') AS old_text FROM mail_files)
        USING (req_id)
    WHERE is_due OR old_name IS NOT NULL
)
SELECT req_id, action,
    CASE WHEN action IN ('rebuilt', 'replaced') THEN name WHEN action <> 'removed' THEN old_name END AS file_name,
    CASE WHEN action IN ('rebuilt', 'replaced') THEN text WHEN action <> 'removed' THEN old_text END AS line
FROM judged
"""
