"""DuckDB SQL equivalents of the work queue queries. The session time zone must be UTC."""

from wardpost.plans.sql_text import code, same

# The first mapping per facility, by map_id, that has both a form name and a page count.
USABLE_FACILITIES = f"""
SELECT * FROM facility_map WHERE application_name IS NOT NULL AND num_of_pages IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {code("facility_code")} ORDER BY map_id) = 1
"""

_HAS_NO_REQUEST = f"""
NOT EXISTS (
    FROM requests r
    WHERE {same("r.facility_code", "w.facility_code")} AND {same("r.account_number", "w.account_no")}
        AND {same("r.mrn", "w.mrn")} AND r.req_date = w.req_date
)"""

PENDING_WORKLIST = """
SELECT * EXCLUDE (stage_code, user_name, exception_msg) FROM worklist WHERE status_code = 1 AND lock_flag = 0
"""

FLAGGED_WORKLIST = f"""
SELECT * FROM worklist WHERE {code("request_type")} IN ('CHRTY', 'CSUCF') AND validation_msg IS NOT NULL
"""

DISTINCT_REQUEST_TYPES = (
    f"SELECT DISTINCT {code('request_type')} AS request_type FROM worklist"
)

PENDING_COUNTS = """
SELECT *, pending > 0 AS has_work FROM (
    SELECT 'worklist' AS queue_name, count(*) AS pending FROM worklist WHERE status_code = 1 AND lock_flag = 0
    UNION ALL
    SELECT 'requests', count(*) FROM requests WHERE status_code = 1 AND lock_flag = 0
)
"""

EXCEPTION_TYPES = """
SELECT *, trim(raw_token, ' ') AS request_type FROM (
    SELECT exception_id, generate_subscripts(string_split(request_types, ','), 1)::INT AS token_no,
        facility_code, facility_name, unnest(string_split(request_types, ',')) AS raw_token
    FROM exception_list
)
"""

WORKLIST_WITH_EXCEPTIONS = f"""
SELECT w.*, e.exception_id, e.facility_code AS exception_facility_code, e.facility_name, e.request_types
FROM worklist w JOIN exception_list e ON {same("w.facility_code", "e.facility_code")}
"""

MATCH_EXCEPTIONS = f"""
SELECT * FROM worklist w WHERE EXISTS (
    FROM ({EXCEPTION_TYPES}) e
    WHERE {same("w.facility_code", "e.facility_code")} AND {same("w.request_type", "e.request_type")}
)
"""

WORKLIST_WITHOUT_REQUEST = f"""
SELECT worklist_id, req_date, request_type, request_no, facility_code, mrn, account_no, account_type, status_code
FROM worklist w WHERE {_HAS_NO_REQUEST}
"""

STATUS_FEED = f"""
SELECT facility_code, request_type, account_number, user_name, status_code, validation_msg AS notes
FROM requests WHERE status_code <> 1
UNION ALL
SELECT facility_code, request_type, account_no, user_name, status_code, validation_msg
FROM worklist w WHERE status_code <> 1 AND {_HAS_NO_REQUEST}
"""

SYNC_WORKLIST_STATUS = f"""
SELECT w.worklist_id, r.req_id, (r.req_date - w.req_date)::INT AS days_to_checkout,
    coalesce(r.status_code, 1)::SMALLINT AS status_code
FROM worklist w
LEFT JOIN requests r ON {same("r.facility_code", "w.facility_code")} AND {same("r.account_number", "w.account_no")}
    AND {same("r.request_type", "w.request_type")} AND r.req_date >= w.req_date
WHERE w.status_code = 1
QUALIFY row_number() OVER (PARTITION BY w.worklist_id ORDER BY r.req_date, r.req_id) = 1
"""

CLAIM_REQUESTS = f"""
SELECT r.* EXCLUDE (mrn, exception_msg) REPLACE (1::SMALLINT AS lock_flag),
    f.application_name AS doc_file_name, f.num_of_pages, r.mrn
FROM (FROM requests WHERE status_code = 1 AND lock_flag = 0 ORDER BY req_id LIMIT 100) r
JOIN ({USABLE_FACILITIES}) f ON {same("r.facility_code", "f.facility_code")}
"""

SPLIT_QUEUE_INTO_BATCHES = """
SELECT req_id, place // 50 + 1 AS batch_no, (place % 50 + 1)::INT AS slot_no FROM (
    SELECT req_id, row_number() OVER (ORDER BY req_id) - 1 AS place
    FROM requests WHERE status_code = 1 AND lock_flag = 0
)
"""

RELEASE_STALE_LOCKS = """
SELECT req_id, count(attempt_id) AS attempts,
    count(coalesce(template_error, write_error, stage_error, delivery_error, status_error)) AS failed_attempts,
    greatest(max(started_at), max(ended_at)) AS last_activity, stage_code,
    if(last_activity >= TIMESTAMPTZ '2023-12-31 00:00:00+00', 1, 0)::SMALLINT AS lock_flag
FROM requests r LEFT JOIN fulfil_attempts USING (req_id)
WHERE status_code = 1 AND r.lock_flag = 1
GROUP BY req_id, stage_code
"""

# Join each request to its latest stage command `g` and latest status command `s`.
REQUESTS_WITH_COMMANDS = """
WITH latest AS (
    FROM request_updates WHERE new_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY req_id, target_field ORDER BY issued_at DESC, update_id DESC) = 1
)
FROM requests r
LEFT JOIN latest g ON g.req_id = r.req_id AND g.target_field = 'stage'
LEFT JOIN latest s ON s.req_id = r.req_id AND s.target_field = 'status'
"""

APPLY_REQUEST_UPDATES = f"""
{REQUESTS_WITH_COMMANDS}
SELECT r.req_id, coalesce(s.new_code, r.status_code) AS status_code, coalesce(g.new_code, r.stage_code) AS stage_code,
    r.lock_flag,
    coalesce(s.new_code, r.status_code) IS DISTINCT FROM r.status_code
        OR coalesce(g.new_code, r.stage_code) IS DISTINCT FROM r.stage_code AS changed
"""

# Commands never modify tasks, so only requests produce feed changes.
STATUS_FEED_CHANGES = f"""
SELECT facility_code, request_type, account_number, user_name, status_code, validation_msg AS notes,
    sum(sign)::BIGINT AS copies
FROM (
    SELECT *, -1 AS sign FROM requests
    UNION ALL
    SELECT r.* REPLACE (u.status_code AS status_code), 1 FROM requests r JOIN ({APPLY_REQUEST_UPDATES}) u USING (req_id)
)
WHERE status_code <> 1 GROUP BY ALL HAVING copies <> 0
"""

STATUS_HISTORY = """
WITH commands AS (
    SELECT u.*, coalesce(lag(new_code) OVER (PARTITION BY req_id ORDER BY issued_at, update_id), status_code) AS was
    FROM (SELECT DISTINCT * FROM request_updates WHERE target_field = 'status' AND new_code IS NOT NULL) u
    JOIN requests USING (req_id)
)
SELECT req_id, (row_number() OVER changes)::INT AS change_no, was AS from_status, new_code AS to_status,
    issued_at AS valid_from, lead(issued_at) OVER changes AS valid_to
FROM commands WHERE was IS DISTINCT FROM new_code
WINDOW changes AS (PARTITION BY req_id ORDER BY issued_at, update_id)
"""

REVALIDATE_REQUESTS = """
WITH faults AS (
    SELECT *, address_line1 || address_city || address_state || zip_code IS NULL AS no_address,
        patient_name IS NULL AS no_name, req_id NOT IN (SELECT req_id FROM charges) AS no_charges
    FROM requests WHERE status_code = 1
)
SELECT req_id, if(no_address OR no_name OR no_charges, 3, 1)::SMALLINT AS status_code,
    if(no_address OR no_name, 1, lock_flag)::SMALLINT AS lock_flag,
    list_aggregate([
        if(no_address, 'Unable to process. Incomplete address fields', validation_msg),
        if(no_name, 'Patient Name is missing.', NULL),
        if(no_charges, 'Unable to process. Charges and payments data unavailable.', NULL)
    ], 'string_agg', '; ') AS validation_msg,
    list_aggregate([
        if(no_address, 'Business rule - Dismissed request - incomplete address fields', exception_msg),
        if(no_name, 'Business rule - Dismissed request - Patient Name is missing', NULL),
        if(no_charges, 'Business rule - Under review request - charges and payments data unavailable', NULL)
    ], 'string_agg', '; ') AS exception_msg
FROM faults
"""

REQUESTS_WITHOUT_CHARGES = """
SELECT req_id, req_date, facility_code, account_number, request_type, status_code
FROM requests ANTI JOIN charges USING (req_id)
"""
