"""Brute-force DuckDB SQL equivalents of the patient queries."""

from wardpost.plans.intake.sql import ACCOUNT_CTES
from wardpost.plans.sql_text import code, code_or_null

_KEYED_REQUESTS = f"""
SELECT *, {code_or_null("facility_code")} AS facility, {code_or_null("mrn")} AS patient,
    {code_or_null("account_number")} AS account, {code_or_null("request_type")} AS form,
    {code_or_null("patient_name")} AS spelling
FROM requests
"""

DUPLICATE_REQUESTS = f"""
SELECT req_id, row_number() OVER history AS repeat_no, first(req_id) OVER history AS first_req_id,
    lag(req_id) OVER history AS previous_req_id, (req_date - lag(req_date) OVER history)::INT AS days_since_previous,
    coalesce(bool_or(status_code = 4) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
        AS after_completed
FROM ({_KEYED_REQUESTS}) WHERE facility || account || form IS NOT NULL AND req_date IS NOT NULL
WINDOW history AS (PARTITION BY facility, account, form ORDER BY req_date, req_id)
QUALIFY repeat_no > 1
"""

MAIL_PER_PATIENT = f"""
SELECT req_id AS lead_req_id, facility_code, mrn, account_number, patient_name,
    count(*) OVER mailing AS request_count, count(DISTINCT account) OVER mailing AS account_count
FROM ({_KEYED_REQUESTS}) WHERE status_code = 1 AND lock_flag = 0
WINDOW mailing AS (PARTITION BY facility, patient, if(facility || patient IS NULL, req_id, NULL))
QUALIFY req_id = min(req_id) OVER mailing
"""

SUPPRESS_REPEAT_MAIL = f"""
WITH RECURSIVE grouped AS (
    SELECT req_id, req_date, dense_rank() OVER (ORDER BY facility, patient, form) AS group_no
    FROM ({_KEYED_REQUESTS}) WHERE status_code = 1 AND facility || patient || form IS NOT NULL AND req_date IS NOT NULL
),
sent AS (
    SELECT group_no, min(req_date) AS sent_on, arg_min(req_id, (req_date, req_id)) AS sent_id FROM grouped GROUP BY 1
    UNION ALL
    SELECT group_no, min(req_date), arg_min(req_id, (req_date, req_id))
    FROM sent JOIN grouped USING (group_no) WHERE req_date >= sent_on + 30 GROUP BY 1
),
covers AS (
    SELECT req_id, nullif(arg_max(sent_id, sent_on), req_id) AS covered_by
    FROM grouped JOIN sent USING (group_no) WHERE sent_on <= req_date GROUP BY req_id
)
SELECT req_id, covered_by IS NULL AS send, covered_by
FROM requests LEFT JOIN covers USING (req_id) WHERE status_code = 1
"""

PATIENT_ADDRESS_HISTORY = f"""
WITH {ACCOUNT_CTES},
sightings AS (
    SELECT * REPLACE ({code("facility_code")} AS facility_code, {code("mrn")} AS mrn),
        [{code("part")} FOR part IN [address_line1, address_line2, address_city, address_state, zip_code]] AS address
    FROM accounts WHERE facility_code || mrn || address_line1 || address_city || address_state || zip_code IS NOT NULL
),
moves AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY facility_code, mrn ORDER BY received_at, doc_id)
        AS moved
    FROM sightings
),
versions AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY facility_code, mrn ORDER BY received_at, doc_id))::INT AS version_no
    FROM moves
),
counted AS (SELECT *, count(*) OVER (PARTITION BY facility_code, mrn, version_no) AS document_count FROM versions)
SELECT facility_code, mrn, version_no, address_line1, address_line2, address_city, address_state, zip_code,
    received_at AS valid_from, lead(received_at) OVER (PARTITION BY facility_code, mrn ORDER BY version_no) AS valid_to,
    document_count
FROM counted WHERE moved
"""

PATIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE keyed AS ({_KEYED_REQUESTS}),
links AS (
    SELECT req_id AS one, min(req_id) OVER (PARTITION BY facility, patient) AS other
    FROM keyed WHERE facility || patient IS NOT NULL
    UNION
    SELECT req_id, min(req_id) OVER (PARTITION BY spelling, dob) FROM keyed WHERE spelling || dob IS NOT NULL
),
reached AS (
    SELECT req_id, req_id AS origin FROM requests WHERE req_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin
    FROM reached JOIN (FROM links UNION ALL SELECT other, one FROM links) ON one = req_id WHERE other > origin
)
SELECT req_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY req_id
"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_PATIENTS = f"""
WITH records AS (
    SELECT req_id, dob, string_split(ltrim(spelling, ' '), '') AS letters
    FROM ({_KEYED_REQUESTS}) WHERE facility || patient || spelling || dob IS NOT NULL
    QUALIFY req_id = min(req_id) OVER (PARTITION BY facility, patient)
),
pairs AS (
    SELECT a.req_id AS left_req_id, b.req_id AS right_req_id, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM records a JOIN records b ON a.dob = b.dob AND a.req_id < b.req_id
)
SELECT left_req_id, right_req_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    )::INT AS edits
FROM pairs WHERE edits <= 2
"""
