"""DuckDB SQL equivalents of the intake jobs, using DuckDB's JSON parser. The session time zone must be UTC."""

from wardpost.plans.sql_text import code, code_or_null, same


def _text(node: str, path: str, width: int | None = None) -> str:
    scalar = f"(CASE WHEN json_type({node}, '$.{path}') NOT IN ('OBJECT', 'ARRAY') THEN {node} ->> '$.{path}' END)"
    return f"left({scalar}, {width})" if width else scalar


def _as_json_array(node: str, path: str) -> str:
    return f"""(CASE json_type({node}, '{path}') WHEN 'ARRAY' THEN json_extract({node}, '{path}[*]')
        WHEN 'OBJECT' THEN [json_extract({node}, '{path}')] ELSE []::JSON[] END)"""


def _null_if_blank(text: str) -> str:
    return f"(CASE WHEN rtrim({text}, ' ') <> '' THEN {text} END)"


def _null_unless_matches(text: str, pattern: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} END)"


def _parse_date(text: str) -> str:
    matched = _null_unless_matches(
        text,
        r"\d{4}-\d\d-\d\d(T([01]\d|2[0-4]):[0-5]\d(:[0-6]\d([.,]\d+)?)?(Z|[+-][\d:]{2,5})?)?",
    )
    return f"try_cast(left({matched}, 10) AS DATE)"


def _parse_units(text: str) -> str:
    matched = _null_unless_matches(text, r" *[+-]?\d+ *")
    return f"try_cast({matched} AS SMALLINT)"


def _parse_amount(text: str) -> str:
    matched = _null_unless_matches(text, r" *[+-]?(\d+\.?\d*|\.\d+) *")
    return f"try_cast({matched} AS DECIMAL(10, 2))"


def _is_invalid(text: str, converted: str) -> str:
    return f"(rtrim({text}, ' ') <> '' AND {converted} IS NULL)"


# CTEs that produce `worklist_verdicts` and `tasks`.
TASK_CTES = f"""
worklist_json AS (
    SELECT doc_id, received_at, request_type AS asked_type, payload,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM worklist_documents WHERE rtrim(payload, ' ') <> ''
),
task_groups AS (
    SELECT doc_id, received_at, asked_type, unnest(entries) AS grp, generate_subscripts(entries, 1) AS group_no
    FROM (SELECT *, {_as_json_array("doc", "$")} AS entries FROM worklist_json)
),
task_json AS (
    SELECT doc_id, received_at, asked_type, group_no, request_type,
        unnest(entries) AS task, generate_subscripts(entries, 1) AS place
    FROM (
        SELECT *, {_text("grp", "partOf.identifier.value", 5)} AS request_type, {_as_json_array("grp", "$.task")} AS entries
        FROM task_groups
    )
),
task_fields AS (
    SELECT doc_id, received_at, asked_type, request_type,
        row_number() OVER (PARTITION BY doc_id ORDER BY group_no, place)::INT AS task_no,
        {_text("task", "focus.reference", 50)} AS request_no,
        {_text("task", "focus.display", 4)} AS facility_code,
        {_text("task", "focus.supplement.value", 50)} AS mrn,
        {_text("task", "focus.identifier.value", 50)} AS account_no,
        regexp_replace({_text("task", "focus.type", 50)}, 'Account-', '', 'gi') AS account_type
    FROM task_json
),
worklist_verdicts AS (
    SELECT doc_id, received_at,
        CASE
            WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'malformed'
            WHEN doc_id IN (
                SELECT doc_id FROM task_fields
                WHERE length(rtrim(request_no, ' ')) > 40 OR length(rtrim(mrn, ' ')) > 40
                    OR length(rtrim(account_no, ' ')) > 40 OR length(rtrim(account_type, ' ')) > 10
            ) THEN 'too_wide'
        END AS reason,
        payload
    FROM worklist_json
),
tasks AS (
    SELECT doc_id, task_no, received_at, asked_type, received_at::DATE AS req_date,
        request_type, request_no, facility_code, mrn, account_no, account_type,
        if(bad_debt, 3, 1)::SMALLINT AS status_code, 0::SMALLINT AS stage_code,
        if(bad_debt, 1, 0)::SMALLINT AS lock_flag,
        if(bad_debt, 'Unable to process. Account in bad debt', NULL) AS validation_msg,
        'host-1' AS user_name,
        if(bad_debt, 'Business rule - Dismissed request - account in bad debt', NULL) AS exception_msg
    FROM (SELECT *, {code("account_type")} = 'BD' AS bad_debt FROM task_fields)
    WHERE doc_id IN (SELECT doc_id FROM worklist_verdicts WHERE reason IS NULL)
)"""

_PATIENT_NAME_EXPR = f"({_text('doc', 'Patient.name[0].given[0]')} || ' ' || {_text('doc', 'Patient.name[0].family')})"


def _unnest_lines(node: str) -> str:
    return f"""(SELECT doc_id, unnest(entries) AS line, generate_subscripts(entries, 1)::INT AS line_no
        FROM (SELECT doc_id, {_as_json_array("doc", f"$.Account.{node}")} AS entries FROM mailable))"""


# CTEs that produce `account_verdicts`, `accounts`, the financial rows and `account_faults`.
ACCOUNT_CTES = f"""
account_json AS (
    SELECT doc_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM account_documents WHERE rtrim(payload, ' ') <> ''
),
account_fields AS (
    SELECT doc_id, received_at, doc, len(addresses) AS address_count,
        {_text("doc", "Patient.dateOfBirth")} AS dob_text,
        {_null_if_blank(_text("doc", "Account.accountNumber", 40))} AS account_number,
        {_null_if_blank(_text("doc", "Account.facilityCode", 4))} AS facility_code,
        {_null_if_blank(_text("doc", "Account.meta.tag[0].code"))} AS request_type,
        {_null_if_blank(_PATIENT_NAME_EXPR)} AS patient_name,
        {_null_if_blank(_text("doc", "Patient.mrn", 40))} AS mrn,
        {_parse_date("dob_text")} AS dob,
        {_null_if_blank(_text("doc", "Patient.identifier[0].value", 100))} AS guarantor_name,
        {_null_if_blank(_text("addresses[1]", "line[0]", 100))} AS address_line1,
        {_null_if_blank(_text("addresses[1]", "line[1]", 100))} AS address_line2,
        {_null_if_blank(_text("addresses[1]", "city", 20))} AS address_city,
        {_null_if_blank(_text("addresses[1]", "state", 20))} AS address_state,
        {_null_if_blank(_text("addresses[1]", "postalCode", 20))} AS zip_code
    FROM (SELECT *, {_as_json_array("doc", "$.Patient.address")} AS addresses FROM account_json)
),
mailable AS (
    SELECT doc_id, doc FROM account_fields
    WHERE patient_name || address_line1 || address_city || address_state || zip_code IS NOT NULL
),
charge_texts AS (
    SELECT doc_id, line_no, {_text("line", "chargeDesc", 2000)} AS charge_desc, {_text("line", "date")} AS posted,
        {_text("line", "chargeItemCode", 20)} AS charge_code, {_text("line", "glCode", 20)} AS gl_code,
        {_text("line", "service.supplement.value")} AS quantity, {_text("line", "amount.value")} AS amount
    FROM {_unnest_lines("charge")}
),
payment_texts AS (
    SELECT doc_id, line_no, {_text("line", "type", 2000)} AS payment_desc, {_text("line", "date")} AS posted,
        {_text("line", "remittanceCode", 20)} AS remittance_code,
        {_text("line", "paymentMode.type", 10)} AS payment_type,
        {_text("line", "payerPlan.display", 2000)} AS payer_plan_name,
        {_text("line", "paymentPlan.amount.value")} AS amount
    FROM {_unnest_lines("payment")}
),
adjustment_texts AS (
    SELECT doc_id, line_no, {_text("line", "type", 2000)} AS adjustment_desc, {_text("line", "date")} AS posted,
        {_text("line", "payerPlan.display", 2000)} AS payer_plan_name, {_text("line", "amount.value")} AS amount
    FROM {_unnest_lines("adjustment")}
),
summary_texts AS (
    SELECT doc_id, {_text("line", "charged.value")} AS charged, {_text("line", "paid.value")} AS paid,
        {_text("line", "contractualAdjustment.value")} AS adjusted,
        [{_text("part", "paid.value")} FOR part IN {_as_json_array("line", "$.patientSummary")}] AS by_patient,
        [{_text("part", "paid.value")} FOR part IN {_as_json_array("line", "$.payerSummary")}] AS by_payer
    FROM {_unnest_lines("summary")}
),
checked_texts AS (
    SELECT doc_id, posted, quantity, amount FROM charge_texts
    UNION ALL SELECT doc_id, posted, NULL, amount FROM payment_texts
    UNION ALL SELECT doc_id, posted, NULL, amount FROM adjustment_texts
    UNION ALL SELECT doc_id, NULL, NULL, unnest([charged, paid, adjusted] || by_patient || by_payer) FROM summary_texts
    UNION ALL SELECT doc_id, dob_text, NULL, NULL FROM account_fields
),
account_verdicts AS (
    SELECT doc_id,
        CASE
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
            WHEN address_count > 1 THEN 'multiple_addresses'
            WHEN length(rtrim(request_type, ' ')) > 5 OR length(rtrim(patient_name, ' ')) > 100 THEN 'too_wide'
            WHEN doc_id IN (
                SELECT doc_id FROM checked_texts
                WHERE {_is_invalid("posted", _parse_date("posted"))} OR {_is_invalid("quantity", _parse_units("quantity"))}
                    OR {_is_invalid("amount", _parse_amount("amount"))}
            ) THEN 'bad_value'
        END AS reason
    FROM account_fields
),
accounts AS (
    SELECT * EXCLUDE (doc, address_count, dob_text) FROM account_fields
    WHERE doc_id IN (SELECT doc_id FROM account_verdicts WHERE reason IS NULL)
),
summary_entries AS (SELECT * FROM summary_texts SEMI JOIN accounts USING (doc_id)),
stated_totals AS (
    SELECT doc_id, {_parse_amount("charged")} AS charge_amt, {_parse_amount("paid")} AS paid_amt,
        {_parse_amount("adjusted")} AS adjustment_amt, by_patient, by_payer
    FROM summary_entries
),
summary_rows AS (
    SELECT doc_id, charge_amt, paid_amt, adjustment_amt,
        {_parse_amount("patient_paid")} AS patient_paid_amt, {_parse_amount("payer_paid")} AS payer_paid_amt
    FROM (
        SELECT *, unnest(if(len(by_payer) = 0, [NULL], by_payer)) AS payer_paid
        FROM (SELECT *, unnest(if(len(by_patient) = 0, [NULL], by_patient)) AS patient_paid FROM stated_totals)
    )
),
charge_rows AS (
    SELECT doc_id, line_no, charge_desc, {_parse_date("posted")} AS posted_date, charge_code, gl_code,
        {_parse_units("quantity")} AS units, {_parse_amount("amount")} AS charge_amt
    FROM charge_texts SEMI JOIN accounts USING (doc_id)
),
payment_rows AS (
    SELECT doc_id, line_no, payment_desc, {_parse_date("posted")} AS posted_date, remittance_code, payment_type,
        payer_plan_name, {_parse_amount("amount")} AS payment_amt
    FROM payment_texts SEMI JOIN accounts USING (doc_id)
),
adjustment_rows AS (
    SELECT doc_id, line_no, adjustment_desc, {_parse_date("posted")} AS posted_date, payer_plan_name,
        {_parse_amount("amount")} AS adjustment_amt
    FROM adjustment_texts SEMI JOIN accounts USING (doc_id)
),
account_faults AS (
    SELECT * EXCLUDE (doc, address_count, dob_text),
        address_line1 || address_city || address_state || zip_code IS NULL AS no_address,
        patient_name IS NULL AS no_name,
        doc_id NOT IN (SELECT doc_id FROM charge_rows) AS no_charges
    FROM account_fields
)"""

_REQUEST_PROJECTION = """
    SELECT doc_id, received_at::DATE AS req_date, * EXCLUDE (doc_id, received_at, no_address, no_name, no_charges),
        if(no_address OR no_name OR no_charges, 3, 1)::SMALLINT AS status_code, 0::SMALLINT AS stage_code,
        if(no_address OR no_name, 1, 0)::SMALLINT AS lock_flag,
        nullif(concat_ws('; ',
            if(no_address, 'Unable to process. Incomplete address fields', NULL),
            if(no_name, 'Patient Name is missing.', NULL),
            if(no_charges, 'Unable to process. Charges and payments data unavailable.', NULL)
        ), '') AS validation_msg,
        'host-1' AS user_name,
        nullif(concat_ws('; ',
            if(no_address, 'Business rule - Dismissed request - incomplete address fields', NULL),
            if(no_name, 'Business rule - Dismissed request - Patient Name is missing', NULL),
            if(no_charges, 'Business rule - Under review request - charges and payments data unavailable', NULL)
        ), '') AS exception_msg"""

REQUEST_CTES = f"""{ACCOUNT_CTES},
new_requests AS ({_REQUEST_PROJECTION} FROM account_faults SEMI JOIN accounts USING (doc_id))"""

# CTEs that produce `checkouts`. They depend on `stored_worklist`, TASK_CTES and ACCOUNT_CTES.
CHECKOUT_CTES = f"""
full_worklist AS (
    SELECT * FROM stored_worklist
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(worklist_id), 0) FROM stored_worklist)
        + row_number() OVER (ORDER BY doc_id, task_no) AS worklist_id,
        * EXCLUDE (doc_id, task_no, received_at, asked_type)
    FROM tasks WHERE {code("asked_type")} IN ('CHRTY', 'CSUCF')
),
checkouts AS (
    SELECT w.worklist_id, d.doc_id,
        CASE
            WHEN d.doc_id IS NULL THEN 'no_response'
            WHEN d.call_error IS NOT NULL THEN 'call_failed'
            WHEN coalesce(rtrim(d.payload, ' '), '') = '' THEN 'empty'
            WHEN d.doc_id IN (SELECT doc_id FROM account_verdicts WHERE reason IS NOT NULL) THEN 'rejected'
            ELSE 'loaded'
        END AS outcome
    FROM full_worklist w
    LEFT JOIN account_documents d ON {same("w.facility_code", "d.facility_code")}
        AND {same("w.account_no", "d.account_no")} AND {same("w.request_type", "d.request_type")}
    WHERE w.status_code = 1 AND w.lock_flag = 0
    QUALIFY row_number() OVER (PARTITION BY w.worklist_id ORDER BY d.received_at DESC, d.doc_id DESC) = 1
)"""

_NEXT_REQUEST_ID = "(SELECT coalesce(max(req_id), 0) FROM requests) + row_number()"

SCAN_JSON_DOCUMENTS = """
SELECT doc_id, payload, strlen(payload) AS size_bytes FROM worklist_documents WHERE payload <> ''
"""

SHRED_WORKLIST = f"""
WITH {TASK_CTES}
SELECT doc_id, received_at, task_no, request_type, request_no, facility_code, mrn, account_no, account_type FROM tasks
"""

QUARANTINE_WORKLIST_DOCUMENTS = (
    f"WITH {TASK_CTES} SELECT * FROM worklist_verdicts WHERE reason IS NOT NULL"
)

INGEST_WORKLIST = f"""
WITH {TASK_CTES}
SELECT doc_id,
    (SELECT coalesce(max(worklist_id), 0) FROM worklist) + row_number() OVER (ORDER BY doc_id, task_no) AS worklist_id,
    * EXCLUDE (doc_id, task_no, received_at, asked_type)
FROM tasks
"""

MERGE_NEW_TASKS = f"""
WITH {TASK_CTES},
looked_up AS (
    SELECT *,
        (SELECT min(worklist_id) FROM worklist w WHERE {code("w.request_no")} = {code_or_null("t.request_no")}) AS known,
        row_number() OVER (PARTITION BY {code("request_no")} ORDER BY received_at, doc_id, task_no) AS arrival
    FROM tasks t
)
SELECT doc_id, task_no, request_no,
    CASE
        WHEN {code_or_null("request_no")} IS NULL THEN 'no_key'
        WHEN known IS NOT NULL THEN 'known'
        WHEN arrival > 1 THEN 'repeat'
        ELSE 'insert'
    END AS action,
    known AS known_worklist_id
FROM looked_up
"""

SHRED_REQUESTS = f"WITH {ACCOUNT_CTES} SELECT * EXCLUDE (received_at) FROM accounts"

QUARANTINE_ACCOUNT_DOCUMENTS = (
    f"WITH {ACCOUNT_CTES} SELECT * FROM account_verdicts WHERE reason IS NOT NULL"
)

LOAD_SUMMARIES = f"WITH {ACCOUNT_CTES} SELECT * FROM summary_rows"

LOAD_CHARGES = f"WITH {ACCOUNT_CTES} SELECT * FROM charge_rows"

LOAD_PAYMENTS = f"WITH {ACCOUNT_CTES} SELECT * FROM payment_rows"

LOAD_ADJUSTMENTS = f"WITH {ACCOUNT_CTES} SELECT * FROM adjustment_rows"

INGEST_ACCOUNTS = f"""
WITH {REQUEST_CTES}
SELECT doc_id, {_NEXT_REQUEST_ID} OVER (ORDER BY doc_id) AS req_id, * EXCLUDE (doc_id) FROM new_requests
"""

INGEST_ACCOUNTS_WITHOUT_FINANCIALS = f"""
WITH {ACCOUNT_CTES},
loadable AS (
    SELECT doc_id FROM account_verdicts JOIN account_fields USING (doc_id)
    WHERE coalesce(reason, 'bad_value') = 'bad_value' AND {_is_invalid("dob_text", "dob")} IS NOT TRUE
),
new_requests AS (
    {_REQUEST_PROJECTION} FROM (SELECT * REPLACE (false AS no_charges) FROM account_faults SEMI JOIN loadable USING (doc_id))
)
SELECT doc_id, {_NEXT_REQUEST_ID} OVER (ORDER BY doc_id) AS req_id, * EXCLUDE (doc_id) FROM new_requests
"""

RUN_INGESTION = f"""
WITH {TASK_CTES}, {REQUEST_CTES}, stored_worklist AS (FROM worklist), {CHECKOUT_CTES},
made AS (
    SELECT worklist_id, {_NEXT_REQUEST_ID} OVER (ORDER BY worklist_id) AS req_id, status_code, validation_msg
    FROM checkouts JOIN new_requests USING (doc_id) WHERE outcome = 'loaded'
)
SELECT * FROM checkouts LEFT JOIN made USING (worklist_id)
"""

CHECKOUT_CALLS = """
SELECT worklist_id, facility_code,
    '{"focus":{"type":"Account","display":' || to_json(coalesce(request_type, ''))
    || ',"identifier":{"type":"AccountNumber","value":' || to_json(coalesce(account_no, ''))
    || '}},"performer":{"type":"user","code":"U1"}}' AS body
FROM worklist WHERE status_code = 1 AND lock_flag = 0
"""

CHECKOUT_RETRIES = f"""
WITH {ACCOUNT_CTES},
judged AS (
    SELECT {code("facility_code")} AS facility_code, {code("account_no")} AS account_no,
        {code("request_type")} AS request_type, doc_id, received_at,
        CASE WHEN call_error IS NOT NULL THEN 'call_failed' WHEN rtrim(payload, ' ') <> '' THEN reason
            ELSE 'empty' END AS cause
    FROM account_documents LEFT JOIN account_verdicts USING (doc_id)
),
since_last_good AS (
    FROM judged WHERE facility_code || account_no || request_type IS NOT NULL
    QUALIFY bool_and(cause IS NOT NULL) OVER (
        PARTITION BY facility_code, account_no, request_type ORDER BY received_at DESC, doc_id DESC
    )
)
SELECT facility_code, account_no, request_type, last(doc_id ORDER BY received_at, doc_id) AS doc_id,
    last(cause ORDER BY received_at, doc_id) AS cause, count(*) AS failures, min(received_at) AS failing_since,
    max(received_at) AS last_failed_at,
    last_failed_at + to_minutes(if(failures > 7, 1440, 15 * 2 ** (failures - 1))::BIGINT) AS retry_at
FROM since_last_good GROUP BY facility_code, account_no, request_type
"""

CHECKOUT_MISMATCHES = f"""
WITH {ACCOUNT_CTES},
compared AS (
    SELECT doc_id, unnest(['facility_code', 'account_number', 'request_type']) AS field_name,
        unnest([d.facility_code, d.account_no, d.request_type]) AS asked,
        unnest([a.facility_code, a.account_number, a.request_type]) AS answered
    FROM accounts a JOIN account_documents d USING (doc_id)
)
SELECT * FROM compared WHERE coalesce({code("asked")}, '') <> coalesce({code("answered")}, '')
"""

# Latest row per account. Depends on ACCOUNT_CTES.
CURRENT_ACCOUNTS = f"""
SELECT {code("a.facility_code")} AS facility_code, {code("a.account_number")} AS account_number, doc_id, received_at,
    request_type, patient_name, mrn, address_line1, address_line2, address_city, address_state, zip_code,
    count(*) OVER account AS versions, min(received_at) OVER account AS first_received_at
FROM accounts a WHERE a.facility_code IS NOT NULL AND a.account_number IS NOT NULL
WINDOW account AS (PARTITION BY {code("a.facility_code")}, {code("a.account_number")})
QUALIFY row_number() OVER (account ORDER BY received_at DESC, doc_id DESC) = 1
"""

UPSERT_LATEST_ACCOUNTS = f"WITH {ACCOUNT_CTES} {CURRENT_ACCOUNTS}"

PAYLOAD_PATH_PROFILE = """
WITH RECURSIVE nodes AS (
    SELECT doc_id, received_at, '$' AS path, payload::JSON AS node FROM account_documents
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
    UNION ALL
    SELECT doc_id, received_at, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_kind,
    count(*) AS occurrences, count(DISTINCT doc_id) AS document_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM nodes WHERE path <> '$'
GROUP BY 1, 2
"""
