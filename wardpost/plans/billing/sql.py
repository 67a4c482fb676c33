"""DuckDB SQL equivalents of the billing queries."""

from wardpost.plans.intake.sql import ACCOUNT_CTES, CURRENT_ACCOUNTS
from wardpost.plans.sql_text import code, code_or_null

_ALL_LINES_CTE = """
all_lines AS (
    SELECT doc_id, 1 AS kind_no, 'charge' AS line_kind, line_no, posted_date, charge_desc AS description,
        charge_amt AS amount, NULL AS payer_plan_name
    FROM charge_rows
    UNION ALL SELECT doc_id, 2, 'payment', line_no, posted_date, payment_desc, -payment_amt, payer_plan_name
    FROM payment_rows
    UNION ALL SELECT doc_id, 3, 'adjustment', line_no, posted_date, adjustment_desc, -adjustment_amt, payer_plan_name
    FROM adjustment_rows
)"""

RECONCILE_ACCOUNT_TOTALS = f"""
WITH {ACCOUNT_CTES},
totals AS (
    SELECT doc_id,
        sum(charge_amt) AS stated_charges,
        (SELECT coalesce(sum(charge_amt), 0) FROM charge_rows WHERE doc_id = s.doc_id) AS line_charges,
        sum(paid_amt) AS stated_payments,
        (SELECT coalesce(sum(payment_amt), 0) FROM payment_rows WHERE doc_id = s.doc_id) AS line_payments,
        sum(adjustment_amt) AS stated_adjustments,
        (SELECT coalesce(sum(adjustment_amt), 0) FROM adjustment_rows WHERE doc_id = s.doc_id) AS line_adjustments
    FROM stated_totals s GROUP BY doc_id
)
SELECT doc_id, COLUMNS(* EXCLUDE (doc_id))::DECIMAL(20, 2),
    CASE
        WHEN stated_charges <> line_charges OR stated_payments <> line_payments
            OR stated_adjustments <> line_adjustments THEN 'mismatch'
        WHEN stated_charges + stated_payments + stated_adjustments IS NULL THEN 'incomplete'
        ELSE 'balanced'
    END AS verdict
FROM totals
"""

ITEMIZED_STATEMENTS = f"""
WITH {ACCOUNT_CTES}, {_ALL_LINES_CTE}
SELECT doc_id, (row_number() OVER so_far)::INT AS entry_no, line_kind, line_no, posted_date, description, amount,
    (sum(coalesce(amount, 0)) OVER so_far)::DECIMAL(20, 2) AS balance
FROM all_lines SEMI JOIN charge_rows USING (doc_id)
WINDOW so_far AS (PARTITION BY doc_id ORDER BY posted_date NULLS LAST, kind_no, line_no)
"""

PAYER_PLAN_TOTALS = f"""
WITH {ACCOUNT_CTES}, {_ALL_LINES_CTE}
SELECT {code_or_null("payer_plan_name")} AS payer_plan_name, date_trunc('month', posted_date)::DATE AS posted_month,
    count(*) FILTER (line_kind = 'payment') AS payment_lines,
    coalesce(-sum(amount) FILTER (line_kind = 'payment'), 0)::DECIMAL(20, 2) AS paid_amt,
    count(*) FILTER (line_kind = 'adjustment') AS adjustment_lines,
    coalesce(-sum(amount) FILTER (line_kind = 'adjustment'), 0)::DECIMAL(20, 2) AS adjusted_amt,
    count(DISTINCT (facility_code, account_number)) AS account_count
FROM all_lines JOIN ({CURRENT_ACCOUNTS}) USING (doc_id)
WHERE line_kind <> 'charge'
GROUP BY 1, 2
"""

OPEN_RECEIVABLES = f"""
WITH {ACCOUNT_CTES}, {_ALL_LINES_CTE},
ledger AS (
    SELECT *, line_kind = 'charge' AND amount > 0 AS is_debt FROM all_lines JOIN ({CURRENT_ACCOUNTS}) USING (doc_id)
),
debts AS (
    SELECT *, greatest(-sum(amount) FILTER (NOT is_debt) OVER (PARTITION BY doc_id), 0) AS credit,
        sum(amount) OVER (PARTITION BY doc_id, is_debt ORDER BY posted_date NULLS LAST, line_no) AS so_far
    FROM ledger QUALIFY is_debt
)
SELECT facility_code, date_trunc('month', posted_date)::DATE AS posted_month, sum(amount)::DECIMAL(20, 2) AS billed_amt,
    sum(least(amount, greatest(so_far - credit, 0)))::DECIMAL(20, 2) AS open_amt,
    count(*) FILTER (so_far > credit) AS open_lines, count(DISTINCT doc_id) FILTER (so_far > credit) AS open_accounts
FROM debts GROUP BY 1, 2
"""

LEDGER_MONTHLY_TOTALS = f"""
SELECT (3 - grouping(facility_code) - grouping(gl_code) - grouping(posted_month))::INT AS depth,
    facility_code, gl_code, posted_month, count(*) AS line_count, count(DISTINCT req_id) AS request_count,
    coalesce(sum(units), 0)::BIGINT AS total_units, coalesce(sum(charge_amt), 0)::DECIMAL(20, 2) AS total_amt
FROM (
    SELECT req_id, units, charge_amt, {code("facility_code")} AS facility_code, {code("gl_code")} AS gl_code,
        date_trunc('month', posted_date)::DATE AS posted_month
    FROM charges LEFT JOIN requests USING (req_id)
)
GROUP BY ROLLUP (facility_code, gl_code, posted_month)
"""

DUPLICATE_CHARGES = f"""
SELECT req_id, posted_date, {code("c.charge_code")} AS charge_code, units, charge_amt, count(*) AS copies,
    (sum(charge_amt) - charge_amt)::DECIMAL(20, 2) AS excess_amt
FROM charges c WHERE charge_amt > 0 AND posted_date IS NOT NULL AND {code("c.charge_code")} <> ''
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

LATE_CHARGES = """
SELECT req_id, req_date, status_code, count(*) FILTER (posted_date > req_date) AS late_lines,
    coalesce(sum(charge_amt) FILTER (posted_date > req_date), 0)::DECIMAL(20, 2) AS late_amt,
    coalesce(sum(charge_amt), 0)::DECIMAL(20, 2) AS total_amt, max(posted_date) AS last_posted
FROM charges JOIN requests USING (req_id) GROUP BY ALL HAVING late_lines > 0
"""

UNMATCHED_REVERSALS = f"""
WITH counted AS (
    SELECT req_id, {code("charge_code")} AS charge_code, units::INT AS units, charge_amt, count(*) AS copies
    FROM charges GROUP BY ALL
)
SELECT r.req_id, r.charge_code, -r.units AS units, -r.charge_amt AS line_amt, coalesce(b.copies, 0) AS billed,
    r.copies AS reversed, (line_amt * (reversed - billed))::DECIMAL(20, 2) AS excess_amt
FROM counted r LEFT JOIN counted b ON b.req_id = r.req_id AND b.charge_amt = -r.charge_amt
    AND b.charge_code IS NOT DISTINCT FROM r.charge_code AND b.units IS NOT DISTINCT FROM -r.units
WHERE r.charge_amt < 0 AND reversed > billed
"""

CHARGE_PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT req_id, posted_date, {code("c.charge_code")} AS charge_code, units, charge_amt,
        (((charge_amt * 1000)::BIGINT // units + 5) // 10 * 0.01)::DECIMAL(10, 2) AS unit_price
    FROM charges c WHERE units > 0 AND charge_amt > 0 AND {code("c.charge_code")} <> ''
),
medians AS (SELECT charge_code, quantile_disc(unit_price, 0.5) AS median_price FROM priced GROUP BY charge_code)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (charge_code)
WHERE unit_price > 5 * median_price OR median_price > 5 * unit_price
"""
