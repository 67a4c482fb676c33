"""Tests for the billing queries on small tables with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.samples import account_document, make_account_payload, charge, request_row
from tests.support import at

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)


def billed(amount, units=1, code="C1", req_id=1, day=MAY, **columns):
    charge_amount = None if amount is None else Decimal(amount)
    return {
        "req_id": req_id,
        "posted_date": day,
        "charge_code": code,
        "units": units,
        "charge_amt": charge_amount,
    } | columns


def credit(amount, day=None, plan=None):
    """Build a line item that is valid as either a payment or an adjustment."""
    amount_field = {"amount": {"value": amount}}
    return {
        "type": "Credit",
        "date": day,
        "payerPlan": {"display": plan},
        "paymentPlan": amount_field,
        **amount_field,
    }


def statement(doc_id, offset_days=0, **account):
    payload = make_account_payload(
        **{"charge": [], "payment": [], "adjustment": [], "summary": None} | account
    )
    return account_document(doc_id, payload=payload, received_at=at(days=offset_days))


def test_reconciliation_counts_each_summary_once_and_flags_one_cent_mismatch(answer):
    def make_summary(charged, paid, adjusted):
        return {
            "charged": {"value": charged},
            "paid": {"value": paid},
            "contractualAdjustment": {"value": adjusted},
        }

    documents = [
        statement(
            1,
            summary=[make_summary(0.01, 0, 0) | {"payerSummary": [{}, {}]}] * 2,
            charge=[charge(0.005)] * 2,
        ),
        statement(2, summary=make_summary(10.01, None, 0), charge=charge(10)),
        statement(
            3,
            summary=make_summary(0, None, -3),
            payment=credit(None),
            adjustment=credit(-3),
        ),
        statement(4, charge=charge(10)),
    ]
    assert answer("reconcile_account_totals", account_documents=documents) == [
        (1, Decimal("0.02"), Decimal("0.02"), 0, 0, 0, 0, "balanced"),
        (2, Decimal("10.01"), 10, None, 0, 0, 0, "mismatch"),
        (3, 0, 0, None, 0, -3, -3, "incomplete"),
    ]


def test_statement_sorts_by_date_and_line_type_with_null_dates_last(answer):
    line_items = {
        "charge": [
            charge(5, day=None),
            charge(10, day="2023-06-01"),
            charge(None, day="2023-06-01"),
        ],
        "payment": credit(30, "2023-06-01"),
        "adjustment": [credit(-2, "2023-06-01"), credit(1, "2023-05-01")],
    }
    documents = [statement(1, **line_items), statement(2, payment=credit(1))]
    assert answer("itemized_statements", account_documents=documents) == [
        (1, 1, "adjustment", 2, MAY, "Credit", -1, -1),
        (1, 2, "charge", 2, JUNE, "Assay", 10, 9),
        (1, 3, "charge", 3, JUNE, "Assay", None, 9),
        (1, 4, "payment", 1, JUNE, "Credit", -30, -21),
        (1, 5, "adjustment", 1, JUNE, "Credit", 2, -19),
        (1, 6, "charge", 1, None, "Assay", 5, -14),
    ]


def test_payer_plan_totals_use_only_latest_document_per_account(answer):
    documents = [
        statement(
            1,
            1,
            payment=[
                credit(5, "2023-05-31", "Gold"),
                credit(None, "2023-05-02", "gold "),
            ],
        ),
        statement(2, payment=credit(99, "2023-05-01", "Gold")),
        statement(
            3,
            accountNumber="A2",
            adjustment=[
                credit(-2, "2023-05-09", "GOLD"),
                credit(1, plan=" "),
                credit(1),
            ],
        ),
        statement(4, accountNumber="A3", payment=credit(99, plan="Old")),
        statement(5, accountNumber="a3 "),
    ]
    assert answer("payer_plan_totals", account_documents=documents) == [
        (None, None, 0, 0, 2, 2, 1),
        ("GOLD", MAY, 2, 5, 1, -2, 2),
    ]


def test_credits_apply_to_oldest_charges_within_account(answer):
    charges = [
        charge(7, day=None),
        charge(20, day="2023-06-30"),
        charge(10),
        charge(-4, day="2023-07-01"),
    ]
    documents = [
        statement(1, charge=charge(999)),
        statement(
            2,
            charge=charges,
            payment=[credit(9), credit(None)],
            adjustment=credit("2.50"),
        ),
        statement(3, accountNumber="overpaid", charge=charge(1), payment=credit(500)),
        statement(
            4,
            accountNumber="refunded",
            charge=[charge(3, day="2023-06-01")] * 2,
            payment=credit(-50),
        ),
    ]
    assert answer("open_receivables", account_documents=documents) == [
        ("F1", None, 7, 7, 1, 1),
        ("F1", MAY, 11, 0, 0, 0),
        ("F1", JUNE, 26, Decimal("20.50"), 3, 2),
    ]


def test_ledger_rollup_distinguishes_null_groups_from_subtotals(answer):
    charges = [
        billed("10", gl_code="g1 "),
        billed("-4", -1, day=date(2023, 6, 30), gl_code="G1"),
        billed(None, None, gl_code=""),
        billed("1", req_id=9, day=None),
    ]
    assert answer(
        "ledger_monthly_totals",
        charges=charges,
        requests=[request_row(1, facility_code="f1 ")],
    ) == [
        (0, None, None, None, 4, 2, 1, 7),
        (1, None, None, None, 1, 1, 1, 1),
        (1, "F1", None, None, 3, 1, 0, 6),
        (2, None, None, None, 1, 1, 1, 1),
        (2, "F1", "", None, 1, 1, 0, 0),
        (2, "F1", "G1", None, 2, 1, 0, 6),
        (3, None, None, None, 1, 1, 1, 1),
        (3, "F1", "", MAY, 1, 1, 0, 0),
        (3, "F1", "G1", MAY, 1, 1, 1, 10),
        (3, "F1", "G1", JUNE, 1, 1, -1, -4),
    ]


def test_duplicate_charges_require_code_date_and_positive_amount(answer):
    charges = [
        billed("2.50", None),
        billed("2.50", None, "c1 ", charge_desc="Other"),
        billed("2.50", None, gl_code="G2"),
        billed("2.50", 1),
        *[
            billed("-2.50", None),
            billed("0"),
            billed("3", code=" "),
            billed("3", day=None),
        ]
        * 2,
    ]
    assert answer("duplicate_charges", charges=charges) == [
        (1, MAY, "C1", None, Decimal("2.50"), 3, 5)
    ]


def test_price_at_exactly_five_times_lower_median_is_not_an_outlier(answer):
    eligible_charges = [
        billed("1.99"),
        billed("2"),
        billed("10", code="c1 "),
        billed("11"),
        billed("50"),
        billed("100.01", 2),
    ]
    excluded_charges = [billed("999", 0), billed("-999"), billed("999", code=None)]
    assert answer(
        "charge_price_outliers", charges=eligible_charges + excluded_charges
    ) == [
        (1, MAY, "C1", 1, Decimal("1.99"), Decimal("1.99"), 10, "low"),
        (1, MAY, "C1", 2, Decimal("100.01"), Decimal("50.01"), 10, "high"),
    ]


def test_charge_posted_on_load_date_is_not_late(answer):
    requests = [request_row(1, req_date=MAY), request_row(2, req_date=JUNE)]
    charges = [
        billed("1"),
        billed("2", day=JUNE),
        billed("4", day=None),
        billed("8", req_id=2, day=JUNE),
    ]
    assert answer("late_charges", charges=charges, requests=requests) == [
        (1, MAY, 1, 1, 2, 7, JUNE)
    ]


def test_reversal_matches_only_charge_with_same_units_and_amount(answer):
    charges = [
        billed("5"),
        *[billed("-5", -1, "c1 ")] * 3,
        billed("5", 2),
        billed("7"),
        billed("-7", -1),
    ]
    assert answer("unmatched_reversals", charges=charges) == [(1, "C1", 1, 5, 1, 3, 10)]
