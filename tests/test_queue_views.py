"""Tests for the queue views, using small tables and hand-computed expected rows."""

from datetime import date

from tests.samples import (
    FACILITY_MAP,
    account_document,
    make_account_payload,
    command,
    request_row,
    make_task_row,
)
from tests.support import at

DAY = date(2023, 10, 2)
FORM_TABLES = {
    "facility_map": FACILITY_MAP,
    "template_files": [{"file_name": "AID.PDF"}],
}


def ids(rows):
    return [row[0] for row in rows]


def test_pending_requires_status_one_and_lock_flag_zero(answer):
    tasks = [
        make_task_row(1, stage_code=2, request_type="est "),
        make_task_row(2, lock_flag=None),
        make_task_row(3, status_code=None),
    ]
    tasks += [make_task_row(4, lock_flag=1), make_task_row(5, status_code=2)]
    assert answer("pending_worklist", worklist=tasks) == [
        (1, DAY, "est ", None, "F1", "M1", "A1", None, 1, 0, None)
    ]
    assert answer("pending_counts", worklist=tasks) == [
        ("requests", 0, False),
        ("worklist", 1, True),
    ]


def test_empty_message_flags_task_and_leading_space_prevents_type_match(answer):
    types = ["csucf ", "CHRTY", " CHRTY", None, "EST", "", "  "]
    tasks = [
        make_task_row(n, request_type=code, validation_msg="", status_code=4)
        for n, code in enumerate(types)
    ]
    assert ids(answer("flagged_worklist", worklist=[*tasks, make_task_row(9)])) == [
        0,
        1,
    ]
    assert ids(answer("distinct_request_types", worklist=tasks)) == [
        None,
        "",
        " CHRTY",
        "CHRTY",
        "CSUCF",
        "EST",
    ]


def test_exception_lists_split_on_commas_only(answer):
    exceptions = [
        (1, "f1 ", "One", "A, a,,\tB ,C|D"),
        (2, "F2", "Two", None),
        (3, "F3", None, ""),
    ]
    assert answer("exception_types", exception_list=exceptions) == [
        (1, 1, "f1 ", "One", "A", "A"),
        (1, 2, "f1 ", "One", " a", "a"),
        (1, 3, "f1 ", "One", "", ""),
        (1, 4, "f1 ", "One", "\tB ", "\tB"),
        (1, 5, "f1 ", "One", "C|D", "C|D"),
        (3, 1, "F3", None, "", ""),
    ]
    tasks = [
        make_task_row(n, request_type=code)
        for n, code in enumerate(["a ", "", " A", "B", "C", None])
    ]
    assert ids(
        answer("match_exceptions", worklist=tasks, exception_list=exceptions)
    ) == [0, 1]

    tasks = [
        make_task_row(n, facility_code=code)
        for n, code in enumerate(["F1", "f2", " F1", None])
    ]
    joined_rows = answer(
        "worklist_with_exceptions", worklist=tasks, exception_list=exceptions
    )
    assert [(row[0], row[14:]) for row in joined_rows] == [
        (0, exceptions[0]),
        (1, exceptions[1]),
    ]


def test_request_with_null_key_or_next_day_date_does_not_match_task(answer):
    tasks = [
        make_task_row(1),
        make_task_row(2),
        make_task_row(3, mrn=None),
        make_task_row(4, mrn=""),
        make_task_row(5),
    ]
    requests = [
        request_row(1, account_number="a1 ", request_type="EST", status_code=3),
        request_row(3, mrn=None),
    ]
    requests += [
        request_row(2, req_date=date(2023, 10, 3)),
        request_row(4, mrn=" "),
        request_row(5, mrn=" M1"),
    ]
    assert ids(
        answer("worklist_without_request", worklist=tasks, requests=requests)
    ) == [2, 3, 5]


def test_any_charge_line_counts_as_billed(answer):
    requests = [request_row(1), request_row(2, status_code=4)]
    unbilled = answer(
        "requests_without_charges",
        requests=requests,
        charges=[{"req_id": 1}, {"req_id": 7}],
    )
    assert unbilled == [(2, DAY, "F1", "A2", "CHRTY", 4)]


def test_status_history_includes_only_status_changes(answer):
    updates = [
        command(1, 1, 1, at()),
        *[command(3, 1, 4, at(days=1))] * 2,
        command(2, 1, 2, at(days=1)),
    ]
    updates += [command(4, 1, 4, at(days=2)), command(5, 2, 1, at())]
    updates += [command(6, 2, None, at(days=1)), command(7, 9, 4, at())]
    requests = [request_row(1), request_row(2, status_code=None)]
    assert answer("status_history", requests=requests, request_updates=updates) == [
        (1, 1, 1, 2, at(days=1), at(days=1)),
        (1, 2, 2, 4, at(days=1), None),
        (2, 1, None, 1, at(), None),
    ]


def test_checkout_body_uses_minimal_json_escaping(answer):
    expected_body = (
        r'{"focus":{"type":"Account","display":"","identifier":{"type":"AccountNumber","value":"é/\"\\\n\u0001 "}},'
        r'"performer":{"type":"user","code":"U1"}}'
    )
    tasks = [
        make_task_row(1, request_type=None, account_no='é/"\\\n\x01 '),
        make_task_row(2, lock_flag=1),
    ]
    assert answer("checkout_calls", worklist=tasks) == [(1, "F1", expected_body)]


def test_blank_codes_match_only_other_blank_codes(answer):
    documents = [
        account_document(1, facility_code="f1 ", account_no=" A1", request_type=None),
        account_document(
            2, account_no=" ", payload=make_account_payload(accountNumber=None)
        ),
        account_document(
            3,
            account_no="other",
            payload=make_account_payload({"dateOfBirth": "never"}),
        ),
    ]
    assert answer("checkout_mismatches", account_documents=documents) == [
        (1, "account_number", " A1", "A1"),
        (1, "request_type", None, "CHRTY"),
    ]


def test_facility_readiness_reports_each_failure_reason(answer):
    requests = [
        request_row(n, facility_code=code)
        for n, code in enumerate(["F1", "f1 ", "F2", "F3", "F4"])
    ]
    requests += [
        request_row(8, facility_code=None, req_date=None),
        request_row(9, lock_flag=1),
    ]
    tables = FORM_TABLES | {
        "facility_map": [*FACILITY_MAP, (3, "F3", "Three", "Aid", None)]
    }
    assert answer("facility_readiness", requests=requests, **tables) == [
        (None, "unmapped", 1, None, None, None),
        ("F1", "ready", 2, DAY, "Aid", 4),
        ("F2", "no_template", 1, DAY, "Lost", 1),
        ("F3", "incomplete", 1, DAY, None, None),
        ("F4", "unmapped", 1, DAY, None, None),
    ]


def test_path_collisions_are_case_insensitive_and_exclude_shared_templates(answer):
    requests = [
        request_row(1, mrn="M/1"),
        request_row(2, account_number="a1", mrn="m\\1", stage_code=1),
    ]
    requests += [request_row(3, patient_name=None), request_row(4, facility_code="F2")]
    template = ("template", "templates/Aid.pdf", "outbox/Aid.pdf", False)
    assert answer("delivery_manifest", requests=requests, **FORM_TABLES) == [
        (1, "mail", "mail/1/Ann Lee_A1_M_1.DAT", "outbox/Ann Lee_A1_M_1.DAT", True),
        (1, *template),
        (2, "mail", "mail/2/Ann Lee_a1_m_1.DAT", "outbox/Ann Lee_a1_m_1.DAT", True),
        (2, *template),
        (3, "mail", "mail/3/_A3_M1.DAT", "outbox/_A3_M1.DAT", False),
        (3, *template),
    ]


def test_unique_check_counts_all_duplicates_and_width_check_ignores_trailing_spaces(
    answer,
):
    facilities = [
        (1, "F1", None, None, 1),
        (2, "f1     ", "Two", None, 1),
        (3, None, "é" * 120, "x" * 61, 1),
    ]
    checks = answer(
        "check_constraints",
        facility_map=facilities,
        worklist=[make_task_row(1, request_type=" CHRTY")],
    )
    assert len(checks) == 35
    assert [check for check in checks if check[3]] == [
        ("facility_map", "application_name", "width", 1),
        ("facility_map", "facility_code", "not_null", 1),
        ("facility_map", "facility_code", "unique", 2),
        ("facility_map", "hospital_name", "not_null", 1),
        ("worklist", "request_type", "width", 1),
    ]
