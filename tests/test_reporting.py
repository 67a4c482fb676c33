"""Tests for the reporting and patient queries, using small tables and hand-computed expected rows."""

from datetime import date, timedelta

from tests.samples import (
    ADDRESS,
    FACILITY_MAP,
    account_document,
    make_account_payload,
    command,
    request_row,
    make_task_row,
)
from tests.support import at

OCTOBER = date(2023, 10, 1)


def day(offset):
    return at(days=offset).date()


def test_funnel_matches_tasks_and_requests_including_null_keys(answer):
    null_keys = {"facility_code": None, "request_type": None, "req_date": None}
    tasks = [
        make_task_row(1, account_type="bd "),
        make_task_row(2, facility_code="f1 ", account_type=" BD"),
    ]
    tasks += [make_task_row(3, **null_keys)]
    requests = [
        request_row(req_id, status_code=status)
        for req_id, status in enumerate([1, 2, 3, 4, 4, 9, None])
    ]
    requests += [
        request_row(7, **null_keys),
        request_row(8, req_date=date(2023, 9, 30)),
    ]
    exceptions = [
        {"exception_id": 1, "facility_code": "F1", "request_types": "CHRTY,chrty"}
    ]
    assert answer(
        "facility_funnel", worklist=tasks, requests=requests, exception_list=exceptions
    ) == [
        (None, None, None, 1, 0, 0, 1, 1, 0, 0, 0, 0),
        ("F1", "CHRTY", date(2023, 9, 1), 0, 0, 0, 1, 1, 0, 0, 0, 0),
        ("F1", "CHRTY", OCTOBER, 2, 1, 2, 7, 1, 1, 1, 2, 2),
    ]


def test_each_reason_counts_once_per_dismissed_row(answer):
    messages = ["A; a ;", "b;A", None, " ; "]
    requests = [
        request_row(req_id, status_code=3, validation_msg=message)
        for req_id, message in enumerate(messages)
    ]
    tasks = [
        make_task_row(1, status_code=3, validation_msg="A"),
        make_task_row(2, validation_msg="pending"),
    ]
    assert answer("dismissal_reasons", requests=requests, worklist=tasks) == [
        ("requests", "(none)", 2, 2, 0.5),
        ("requests", "a", 2, 1, 0.5),
        ("requests", "b", 1, 0, 0.25),
        ("worklist", "a", 1, 1, 1.0),
    ]


def test_age_buckets_have_inclusive_upper_bounds(answer):
    ages = [-1, 7, 8, 30, 31, 90, 91, 92]
    requests = [
        request_row(age, req_date=date(2024, 1, 1) - timedelta(age), lock_flag=1)
        for age in ages
    ]
    requests += [
        request_row(200, req_date=None, status_code=2, facility_code=None),
        request_row(201, status_code=4),
    ]
    assert answer("backlog_ageing", requests=requests, facility_map=FACILITY_MAP) == [
        (None, None, 1, 0, 0, 0, 0, 1, None, None),
        ("F1", "One", 8, 2, 2, 2, 2, 0, 30, 92),
    ]


def test_backlog_includes_opening_balance_and_clamps_close_date_to_open_date(answer):
    requests = [
        request_row(1, req_date=date(2023, 1, 1)),
        request_row(2),
        request_row(3),
    ]
    requests += [request_row(4, status_code=4)]
    updates = [
        command(1, 1, 3, at(days=2)),
        command(2, 1, 1, at(days=3)),
        command(3, 2, 4, at(days=-9)),
    ]
    updates += [
        command(4, 3, 4, at(), target_field="stage"),
        command(5, 1, 4, at(days=5)),
    ]
    rows = answer("daily_backlog", requests=requests, request_updates=updates)
    assert len(rows) == 184
    assert (rows[0], rows[-1]) == (
        ("F1", date(2023, 7, 1), 0, 0, 1),
        ("F1", date(2023, 12, 31), 0, 0, 1),
    )
    assert [row for row in rows if row[2] or row[3]] == [
        ("F1", day(0), 2, 1, 2),
        ("F1", day(2), 0, 1, 1),
    ]


def test_completion_time_is_measured_from_midnight_to_first_subsequent_command(answer):
    requests = [*map(request_row, range(1, 6)), request_row(6, request_type=None)]
    timestamps = {
        1: at(),
        2: at(seconds=10.9),
        3: at(seconds=20),
        4: at(seconds=30),
        5: at(microseconds=-1),
    }
    updates = [command(req_id, req_id, 4, ts) for req_id, ts in timestamps.items()]
    updates += [command(9, 1, 4, at(days=1))]
    assert answer("completion_times", requests=requests, request_updates=updates) == [
        ("F1", None, 1, 0, None, None, None),
        ("F1", "CHRTY", 5, 4, 10, 30, 30),
    ]


def test_duplicate_requests_are_ordered_by_date_then_id(answer):
    requests = [
        request_row(3, account_number="A", req_date=day(0)),
        request_row(1, account_number="a ", req_date=day(4), status_code=4),
        request_row(2, account_number="A", req_date=day(4)),
        request_row(4, account_number="A", req_date=None),
        request_row(5, account_number=" A"),
        *(request_row(req_id, account_number=" ") for req_id in (6, 7)),
    ]
    assert answer("duplicate_requests", requests=requests) == [
        (1, 2, 3, 3, 4, False),
        (2, 3, 3, 1, 0, True),
    ]


def test_requests_without_mrn_are_mailed_separately(answer):
    requests = [
        request_row(1, mrn="m1 ", account_number=None),
        request_row(2),
        request_row(3, account_number="a2 "),
        request_row(4, lock_flag=1),
        request_row(5, mrn=""),
        request_row(6, mrn="", account_number=" "),
    ]
    assert answer("mail_per_patient", requests=requests) == [
        (1, "F1", "m1 ", None, "Ann Lee", 3, 1),
        (5, "F1", "", "A5", "Ann Lee", 1, 1),
        (6, "F1", "", " ", "Ann Lee", 1, 0),
    ]


def test_mail_suppression_expires_exactly_thirty_days_after_last_send(answer):
    requests = [
        request_row(offset, req_date=day(offset)) for offset in (0, 29, 30, 59, 60)
    ]
    requests += [
        request_row(70, req_date=None),
        request_row(71, mrn=None),
        request_row(72, mrn=None),
    ]
    assert answer("suppress_repeat_mail", requests=requests) == [
        (0, True, None),
        (29, False, 0),
        (30, True, None),
        (59, False, 30),
        *((req_id, True, None) for req_id in (60, 70, 71, 72)),
    ]


def test_returning_to_previous_address_starts_new_period(answer):
    addresses = [(0, "1 Way"), (1, "1 WAY "), (2, "2 Road"), (2, "1 way"), (3, None)]
    snapshots = [
        (at(days=offset), make_account_payload({"address": ADDRESS | {"line": [line]}}))
        for offset, line in addresses
    ]
    documents = [
        account_document(n, received_at=ts, payload=payload)
        for n, (ts, payload) in enumerate(snapshots)
    ]
    assert answer("patient_address_history", account_documents=documents) == [
        ("F1", "M1", 1, "1 Way", None, "Town", "ZZ", "00001", at(), at(days=2), 2),
        (
            "F1",
            "M1",
            2,
            "2 Road",
            None,
            "Town",
            "ZZ",
            "00001",
            at(days=2),
            at(days=2),
            1,
        ),
        ("F1", "M1", 3, "1 way", None, "Town", "ZZ", "00001", at(days=2), None, 1),
    ]
