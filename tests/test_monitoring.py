"""Tests for the monitoring queries, using small synthetic logs and logs written by actual pipeline runs."""

import time
from datetime import datetime, timezone

import pytest

from tests.samples import (
    account_document,
    forms,
    request_row,
    task,
    make_task_row,
    worklist_document,
)
from tests.support import at, create_df, collect_sorted_rows
from wardpost import schemas
from wardpost.plans.defaults import CONTEXT, FULFILMENT, INGESTION
from wardpost.plans.fulfilment.run import fulfil
from wardpost.plans.intake.fetching import fetch_accounts
from wardpost.plans.intake.run import ingest
from wardpost.plans.monitoring.events import (
    count_failure_causes,
    runs,
    compute_service_latency,
)
from wardpost.plans.run_log import RUN_LOG
from wardpost.sources.service import ServiceConfig


def event(event_id, minutes, message, level="INFO", host="h1"):
    return (event_id, at(minutes=minutes), host, "ingest", level, None, message)


def attempt(attempt_id, start=0, end=1, req_id=1, **errors):
    timestamps = {
        "started_at": at(hours=start),
        "ended_at": None if end is None else at(hours=end),
    }
    return {
        "attempt_id": attempt_id,
        "req_id": req_id,
        "host_name": "h1",
        **timestamps,
        **errors,
    }


def test_gap_of_exactly_thirty_minutes_does_not_split_run(answer):
    events = [
        event(1, 0, "Run started"),
        *[event(2, 30, None, "fatal")] * 2,
        event(3, 60.001, "x", "ERROR "),
    ]
    events += [
        event(4, 61, "Run ended"),
        event(5, 61, "run started"),
        event(6, 62, "Run started"),
    ]
    assert answer("worker_runs", run_events=events) == [
        (1, "h1", "ingest", at(), at(minutes=30), 2, 1, True, False),
        (3, "h1", "ingest", at(minutes=60.001), at(minutes=61), 2, 0, False, True),
        (5, "h1", "ingest", at(minutes=61), at(minutes=61), 1, 0, False, False),
        (6, "h1", "ingest", at(minutes=62), at(minutes=62), 1, 0, True, False),
    ]


def test_failure_cause_is_next_error_from_same_worker_unless_also_a_failure(answer):
    events = [
        event(1, 0, "Copy failed for request 1", "error"),
        *[event(2, 1, "Copy failed for x failed for y", "ERROR")] * 2,
        event(3, 1, "Copy failed for request 3", "ERROR", "h2"),
        event(4, 2, "Disk 12 is full", "ERROR"),
        event(5, 2, "Disk 3 is full", "ERROR", "h2"),
        event(6, 3, "Copy failed for request 4", "ERROR"),
        event(7, 4, "Load failed for request 5", "FATAL"),
    ]
    assert answer("error_causes", run_events=events) == [
        ("ingest", "Copy", None, 2, 1, at(), at(minutes=3)),
        ("ingest", "Copy", "Disk # is full", 2, 2, at(minutes=1), at(minutes=1)),
    ]


def test_call_is_lost_unless_same_worker_logs_response_next(answer):
    steps = [
        ("sent", "1"),
        ("sent", "1"),
        ("answered", "1"),
        ("answered", "1"),
        ("sent", "2"),
        ("failed", "2"),
    ]
    steps += [("sent", "3"), ("answered", "03"), ("sent", "4")]
    events = [
        event(n, n, f"Checkout {status} for task {task_id} at f1")
        for n, (status, task_id) in enumerate(steps)
    ]
    events += [event(20, 9, "Checkout answered for task 3 at f1", host="h2")]
    events += [event(21, 11, "Checkout answered for task 4 at f1")]
    assert answer("checkout_latency", run_events=events) == [
        ("F1", 5, 2, 1, 2, 120_000.0, 180_000.0)
    ]


def test_failure_rates_use_first_error_and_seven_day_window(answer):
    attempts = [
        attempt(1, write_error="", status_error="x"),
        attempt(2, end=None, template_error="x"),
    ]
    attempts += [attempt(3, 6 * 24), attempt(4, 7 * 24), attempt(5, 20 * 24, None)]
    assert answer("attempt_failure_rates", fulfil_attempts=attempts) == [
        (at().date(), 2, 0, 1, 0, 1, 0, 0, 0, 1.0),
        (at(days=6).date(), 1, 1, 0, 0, 0, 0, 0, 0, 0.5),
        (at(days=7).date(), 1, 1, 0, 0, 0, 0, 0, 0, 0.0),
        (at(days=20).date(), 1, 0, 1, 0, 0, 0, 0, 0, None),
    ]


def test_overlap_check_ignores_adjacent_and_unfinished_prior_attempts(answer):
    attempts = [
        attempt(1, 0, None),
        attempt(2, 1, 5),
        attempt(3, 1, 3),
        attempt(4, 2, None),
        attempt(5, 5, 6),
    ]
    assert answer(
        "overlapping_attempts", fulfil_attempts=[*attempts, attempt(6, 2, 3, req_id=2)]
    ) == [
        (3, 1, "h1", at(hours=1), 1, at(hours=5)),
        (4, 1, "h1", at(hours=2), 2, at(hours=5)),
    ]


def test_detects_conflicts_between_deliveries_and_statuses(answer):
    requests = [
        request_row(req_id, status_code=status)
        for req_id, status in enumerate([1, 3, 4, 4], 1)
    ]
    attempts = [
        attempt(1, status_error="x"),
        attempt(2, end=2),
        attempt(3, req_id=2),
        attempt(5, req_id=4),
    ]
    attempts += [
        attempt(4, req_id=3, delivery_error="x"),
        attempt(6, end=None, req_id=9),
    ]
    assert answer(
        "request_state_conflicts", requests=requests, fulfil_attempts=attempts
    ) == [
        (1, "delivered_again", 1, 2, 2, at(hours=2)),
        (1, "delivered_but_pending", 1, 2, 2, at(hours=2)),
        (2, "delivered_but_dismissed", 3, 1, 1, at(hours=1)),
        (3, "completed_without_delivery", 4, 1, 0, None),
        (9, "unknown_request", None, 1, 0, None),
    ]


def test_run_log_records_each_step_and_feeds_reports(spark, store, at_any_size):
    # The call failure and malformed payloads are synthetic.
    worklists = [
        worklist_document(1, *(task(account=f"A{n}") for n in range(1, 6))),
        worklist_document(2, payload="{"),
    ]
    responses = [account_document(1), account_document(2, "A2", call_error="Code 503")]
    responses += [
        account_document(3, "A3", payload=" "),
        account_document(4, "A4", payload="<html>"),
    ]
    store.commit(
        "earlier",
        append={
            "requests": create_df(
                spark, "requests", [request_row(1, facility_code="F2")]
            )
        },
    )
    start_time = datetime.now(timezone.utc)
    document_dfs = create_df(spark, "worklist_documents", worklists), create_df(
        spark, "account_documents", responses
    )
    ingest(store, *document_dfs, INGESTION, CONTEXT)

    assert collect_sorted_rows(
        store.read(RUN_LOG), "item_kind", "item_id", "line_no", "log_level", "message"
    ) == [
        ("document", 1, 1, "INFO", "Load done for document 1"),
        ("document", 2, 1, "ERROR", "Load failed for document 2"),
        ("document", 2, 2, "ERROR", "malformed"),
        ("run", 0, 1, "EXECUTION", "Run started"),
        ("run", 0, 2, "EXECUTION", "Run ended"),
        ("task", 1, 1, "INFO", "Checkout sent for task 1 at F1"),
        ("task", 1, 2, "INFO", "Checkout answered for task 1 at F1"),
        ("task", 1, 3, "INFO", "Load done for task 1"),
        ("task", 2, 1, "INFO", "Checkout sent for task 2 at F1"),
        ("task", 2, 2, "ERROR", "Checkout failed for task 2 at F1"),
        ("task", 2, 3, "ERROR", "Code 503"),
        ("task", 3, 1, "INFO", "Checkout sent for task 3 at F1"),
        ("task", 4, 1, "INFO", "Checkout sent for task 4 at F1"),
        ("task", 4, 2, "INFO", "Checkout answered for task 4 at F1"),
        ("task", 4, 3, "ERROR", "Load failed for task 4"),
        ("task", 4, 4, "ERROR", "malformed"),
        ("task", 5, 1, "INFO", "Checkout sent for task 5 at F1"),
        ("task", 5, 2, "ERROR", "Checkout failed for task 5 at F1"),
        ("task", 5, 3, "ERROR", "No response"),
    ]

    fulfil(store, forms(spark), FULFILMENT, CONTEXT)
    log_df = store.read(RUN_LOG).select(*schemas.RUN_EVENTS.names)
    assert len(set(collect_sorted_rows(log_df, "event_id"))) == log_df.count()
    assert all(
        start_time < ts < datetime.now(timezone.utc)
        for (ts,) in collect_sorted_rows(log_df, "logged_at")
    )
    assert collect_sorted_rows(
        runs(log_df, 30),
        "process_name",
        "event_count",
        "error_count",
        "has_start",
        "has_end",
    ) == [
        ("fulfil", 5, 2, True, True),
        ("ingest", 19, 8, True, True),
    ]
    assert collect_sorted_rows(
        count_failure_causes(log_df), "step", "cause", "failures"
    ) == [
        ("Checkout", "Code #", 1),
        ("Checkout", "No response", 1),
        ("Fulfilment", "Template file not found", 1),
        ("Load", "malformed", 2),
    ]
    assert collect_sorted_rows(
        compute_service_latency(log_df), "facility_code", "answered", "failed", "lost"
    ) == [("F1", 2, 2, 1)]


def test_live_call_latency_is_logged(spark, store):
    store.commit(
        "tasks", append={"worklist": create_df(spark, "worklist", [make_task_row(1)])}
    )
    fetch_accounts(
        store,
        ServiceConfig(lambda: lambda *_: time.sleep(0.3) or "{}", connections=1),
        "U1",
        CONTEXT,
    )
    assert collect_sorted_rows(
        compute_service_latency(store.read(RUN_LOG)), "answered", "max_ms"
    ) == [(1, pytest.approx(550, abs=250))]
