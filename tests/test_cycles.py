"""Tests for incremental daily runs against one store and for archiving old settled requests."""

import pytest

from tests.samples import (
    account_document,
    make_account_payload,
    command,
    forms,
    request_row,
    task,
    make_task_row,
    worklist_document,
)
from tests.support import at, create_df, collect_sorted_rows
from wardpost.plans.cycles import run_cycles, build_task_histories
from wardpost.plans.defaults import CONTEXT, FULFILMENT, INGESTION
from wardpost.plans.intake.accounts import load_accounts
from wardpost.plans.upkeep.archive import archive_settled
from wardpost.plans.workqueue.feed import build_status_feed
from wardpost.settings import RunContext
from wardpost.sources.store import Store, archive_table_name


def day(offset):
    return at(days=offset).date()


@pytest.mark.parametrize(
    "stops",
    [[None, None], [day(0), day(1), day(9)]],
    ids=["all at once and again", "day by day"],
)
def test_task_is_retried_until_loaded_and_mailed_once(
    spark, store, stop_before_commit, stops
):
    # The call failures and malformed payloads are synthetic.
    worklist_responses = [
        worklist_document(
            1,
            task("R1"),
            task("R2", "A2"),
            task("R3", "A3"),
            task("R4", account_type="BD"),
            task(None),
        ),
        worklist_document(
            2, task("r1 "), task("R5", "A5"), task("R6", "A6"), received_at=at(days=1)
        ),
        worklist_document(3, payload="{"),
    ]
    account_responses = [
        account_document(1),
        account_document(2, received_at=at(days=1), payload="<html>"),
        account_document(3, "A2"),
        account_document(4, "A2", received_at=at(hours=1), call_error="Timed out"),
        account_document(5, "A2", received_at=at(days=2)),
        account_document(6, "A3", payload="<html>"),
        account_document(7, "A5", payload=make_account_payload(charge=None)),
        account_document(
            8,
            "A6",
            received_at=at(days=3),
            payload=make_account_payload(facilityCode="F2"),
        ),
    ]
    document_dfs = create_df(
        spark, "worklist_documents", worklist_responses
    ), create_df(spark, "account_documents", account_responses)

    def run_pipeline(run_id, until):
        reopened_store = Store(spark, store.root)
        run_cycles(
            reopened_store,
            *document_dfs,
            forms(spark),
            INGESTION,
            FULFILMENT,
            RunContext(run_id),
            until=until,
        )
        return reopened_store

    stop_before_commit("fulfil")
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline("abandoned", stops[0])
    for run_index, until in enumerate(stops):
        final_store = run_pipeline(f"run {run_index}", until)

    assert collect_sorted_rows(build_task_histories(final_store)) == [
        (1, 1, "R1", day(0), day(0), 1, "Pass", 4),
        (1, 2, "R2", day(0), day(2), 5, "Pass", 4),
        (1, 3, "R3", day(0), None, None, "waiting", 1),
        (1, 4, "R4", day(0), None, None, "bad_debt", 3),
        (2, 2, "R5", day(1), day(1), 7, "dismissed", 3),
        (2, 3, "R6", day(1), day(3), 8, "Fail", 1),
    ]
    expected_counts = {
        "requests": 4,
        "mail_records": 2,
        "reports": 3,
        "keyless_tasks": 1,
        "worklist_quarantine": 1,
    }
    assert {
        table: final_store.read(table).count() for table in expected_counts
    } == expected_counts
    assert collect_sorted_rows(final_store.read("account_quarantine"), "doc_id") == [
        (6,)
    ]


def test_archive_moves_requests_with_child_rows_once_and_prevents_id_reuse(
    spark, store, stop_before_commit, at_any_size
):
    attempt = {
        "attempt_id": 1,
        "req_id": 4,
        "host_name": "h1",
        "started_at": at(),
        "ended_at": at(days=5),
    }
    tables = {
        "requests": [
            request_row(1),
            *(request_row(req_id, status_code=4) for req_id in (2, 3, 4, 8)),
            request_row(5, status_code=3, req_date=None),
            request_row(9, status_code=3, account_number="a8 "),
        ],
        "worklist": [
            make_task_row(8, status_code=3),
            make_task_row(9, account_no="A8"),
            make_task_row(2, status_code=4),
        ],
        "charges": [
            *[{"req_id": 8}] * 2,
            {"req_id": 3, "posted_date": day(5)},
            {"req_id": 77},
        ],
        "request_updates": [
            command(1, 2, 1, at()),
            command(2, 9, 4, at(days=5, microseconds=-1)),
            command(3, None, 4, at()),
        ],
        "fulfil_attempts": [
            attempt,
            attempt | {"attempt_id": 2, "req_id": 8, "ended_at": None},
        ],
    }
    input_dfs = {table: create_df(spark, table, rows) for table, rows in tables.items()}
    store.commit("tables", append=input_dfs)
    stop_before_commit("archive")
    with pytest.raises(RuntimeError, match="stopped"):
        archive_settled(store, day(5), CONTEXT)

    assert collect_sorted_rows(archive_settled(store, day(5), CONTEXT)) == [
        (8, 4, day(0), 1, 2, 0, 1),
        (9, 3, day(4), 0, 0, 1, 0),
    ]
    assert archive_settled(store, day(5), RunContext("again")).isEmpty()
    for table, df in input_dfs.items():
        assert collect_sorted_rows(
            store.read(table).union(
                store.read(archive_table_name(table)).select(*df.columns)
            )
        ) == collect_sorted_rows(df)
    feed_df = build_status_feed(store.read("requests"), store.read("worklist"))
    assert collect_sorted_rows(feed_df, "account_number") == [
        ("A2",),
        ("A3",),
        ("A4",),
        ("A5",),
    ]
    loaded_df = load_accounts(
        store, create_df(spark, "account_documents", [account_document(1)]), CONTEXT
    )
    assert collect_sorted_rows(loaded_df, "req_id") == [(10,)]
