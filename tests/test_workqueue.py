"""Tests for the state that work queue jobs persist, in addition to the rows they return."""

from datetime import timedelta

import pytest

from tests.samples import request_row
from tests.support import at, create_df, collect_sorted_rows
from wardpost.plans.defaults import CONTEXT
from wardpost.plans.workqueue import claims, feed, revalidation, updates
from wardpost.settings import RunContext
from wardpost.sources.store import Store, create_scratch_store
from wardpost.sources.tables import read_table


@pytest.fixture
def queue(spark, store):
    rows = [
        *map(request_row, (9, 2, 7)),
        request_row(5, lock_flag=1),
        request_row(1, status_code=None),
    ]
    store.commit("requests", append={"requests": create_df(spark, "requests", rows)})
    return store


def test_different_runs_never_claim_the_same_request(spark, queue):
    claimed_ids = [
        collect_sorted_rows(
            claims.claim_next(Store(spark, queue.root), RunContext(run_id), 2), "req_id"
        )
        for run_id in ("first", "second", "first", "third")
    ]
    assert claimed_ids == [[(2,), (7,)], [(9,)], [(2,), (7,)], []]
    assert collect_sorted_rows(
        Store(spark, queue.root).read("requests"), "req_id", "lock_flag"
    ) == [
        (1, 0),
        (2, 1),
        (5, 1),
        (7, 1),
        (9, 1),
    ]


def test_claim_in_batches_locks_all_claimable_requests(queue):
    assert collect_sorted_rows(
        claims.claim_in_batches(queue, RunContext("first"), 2)
    ) == [(2, 1, 1), (7, 1, 2), (9, 2, 1)]
    assert claims.claim_in_batches(queue, RunContext("second"), 2).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        claims.claim_in_batches(queue, RunContext("third"), 0)


@pytest.mark.parametrize(("microseconds_over", "lock"), [(0, 1), (1, 0)])
def test_lock_is_released_only_after_idle_timeout(
    spark, queue, microseconds_over, lock
):
    attempts_df = create_df(
        spark,
        "fulfil_attempts",
        [{"req_id": 5, "started_at": at(hours=-9), "ended_at": at()}],
    )
    context = RunContext("release", clock=at(hours=24, microseconds=microseconds_over))
    claims.release_locks(queue, attempts_df, context, timedelta(hours=24))
    assert collect_sorted_rows(
        queue.read("requests").filter("req_id = 5"), "lock_flag"
    ) == [(lock,)]


def test_update_requests_is_idempotent(spark, small_data_dir):
    store = create_scratch_store(spark, small_data_dir, "requests")
    commands_df = read_table(spark, small_data_dir, "request_updates")
    assert (
        not updates.update_requests(store, commands_df, RunContext("first"))
        .filter("changed")
        .isEmpty()
    )
    first_run_rows = collect_sorted_rows(store.read("requests"))
    assert (
        updates.update_requests(store, commands_df, RunContext("second"))
        .filter("changed")
        .isEmpty()
    )
    assert collect_sorted_rows(store.read("requests")) == first_run_rows


def test_jobs_preserve_schema_and_rows_and_update_only_state_columns(
    spark, small_data_dir
):
    def read_input(table):
        return read_table(spark, small_data_dir, table)

    store = create_scratch_store(spark, small_data_dir, "requests", "worklist")
    revalidation.revalidate_pending(store, read_input("charges"), CONTEXT)
    claims.release_locks(
        store, read_input("fulfil_attempts"), CONTEXT, timedelta(hours=24)
    )
    claims.claim_next(store, CONTEXT, 5)
    claims.claim_in_batches(store, CONTEXT, 5)
    updates.update_requests(store, read_input("request_updates"), CONTEXT)
    feed.sync_task_statuses(store, CONTEXT)

    state_columns = (
        "status_code",
        "stage_code",
        "lock_flag",
        "validation_msg",
        "exception_msg",
    )
    for table, mutable_columns in (
        ("requests", state_columns),
        ("worklist", ["status_code"]),
    ):
        assert store.read(table).schema == read_input(table).schema
        assert collect_sorted_rows(store.read(table)) != collect_sorted_rows(
            read_input(table)
        )
        assert collect_sorted_rows(
            store.read(table).drop(*mutable_columns)
        ) == collect_sorted_rows(read_input(table).drop(*mutable_columns))


def test_incremental_feed_publishes_row_count_deltas(spark, store):
    same_account_rows = [
        request_row(req_id, account_number="A1", status_code=4) for req_id in (1, 2)
    ]
    store.commit(
        "requests",
        append={
            "requests": create_df(
                spark, "requests", [*same_account_rows, request_row(3)]
            )
        },
    )
    commands = [(1, at(), 2, "status", 1), (2, at(), 3, "status", 3)]

    def publish_changes(run_id):
        return collect_sorted_rows(
            feed.publish_feed_changes(store, RunContext(run_id)),
            "account_number",
            "status_code",
            "copies",
        )

    assert publish_changes("first") == [("A1", 4, 2)]
    updates.update_requests(
        store, create_df(spark, "request_updates", commands), CONTEXT
    )
    assert (
        publish_changes("second")
        == publish_changes("second")
        == [("A1", 4, -1), ("A3", 3, 1)]
    )
    assert publish_changes("third") == []
