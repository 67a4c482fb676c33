"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import account_document, forms, request_row, task, worklist_document
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_rows,
)
from wardpost.plans.defaults import CONTEXT, FULFILMENT
from wardpost.plans.fulfilment.forms import read_forms
from wardpost.plans.fulfilment.queries import delivery_manifest
from wardpost.sources.store import Store
from wardpost.streaming import (
    event_counts,
    fulfil,
    ingest,
    queries,
    sql,
    unanswered,
    updates,
    workers,
)
from wardpost.streaming.feeds import (
    process_available_batches,
    read_seen_keys,
    replay_table,
    read_folder_stream,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes rows to a new file in a table's landing folder and returns that folder's stream."""

    def land_rows(table, *rows):
        folder = tmp_path / table
        write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", table, list(rows))
        return read_folder_stream(spark, str(folder), table, files_per_batch=1)

    return land_rows


@pytest.fixture
def restarted(spark, store):
    """Return a helper that reopens the store to simulate a process restart."""
    return lambda: Store(spark, store.root)


@pytest.mark.parametrize(
    ("query", "statement", "id_column"),
    [
        (queries.stream_ingest_worklist, sql.STREAMED_TASKS_WITHOUT_IDS, "worklist_id"),
        (queries.stream_ingest_accounts, sql.STREAMED_REQUESTS_WITHOUT_IDS, "req_id"),
    ],
    ids=["worklist", "accounts"],
)
def test_streaming_ingestion_matches_batch_result(
    spark, data_dir, query, statement, id_column
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(id_column), statement, data_dir)
    assert collect_sorted_rows(result_df, id_column) == [
        (i,) for i in range(1, result_df.count() + 1)
    ]


def test_replay_splits_all_rows_across_micro_batches(spark, store, small_data_dir):
    batch_sizes = []
    process_available_batches(
        replay_table(spark, small_data_dir, "requests"),
        store,
        "sizes",
        lambda df, _: batch_sizes.append(df.count()),
    )
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == spark.read.parquet(f"{small_data_dir}/requests.parquet").count()
    )


def test_multi_file_table_is_replayed_in_place(spark, store, tmp_path):
    for i in range(6):
        write_rows(
            tmp_path / f"data/requests.parquet/{i}.parquet",
            "requests",
            [request_row(i)],
        )
    stream = replay_table(spark, str(tmp_path / "data"), "requests").select(
        "req_id", "_metadata.file_name"
    )
    process_available_batches(
        stream,
        store,
        "copy",
        lambda df, batch: store.commit(batch, append={"copies": df}),
    )
    assert store.part_count("copies") == 3
    assert collect_sorted_rows(store.read("copies")) == [
        (i, f"{i}.parquet") for i in range(6)
    ]


def test_worklist_stream_preserves_task_ids_and_deduplicates_documents(land, restarted):
    first_doc = worklist_document(5, task("R1"), task("R2"))
    late_doc = worklist_document(1, task("R1"))
    ingest.ingest_worklist_stream(
        land("worklist_documents", first_doc), restarted(), "h1"
    )
    ingest.ingest_worklist_stream(
        land("worklist_documents", late_doc, late_doc, first_doc), restarted(), "h1"
    )
    worklist_df = restarted().read("worklist", annotated=True)
    assert collect_sorted_rows(worklist_df, "worklist_id", "doc_id", "request_no") == [
        (1, 5, "R1"),
        (2, 5, "R2"),
        (3, 1, "R1"),
    ]


def test_failure_before_commit_does_not_lose_or_duplicate_rows(
    land, restarted, stop_before_commit
):
    land("account_documents", account_document(1))
    stream = land(
        "account_documents", account_document(2), account_document(3, payload="<html>")
    )
    stop_before_commit("/1")
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest.ingest_account_stream(stream, restarted(), "h1")
    assert (
        restarted().read("requests").count()
        == restarted().read("payments").count()
        == 1
    )

    ingest.ingest_account_stream(stream, restarted(), "h1")
    row_counts_df = ingest.requests_with_row_counts(restarted())
    assert collect_sorted_rows(
        row_counts_df, "doc_id", "charge_rows", "payment_rows"
    ) == [(1, 1, 1), (2, 1, 1)]
    assert collect_sorted_rows(
        restarted().read("account_quarantine"), "doc_id", "reason"
    ) == [(3, "malformed")]


def test_failure_after_commit_does_not_reapply_batch(land, store):
    def commit_and_fail(df, batch):
        store.commit(batch, append={"requests": df})
        raise RuntimeError("stopped for the test")

    stream = land("requests", request_row(1))
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available_batches(stream, store, "copy", commit_and_fail)
    process_available_batches(stream, store, "copy", commit_and_fail)
    assert store.read("requests").count() == 1


def test_reads_new_file_with_old_modification_time(tmp_path, land, store):
    def append_batch(df, batch):
        store.commit(batch, append={"requests": df})

    process_available_batches(
        land("requests", request_row(1)), store, "copy", append_batch
    )
    stream = land("requests", request_row(2))
    os.utime(tmp_path / "requests/1.parquet", (at().timestamp(), at().timestamp()))
    process_available_batches(stream, store, "copy", append_batch)
    assert collect_sorted_rows(store.read("requests"), "req_id") == [(1,), (2,)]


def test_no_request_is_mailed_twice(spark, land, restarted):
    first_batch = [request_row(1), request_row(2, facility_code="F9")]
    for batch_rows in (
        first_batch,
        [request_row(1), request_row(3), request_row(4, status_code=3)],
    ):
        fulfil.fulfil_stream(
            land("requests", *batch_rows),
            restarted(),
            forms(spark),
            FULFILMENT,
            CONTEXT,
        )
    assert collect_sorted_rows(
        restarted().read("requests"), "req_id", "status_code", "lock_flag"
    ) == [
        (1, 4, 1),
        (2, 1, 1),
        (3, 4, 1),
        (4, 3, 0),
    ]
    for table in ("mail_records", "reports"):
        assert collect_sorted_rows(restarted().read(table), "req_id") == [(1,), (3,)]


def test_detects_file_name_collisions_across_batches_and_restarts(
    spark, land, restarted
):
    for batch_rows in (
        [request_row(1), request_row(2)],
        [request_row(3, account_number="a1")],
    ):
        fulfil.fulfil_stream(
            land("requests", *batch_rows),
            restarted(),
            forms(spark),
            FULFILMENT,
            CONTEXT,
        )
    manifest_df = restarted().read("delivery_manifest")
    assert manifest_df.count() == 6
    assert collect_sorted_rows(manifest_df.filter("collides"), "req_id", "kind") == [
        (1, "mail"),
        (3, "mail"),
    ]


def test_streaming_manifest_matches_batch_result(spark, store, data_dir):
    stream = replay_table(spark, data_dir, "requests")
    fulfil.fulfil_stream(
        stream, store, read_forms(spark, data_dir), FULFILMENT, CONTEXT
    )
    assert collect_sorted_rows(store.read("delivery_manifest")) == collect_sorted_rows(
        delivery_manifest(spark, data_dir)
    )


def test_long_running_stream_compacts_output(land, store):
    for i in range(19):
        stream = land("requests", request_row(i))
    process_available_batches(
        stream,
        store,
        "copy",
        lambda df, batch: store.commit(batch, append={"requests": df}),
    )
    assert store.part_count("requests") == 3
    assert collect_sorted_rows(store.read("requests"), "req_id") == [
        (i,) for i in range(19)
    ]


def test_seen_key_lookup_pushes_down_bucket_filters(spark, land, store):
    events = [
        {"event_id": i * 10_000, "logged_at": at(), "process_name": "p"}
        for i in range(50)
    ]
    event_counts.update_hourly_counts(land("run_events", *events), store)
    seen_keys_df = read_seen_keys(
        create_df(spark, "run_events", [events[1], events[49]]),
        store,
        "seen_events",
        "event_id",
    )
    assert collect_sorted_rows(seen_keys_df) == [(10_000,), (490_000,)]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(event_id,8192)"
        in get_physical_plan(seen_keys_df)
    )


def test_state_lookup_pushes_down_hour_filters(spark, land, store):
    worklist_docs = [
        worklist_document(hour, task(account="unanswered"), received_at=at(hours=hour))
        for hour in range(50)
    ]
    account_docs = [
        account_document(hour, received_at=at(hours=hour)) for hour in range(50)
    ]
    unanswered.update_unanswered_tasks(
        land("worklist_documents", *worklist_docs),
        land("account_documents", *account_docs),
        store,
    )
    responses_df, unanswered_df = unanswered.read_state_in_window(
        create_df(spark, "account_documents", [account_docs[3], account_docs[49]]),
        store,
    )
    expected_hours = [(at(hours=hour),) for hour in (2, 3, 4, 48, 49)]
    assert (
        collect_sorted_rows(responses_df, "first_at")
        == collect_sorted_rows(unanswered_df, "listed_at")
        == expected_hours
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(hour," in get_physical_plan(
        responses_df
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(task_hour," in get_physical_plan(
        unanswered_df
    )


def test_out_of_order_command_does_not_overwrite_newer_state(
    spark, store, land, restarted
):
    store.commit(
        "requests",
        append={
            "requests": create_df(spark, "requests", [request_row(1), request_row(2)])
        },
    )
    newer = {
        "update_id": 1,
        "issued_at": at(days=9),
        "req_id": 1,
        "target_field": "status",
        "new_code": 4,
    }
    older = newer | {"update_id": 2, "issued_at": at(), "new_code": 2}
    for batch_rows in (
        [newer],
        [older, older | {"update_id": 3, "target_field": "stage"}],
    ):
        updates.upsert_latest_commands(
            land("request_updates", *batch_rows), restarted()
        )
    assert collect_sorted_rows(updates.read_updated_request_states(restarted())) == [
        (1, 2, at(), 4, at(days=9))
    ]


def test_late_and_duplicate_events_are_counted_once(land, restarted):
    error_event = {
        "event_id": 9,
        "logged_at": at(days=90),
        "process_name": "p",
        "log_level": "fatal",
    }
    late_event = {
        "event_id": 1,
        "logged_at": at(minutes=59),
        "process_name": "p",
        "log_level": "WARN",
    }
    for batch_rows in (
        [error_event, error_event],
        [late_event, error_event],
        [late_event],
    ):
        event_counts.update_hourly_counts(land("run_events", *batch_rows), restarted())
    assert collect_sorted_rows(event_counts.HOURLY_COUNTS.read(restarted())) == [
        ("p", at(), 1, 1, 0, None),
        ("p", at(days=90), 1, 0, 1, at(days=90)),
    ]


@pytest.mark.parametrize(
    "tasks_first", [True, False], ids=["tasks first", "responses first"]
)
def test_response_window_is_inclusive_regardless_of_arrival_order(
    land, restarted, tasks_first
):
    answered_at = {
        "too early": at(minutes=59, microseconds=-1),
        "at once": at(minutes=59),
        "just in time": at(minutes=119),
        "too late": at(minutes=119, microseconds=1),
    }
    worklist_doc = worklist_document(
        1,
        *(task(account=account) for account in answered_at),
        received_at=at(minutes=59),
    )
    account_docs = [
        account_document(i, account, received_at=timestamp)
        for i, (account, timestamp) in enumerate(answered_at.items())
    ]
    batches = [([worklist_doc], []), ([], account_docs)]
    for documents, responses in batches if tasks_first else reversed(batches):
        streams = land("worklist_documents", *documents), land(
            "account_documents", *responses
        )
        unanswered.update_unanswered_tasks(*streams, restarted())
    assert collect_sorted_rows(
        unanswered.read_unanswered_tasks(restarted()), "account_no"
    ) == [("too early",), ("too late",)]


def test_job_initializes_tables_when_landing_folder_is_empty(
    spark, tmp_path, land, restarted
):
    (tmp_path / "run_events").mkdir()
    event_counts.update_hourly_counts(
        read_folder_stream(spark, str(tmp_path / "run_events"), "run_events"),
        restarted(),
    )
    assert event_counts.HOURLY_COUNTS.read(restarted()).isEmpty()
    event_counts.update_hourly_counts(
        land("run_events", {"event_id": 1, "logged_at": at(), "process_name": "p"}),
        restarted(),
    )
    assert collect_sorted_rows(
        event_counts.HOURLY_COUNTS.read(restarted()), "event_count"
    ) == [(1,)]


def test_worker_health_handles_late_events_and_failure_after_commit(
    land, restarted, monkeypatch
):
    def make_event(event_id, host, message):
        return (event_id, at(minutes=event_id), host, "fulfil", "INFO", None, message)

    def commit_and_fail(store, batch, original_commit=Store.commit, **kwargs):
        original_commit(store, batch, **kwargs)
        raise RuntimeError("stopped for the test")

    stream = land(
        "run_events",
        make_event(5, "a", "Run ended"),
        make_event(6, "b", "Run started"),
        make_event(7, "c", "Run ended"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", commit_and_fail)
        workers.update_worker_health(stream, restarted())
    workers.update_worker_health(
        land("run_events", make_event(1, "a", "Run started"), make_event(9, "c", None)),
        restarted(),
    )
    assert collect_sorted_rows(
        workers.read_worker_health(restarted(), at(minutes=9)),
        "host_name",
        "state",
        "last_started_at",
    ) == [
        ("a", "idle", at(minutes=1)),
        ("b", "stalled", at(minutes=6)),
        ("c", "running", None),
    ]
    assert collect_sorted_rows(
        restarted().read_batch("stream worker_signs/1", "worker_signs"), "host_name"
    ) == [("a",), ("c",)]
