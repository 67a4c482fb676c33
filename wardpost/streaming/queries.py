"""Run the streaming jobs as backfills: each replays full tables into a new store and returns the result."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.fulfilment.forms import read_forms
from wardpost.plans.fulfilment.run import OUTCOMES
from wardpost.sources.store import create_scratch_store
from wardpost.sources.workspace import discarding_intermediates
from wardpost.streaming import (
    event_counts,
    fulfil,
    ingest,
    unanswered,
    updates,
    workers,
)
from wardpost.streaming.feeds import replay_table


@discarding_intermediates()
def stream_ingest_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the worklist documents into an empty worklist, and return that table."""
    store = create_scratch_store(spark)
    ingest.ingest_worklist_stream(
        replay_table(spark, data_dir, "worklist_documents"),
        store,
        defaults.CONTEXT.host,
    )
    return store.read("worklist", annotated=True)


@discarding_intermediates()
def stream_ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the account documents into empty tables; return each request with its row counts."""
    store = create_scratch_store(spark)
    ingest.ingest_account_stream(
        replay_table(spark, data_dir, "account_documents"), store, defaults.CONTEXT.host
    )
    return ingest.requests_with_row_counts(store)


@discarding_intermediates()
def stream_fulfil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests through fulfilment, and return the outcome of each claimed request."""
    store = create_scratch_store(spark)
    requests = replay_table(spark, data_dir, "requests")
    fulfil.fulfil_stream(
        requests,
        store,
        read_forms(spark, data_dir),
        defaults.FULFILMENT,
        defaults.CONTEXT,
    )
    return store.read(OUTCOMES).drop("failure")


@discarding_intermediates()
def stream_request_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update commands, and return the stage and status of each request that received one."""
    store = create_scratch_store(spark, data_dir, "requests")
    updates.upsert_latest_commands(
        replay_table(spark, data_dir, "request_updates"), store
    )
    return updates.read_updated_request_states(store)


@discarding_intermediates()
def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log events, and return the hourly counts of events, warnings and errors per process."""
    store = create_scratch_store(spark)
    event_counts.update_hourly_counts(
        replay_table(spark, data_dir, "run_events"), store
    )
    return event_counts.HOURLY_COUNTS.read(store)


@discarding_intermediates()
def stream_unanswered_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the worklist and account documents, and return the tasks not answered within an hour."""
    store = create_scratch_store(spark)
    worklists, accounts = (
        replay_table(spark, data_dir, table)
        for table in ("worklist_documents", "account_documents")
    )
    unanswered.update_unanswered_tasks(worklists, accounts, store)
    return unanswered.read_unanswered_tasks(store)


@discarding_intermediates()
def stream_worker_health(
    spark: SparkSession, data_dir: str, patience: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Stream the log events, and return each worker's state: idle, running or stalled.

    `patience` is the inactivity timeout after which a worker with an unfinished run is considered stalled.
    """
    store = create_scratch_store(spark)
    workers.update_worker_health(replay_table(spark, data_dir, "run_events"), store)
    return workers.read_worker_health(
        store, active_since=defaults.CONTEXT.clock - patience
    )
