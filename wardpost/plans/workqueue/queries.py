"""Work queue jobs over a directory of tables. Jobs that write use a scratch store in the workspace."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.fulfilment.forms import with_form
from wardpost.plans.workqueue import (
    claims,
    exceptions,
    feed,
    revalidation,
    tasks,
    updates,
)
from wardpost.sources.store import create_scratch_store
from wardpost.sources.tables import read_table, read_tables


def pending_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks awaiting checkout."""
    return tasks.filter_pending_tasks(read_table(spark, data_dir, "worklist"))


def flagged_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks of the configured request types that have a validation message."""
    return tasks.filter_flagged_tasks(
        read_table(spark, data_dir, "worklist"), defaults.INGESTION.request_type_list
    )


def distinct_request_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct request types in the worklist."""
    return tasks.get_distinct_request_types(read_table(spark, data_dir, "worklist"))


def pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claimable rows in the worklist and request queues."""
    return tasks.count_claimable_rows(
        {name: read_table(spark, data_dir, name) for name in ("worklist", "requests")}
    )


def exception_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each facility's list of exception types into one row per token."""
    return exceptions.explode_exception_types(
        read_table(spark, data_dir, "exception_list")
    )


def worklist_with_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each task to its facility's exception list entry."""
    return exceptions.join_exception_entries(
        *read_tables(spark, data_dir, "worklist", "exception_list")
    )


def match_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks whose request type is on their facility's exception list."""
    return exceptions.exception_tasks(
        *read_tables(spark, data_dir, "worklist", "exception_list")
    )


def worklist_without_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks of any status with no matching request loaded on the same day."""
    unmatched_tasks = feed.find_tasks_without_request(
        *read_tables(spark, data_dir, "worklist", "requests")
    )
    return unmatched_tasks.drop(
        "stage_code", "lock_flag", "validation_msg", "user_name", "exception_msg"
    )


def status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed of settled requests and of settled tasks with no matching request."""
    return feed.publish_feed(
        create_scratch_store(spark, data_dir, "requests", "worklist"), defaults.CONTEXT
    )


def status_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a baseline feed, apply the update commands, then publish only the inserted and deleted rows."""
    store = create_scratch_store(spark, data_dir, "requests", "worklist")
    feed.publish_feed_changes(
        store, replace(defaults.CONTEXT, run_id="before the commands")
    )
    updates.update_requests(
        store, read_table(spark, data_dir, "request_updates"), defaults.CONTEXT
    )
    return feed.publish_feed_changes(store, defaults.CONTEXT)


def sync_worklist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each request's status to its matching pending tasks."""
    synced = feed.sync_task_statuses(
        create_scratch_store(spark, data_dir, "requests", "worklist"), defaults.CONTEXT
    )
    return synced.select("worklist_id", "req_id", "days_to_checkout", "status_code")


def claim_requests(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Claim the next requests for a worker and return those whose facility has a form."""
    claimed = claims.claim_next(
        create_scratch_store(spark, data_dir, "requests"), defaults.CONTEXT, count
    )
    request_cols = [
        column for column in claimed.columns if column not in ("mrn", "exception_msg")
    ]
    with_forms = with_form(
        claimed, read_table(spark, data_dir, "facility_map"), "inner"
    )
    return with_forms.select(*request_cols, "doc_file_name", "num_of_pages", "mrn")


def split_queue_into_batches(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Claim the entire pending queue in numbered batches for parallel workers."""
    return claims.claim_in_batches(
        create_scratch_store(spark, data_dir, "requests"), defaults.CONTEXT, size
    )


def release_stale_locks(
    spark: SparkSession, data_dir: str, idle_for: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Release locks on pending requests with no worker activity within `idle_for` (default: 24 hours)."""
    store = create_scratch_store(spark, data_dir, "requests")
    locks = claims.release_locks(
        store,
        read_table(spark, data_dir, "fulfil_attempts"),
        defaults.CONTEXT,
        idle_for,
    )
    return locks.select(
        "req_id",
        "attempts",
        "failed_attempts",
        "last_activity",
        "stage_code",
        "lock_flag",
    )


def apply_request_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stage and status commands into the requests and flag the rows that changed."""
    store = create_scratch_store(spark, data_dir, "requests")
    merged = updates.update_requests(
        store, read_table(spark, data_dir, "request_updates"), defaults.CONTEXT
    )
    return merged.select("req_id", "status_code", "stage_code", "lock_flag", "changed")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's status history, with validity intervals, from its update commands."""
    return updates.build_status_history(
        *read_tables(spark, data_dir, "requests", "request_updates")
    )


def revalidate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three dismissal rules to the stored pending requests, using the stored charges."""
    store = create_scratch_store(spark, data_dir, "requests")
    revalidated = revalidation.revalidate_pending(
        store, read_table(spark, data_dir, "charges"), defaults.CONTEXT
    )
    return revalidated.select(
        "req_id", "status_code", "lock_flag", "validation_msg", "exception_msg"
    )


def requests_without_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests of any status that have no charges."""
    unbilled = revalidation.find_unbilled_requests(
        *read_tables(spark, data_dir, "requests", "charges")
    )
    return unbilled.select(
        "req_id",
        "req_date",
        "facility_code",
        "account_number",
        "request_type",
        "status_code",
    )
