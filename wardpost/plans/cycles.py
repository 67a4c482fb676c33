"""The daily cycle: merge new tasks, retry pending checkouts, fulfil the queue and finalize task statuses.

A task is retried daily until its latest response loads, and never afterwards, so it produces at
most one request and one mailing. A single run can backfill any number of days, with the same result
as running once per day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wardpost import schemas
from wardpost.functions.times import utc_date, utc_midnight
from wardpost.operators.joins import lookup_join
from wardpost.plans.fulfilment import routing
from wardpost.plans.fulfilment.forms import FormTables
from wardpost.plans.fulfilment.run import OUTCOMES, fulfil
from wardpost.plans.intake import checkout
from wardpost.plans.intake.accounts import QUARANTINE
from wardpost.plans.intake.documents import (
    PROCESSED_DOCUMENT_TABLES,
    filter_documents_by_ids,
    rejected,
)
from wardpost.plans.intake.worklists import merge_worklist
from wardpost.plans.run_log import INGEST, RUN_LOG, StepLog, now
from wardpost.plans.states import is_claimable, is_pending
from wardpost.plans.workqueue.feed import publish_feed
from wardpost.plans.workqueue.tasks import filter_by_request_types
from wardpost.settings import FulfilmentSettings, IngestionSettings, RunContext
from wardpost.sources.store import Store
from wardpost.sources.workspace import discarding_intermediates, materialize


def run_cycles(
    store: Store,
    worklist_documents: DataFrame,
    account_documents: DataFrame,
    forms: FormTables,
    ingestion: IngestionSettings,
    fulfilment: FulfilmentSettings,
    context: RunContext,
    with_files: bool = False,
    until: date | None = None,
) -> DataFrame:
    """Process the documents received through the UTC date `until` (all if None) and return the status feed.

    The input may include already processed documents. Nothing is loaded or mailed twice, regardless of run id.
    """
    worklists = filter_by_request_types(
        filter_received_until(worklist_documents, until), ingestion.request_type_list
    )
    _merge_unprocessed_documents(store, worklists, context)
    _check_out_pending_tasks(
        store,
        filter_received_until(account_documents, until),
        context,
        ingestion.with_financials,
    )
    fulfil(store, forms, fulfilment, context, with_files)
    _finalize_tasks(store, context)
    return publish_feed(store, context)


def filter_received_until(documents: DataFrame, until: date | None) -> DataFrame:
    """Return the documents received on or before the UTC date `until`, or all documents if it is None."""
    if until is None:
        return documents
    return documents.filter(
        col("received_at") < utc_midnight(lit(until + timedelta(days=1)))
    )


def build_task_histories(store: Store) -> DataFrame:
    """Return the listing date, load date and outcome of each task inserted by the daily cycles."""
    inserts = (
        store.read("task_actions")
        .filter(col("action") == "insert")
        .select("doc_id", "task_no", "request_no")
    )
    # A resumed request has multiple outcomes. A Pass is always the last one, so it takes precedence.
    last_outcome = max_by("outcome", struct(routing.is_passing(), "outcome")).alias(
        "outcome"
    )
    requests = _get_checkout_requests(store).join(
        store.read(OUTCOMES).groupBy("req_id").agg(last_outcome), "req_id", "left"
    )
    outcome = (
        when(isnotnull("req_id"), coalesce("outcome", lit("dismissed")))
        .when(col("status_code") == schemas.DISMISSED, "bad_debt")
        .otherwise("waiting")
    )
    tasks = inserts.join(store.read("worklist"), "request_no").join(
        requests, "worklist_id", "left"
    )
    return tasks.select(
        *inserts.columns,
        col("req_date").alias("listed_on"),
        when(isnotnull("req_id"), greatest("req_date", "answered_on")).alias(
            "loaded_on"
        ),
        "response_doc_id",
        outcome.alias("outcome"),
        "status_code",
    )


@discarding_intermediates()
def _merge_unprocessed_documents(
    store: Store, documents: DataFrame, context: RunContext
) -> None:
    processed_table = PROCESSED_DOCUMENT_TABLES["worklist_documents"]
    new_ids = materialize(
        _exclude_existing_documents(documents.select("doc_id"), store, processed_table),
        "unseen-documents",
    )
    merge_worklist(
        store,
        filter_documents_by_ids(documents, new_ids),
        context,
        also_append={processed_table: new_ids},
    )


@discarding_intermediates()
def _check_out_pending_tasks(
    store: Store, responses: DataFrame, context: RunContext, with_financials: bool
) -> None:
    batch = context.batch("checkout")
    if store.has_batch(batch):
        return
    log = StepLog(store, context, INGEST, batch)
    pending = store.read("worklist").filter(is_claimable())
    if store.has_table(checkout.CHECKOUTS):
        pending = pending.join(
            store.read(checkout.CHECKOUTS).dropna(subset="req_id"),
            "worklist_id",
            "left_anti",
        )

    calls = materialize(_get_daily_attempts(pending, responses), "calls")
    responded_at = now()
    parsed = checkout.stage_responses(calls, responses, with_financials)
    attempts = materialize(
        _truncate_at_first_load(checkout.with_outcome(calls, parsed)), "checkout-tries"
    )
    outcomes = attempts.filter("is_last").drop("try_no", "is_last")
    rejected_docs = rejected(parsed).join(
        attempts.filter(col("outcome") == checkout.REJECTED), "doc_id", "left_semi"
    )
    log_lines = [
        *checkout.call_log_lines(log.started, responded_at),
        *checkout.load_log_lines(now()),
    ]
    appends = {
        **checkout.build_request_tables(store, outcomes, parsed, context.host),
        QUARANTINE: _exclude_existing_documents(rejected_docs, store, QUARANTINE),
        RUN_LOG: log.events(outcomes, "task", "worklist_id", lambda _: log_lines),
    }
    store.commit(batch, append=appends)


def _get_daily_attempts(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return, per task and `try_no`, each response that is the latest as of the end of its listing day or a later day.

    Responses are deduplicated to one per call key and day, so a task has at most one attempt per day.
    """
    latest_response = F.max(struct("received_at", "doc_id", "call_error")).alias(
        "response"
    )
    histories = (
        responses.dropna(subset=list(checkout.CALL_COLUMNS))
        .groupBy(*checkout.call_key(), utc_date("received_at").alias("day"))
        .agg(latest_response)
        .groupBy(*checkout.CALL_KEY)
        .agg(sort_array(collect_list(struct("day", "response"))).alias("days"))
    )
    keyed_tasks = tasks.select(
        "worklist_id", "facility_code", "req_date", *checkout.call_key()
    )
    count_as_of_listing = size(
        F.filter("days", lambda entry: entry["day"] <= col("req_date"))
    )
    candidate_responses = F.slice(
        "days", greatest(count_as_of_listing, lit(1)), size("days")
    )["response"]
    return (
        lookup_join(
            keyed_tasks, histories, checkout.CALL_KEY, "left", spread_by=["worklist_id"]
        )
        .select(
            "worklist_id",
            "facility_code",
            posexplode_outer(candidate_responses).alias("try_no", "response"),
        )
        .select(
            "worklist_id",
            "facility_code",
            "try_no",
            "response.doc_id",
            "response.call_error",
        )
    )


def _truncate_at_first_load(attempts: DataFrame) -> DataFrame:
    """Drop the attempts after each task's first successful load, and flag the last remaining one with `is_last`."""
    task_window = Window.partitionBy("worklist_id")
    attempt_no = zeroifnull("try_no")
    first_load = F.min(when(col("outcome") == checkout.LOADED, attempt_no)).over(
        task_window
    )
    with_cutoff = attempts.withColumn(
        "last_try", coalesce(first_load, F.max(attempt_no).over(task_window))
    )
    cutoff = col("last_try")
    return with_cutoff.filter(attempt_no <= cutoff).select(
        *attempts.columns, (attempt_no == cutoff).alias("is_last")
    )


def _finalize_tasks(store: Store, context: RunContext) -> None:
    statuses = (
        _get_checkout_requests(store)
        .groupBy("worklist_id")
        .agg(max_by("request_status", "req_id").alias("new_status"))
    )

    def apply_request_status(tasks: DataFrame) -> DataFrame:
        joined = tasks.join(statuses, "worklist_id", "left")
        return joined.withColumn(
            "status_code", coalesce("new_status", "status_code")
        ).drop("new_status")

    store.update(
        context.batch("settle"), "worklist", is_pending(), apply_request_status
    )


def _get_checkout_requests(store: Store) -> DataFrame:
    """Return the request that checkout created for each task, with the id of its source response."""
    checkouts = store.read(checkout.CHECKOUTS).select(
        "worklist_id", "req_id", col("doc_id").alias("response_doc_id")
    )
    request_columns = [
        col("req_date").alias("answered_on"),
        col("status_code").alias("request_status"),
    ]
    return checkouts.join(
        store.read("requests").select("req_id", *request_columns), "req_id"
    )


def _exclude_existing_documents(
    documents: DataFrame, store: Store, table: str
) -> DataFrame:
    return (
        documents.join(store.read(table), "doc_id", "left_anti")
        if store.has_table(table)
        else documents
    )
