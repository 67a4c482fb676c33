"""Fetch, parse and load worklist documents: groups of tasks that each identify an account to check out."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardpost import schemas
from wardpost.functions.columns import any_of
from wardpost.functions.text import (
    normalize_code_or_null,
    exceeds_width,
    strip_account_type,
)
from wardpost.operators.joins import lookup_join
from wardpost.operators.numbering import assign_ids
from wardpost.operators.shredding import (
    RepeatedField,
    Field,
    compute_once,
    shred,
    unnest,
)
from wardpost.plans.intake.documents import (
    MALFORMED,
    TOO_WIDE,
    filter_accepted,
    drop_blank_documents,
    rejected,
    stage_documents,
)
from wardpost.plans.rules import dismiss_bad_debt
from wardpost.plans.run_log import (
    INGEST,
    RUN_LOG,
    RUN_BOUNDARY_MARKERS,
    StepLog,
    line,
    build_outcome_lines,
)
from wardpost.plans.states import add_initial_state
from wardpost.session import meanwhile
from wardpost.settings import RunContext
from wardpost.sources.service import ServiceConfig, call_service
from wardpost.sources.store import Rows, Store, Tables
from wardpost.sources.tables import literal_table
from wardpost.sources.workspace import discarding_intermediates, materialize

QUARANTINE = "worklist_quarantine"

# Each column's JSON path in a worklist document and the width it is truncated to.
_TASK_LAYOUT = (
    Field("request_no", "focus.reference", width=50),
    Field("facility_code", "focus.display", width=4),
    Field("mrn", "focus.supplement.value", width=50),
    Field("account_no", "focus.identifier.value", width=50),
    Field("account_type", "focus.type", width=50),
)
_GROUP_LAYOUT = (
    Field("request_type", "partOf.identifier.value", width=5),
    RepeatedField("tasks", "task", _TASK_LAYOUT),
)
_DOCUMENT_LAYOUT = (RepeatedField("groups", "", _GROUP_LAYOUT),)


def fetch_worklists(
    store: Store,
    service: ServiceConfig,
    request_types: Sequence[str],
    context: RunContext,
) -> DataFrame:
    """Fetch each request type's worklist, append the responses to `worklist_documents`, and return them.

    The request type is passed to the service client. A failed call is recorded in its row's `call_error`.
    Rerunning a committed batch makes no service calls.
    """
    batch = context.batch("fetch worklists")
    if not store.has_batch(batch):
        log = StepLog(store, context, INGEST, batch)
        numbered_types = enumerate(
            request_types, start=store.highest_id("worklist_documents", "doc_id") + 1
        )
        rows = [
            {"doc_id": doc_id, "request_type": request_type}
            for doc_id, request_type in numbered_types
        ]
        calls = literal_table(store.spark, rows, "doc_id: bigint, request_type: string")
        documents = materialize(
            call_service(calls, service, ["request_type"]), "responses"
        )
        subject = concat(lit("type "), "request_type")
        log_lines = [
            line(col("sent_at"), concat(lit("Download sent for "), subject)),
            *build_outcome_lines(
                col("received_at"), "Download", subject, col("call_error"), "answered"
            ),
        ]
        events = log.events(documents, "document", "doc_id", lambda _: log_lines)
        store.commit(batch, append={"worklist_documents": documents, RUN_LOG: events})
    return store.read_batch(batch, "worklist_documents")


def parse_worklist_documents(documents: DataFrame, any_size: bool = True) -> DataFrame:
    """Return one row per non-blank document, with either its `tasks` or a rejection `reason` and its `payload`."""
    shredded = shred(
        drop_blank_documents(documents),
        "payload",
        _DOCUMENT_LAYOUT,
        array_root=True,
        any_size=any_size,
    )
    with_tasks = shredded.withColumn(
        "tasks", flatten(transform("groups", _extract_group_tasks))
    )
    reason = when(~col("well_formed"), MALFORMED).when(
        exists("tasks", _is_too_wide), TOO_WIDE
    )
    return compute_once(
        with_tasks.withColumn("reason", reason),
        ["doc_id", "received_at"],
        reason=col("reason"),
        payload=when(isnotnull("reason"), col("payload")),
        task_count=size("tasks"),
        tasks=when(isnull("reason"), col("tasks")),
    )


def extract_tasks(
    documents: DataFrame, keep_columns: Sequence[str] = ("doc_id", "received_at")
) -> DataFrame:
    """Explode the accepted `documents` into one row per task, with `task_no` numbered across groups."""
    return unnest(documents, "tasks", keep_columns, position="task_no")


def build_worklist_rows(tasks: DataFrame, host: str) -> DataFrame:
    """Convert tasks with assigned IDs to worklist rows, dismissing bad debt and keeping the lineage columns."""
    return dismiss_bad_debt(add_initial_state(tasks, host)).select(
        "doc_id", "task_no", *schemas.WORKLIST.names
    )


def stage_worklist_documents(documents: DataFrame) -> DataFrame:
    """Parse and stage the documents once for reuse across all of a load's output tables."""
    return stage_documents(documents, parse_worklist_documents)


def worklist_additions(store: Store, parsed: DataFrame, host: str) -> Tables:
    """Return the rows to append to the worklist and quarantine tables for the staged documents."""

    def build_new_tasks() -> DataFrame:
        documents = filter_accepted(parsed)
        max_id = store.highest_id("worklist", "worklist_id")
        ids = assign_ids(
            documents.select("doc_id", "task_count"),
            ["doc_id"],
            "first_id",
            max_id,
            col("task_count"),
        )
        with_ids = lookup_join(
            documents, ids.drop("task_count"), ["doc_id"], "inner", spread_by=["doc_id"]
        )
        tasks = extract_tasks(with_ids, ["doc_id", "received_at", "first_id"])
        return build_worklist_rows(
            tasks.withColumn("worklist_id", col("first_id") + col("task_no") - 1), host
        )

    return {"worklist": build_new_tasks, QUARANTINE: rejected(parsed)}


@discarding_intermediates()
def load_worklist(
    store: Store,
    documents: DataFrame,
    context: RunContext,
    log_marks: Collection[str] = RUN_BOUNDARY_MARKERS,
) -> DataFrame:
    """Append every task in `documents` to the worklist without deduplicating, and return the new rows."""
    batch = context.batch("worklist")
    if not store.has_batch(batch):
        log = StepLog(store, context, INGEST, batch, log_marks)
        with meanwhile(
            store.spark, lambda: store.highest_id("worklist", "worklist_id")
        ):
            parsed = stage_worklist_documents(documents)
        additions = worklist_additions(store, parsed, context.host)
        store.commit(
            batch, append={**additions, RUN_LOG: _build_load_events(log, parsed)}
        )
    return store.read_batch(batch, "worklist")


def classify_tasks(tasks: DataFrame, worklist: DataFrame) -> DataFrame:
    """Assign a merge action to each task, using the request number as the merge key.

    `action` is 'no_key' if the key is missing, 'known' if it is already in the worklist
    (`known_worklist_id` is the lowest matching ID), 'repeat' if it duplicates the key of a task
    that arrived earlier, and 'insert' otherwise.
    """
    merge_key = normalize_code_or_null("request_no").alias("task_key")
    arrival_order = struct("received_at", "doc_id", "task_no")
    first_arrivals = tasks.groupBy(merge_key).agg(
        F.min(arrival_order).alias("first_arrival")
    )
    existing_keys = worklist.groupBy(merge_key).agg(
        F.min("worklist_id").alias("known_worklist_id")
    )
    key_lookup = first_arrivals.join(existing_keys, "task_key", "left")
    action = (
        when(isnull("task_key"), "no_key")
        .when(isnotnull("known_worklist_id"), "known")
        .when(arrival_order != col("first_arrival"), "repeat")
        .otherwise("insert")
    )
    joined = lookup_join(
        tasks.select("*", merge_key),
        key_lookup,
        ["task_key"],
        "left",
        spread_by=["doc_id", "task_no"],
    )
    return joined.select(*tasks.columns, action.alias("action"), "known_worklist_id")


@discarding_intermediates()
def merge_worklist(
    store: Store,
    documents: DataFrame,
    context: RunContext,
    also_append: Tables | None = None,
) -> DataFrame:
    """Append only tasks not already in the worklist and return the merge action for every task.

    Tasks without a request number cannot be matched in later loads and are written to `keyless_tasks`.
    """
    batch = context.batch("merge tasks")
    if not store.has_batch(batch):
        log = StepLog(store, context, INGEST, batch)
        parsed = stage_worklist_documents(documents)
        tasks = materialize(
            classify_tasks(
                extract_tasks(filter_accepted(parsed)), store.read("worklist")
            ),
            "task-actions",
        )
        inserts = assign_ids(
            tasks.filter(col("action") == "insert"),
            ["doc_id", "task_no"],
            "worklist_id",
            after=store.highest_id("worklist", "worklist_id"),
        )
        additions = {
            "worklist": build_worklist_rows(inserts, context.host),
            "task_actions": tasks.select(
                "doc_id", "task_no", "request_no", "action", "known_worklist_id"
            ),
            "keyless_tasks": tasks.filter(col("action") == "no_key").drop(
                "action", "known_worklist_id"
            ),
            QUARANTINE: rejected(parsed),
            RUN_LOG: _build_load_events(log, parsed),
            **(also_append or {}),
        }
        store.commit(batch, append=additions)
    return store.read_batch(batch, "task_actions")


def _build_load_events(log: StepLog, parsed: DataFrame) -> Rows:
    subject = concat(lit("document "), "doc_id")
    return log.events(
        parsed,
        "document",
        "doc_id",
        lambda ended_at: build_outcome_lines(ended_at, "Load", subject, col("reason")),
    )


def _extract_group_tasks(group: Column) -> Column:
    def build_task_struct(task: Column) -> Column:
        return struct(
            group["request_type"].alias("request_type"),
            *(
                task[name].alias(name)
                for name in ("request_no", "facility_code", "mrn", "account_no")
            ),
            strip_account_type(task["account_type"]).alias("account_type"),
        )

    return transform(group["tasks"], build_task_struct)


def _is_too_wide(task: Column) -> Column:
    """Check whether any field still exceeds its column width, since some are truncated to a larger width."""
    return any_of(
        exceeds_width(task[field.name], schemas.WIDTHS[field.name])
        for field in _TASK_LAYOUT
        if field.width > schemas.WIDTHS[field.name]
    )
