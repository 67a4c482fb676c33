"""Call the account service for all pending tasks in batches (waves), committing each before the next starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, when

from wardpost import schemas
from wardpost.functions.text import has_text
from wardpost.operators.numbering import assign_ids
from wardpost.plans.intake.checkout import (
    CALL_FAILED,
    EMPTY,
    call_log_lines,
    build_pending_calls,
)
from wardpost.plans.run_log import INGEST, RUN_ENDED, RUN_LOG, RUN_STARTED, StepLog
from wardpost.session import meanwhile
from wardpost.settings import RunContext
from wardpost.sources.service import ServiceConfig, call_service
from wardpost.sources.store import Store
from wardpost.sources.workspace import discarding_intermediates, materialize

_PLANNED_CALLS = "planned_calls"


def fetch_accounts(
    store: Store, service: ServiceConfig, performer: str, context: RunContext
) -> DataFrame:
    """Call the service for each pending task, append the responses to `account_documents` and return them.

    The client receives a facility code and a JSON body. A failed call is recorded in its row's
    `call_error`. The calls and their batch assignments are persisted when the run first starts, so a
    restart repeats at most the batch that was in progress.
    """
    plan_batch = context.batch("fetch")
    if not store.has_batch(plan_batch):
        indexed_calls = assign_ids(
            build_pending_calls(store.read("worklist"), performer),
            ["worklist_id"],
            "call_no",
            after=-1,
        )
        index = col("call_no")
        batch_size = service.calls_per_wave
        call_plan = indexed_calls.withColumns(
            {"wave": floor(index / batch_size), "call_no": index % batch_size + 1}
        )
        store.commit(plan_batch, replace={_PLANNED_CALLS: call_plan})

    planned_calls = store.read_batch(plan_batch, _PLANNED_CALLS)
    last_batch_no = planned_calls.agg(F.max("wave")).first()[0] or 0
    for batch_no in range(last_batch_no + 1):
        if not store.has_batch(batch := f"{plan_batch} {batch_no}"):
            markers = [
                marker
                for marker, target in ((RUN_STARTED, 0), (RUN_ENDED, last_batch_no))
                if batch_no == target
            ]
            log = StepLog(store, context, INGEST, plan_batch, markers)
            calls = planned_calls.filter(col("wave") == batch_no).withColumn(
                "run_id", lit(context.run_id)
            )
            _fetch_batch(store, batch, calls, service, log)
    return (
        store.read("account_documents", annotated=True)
        .filter(col("run_id") == context.run_id)
        .drop("run_id")
    )


@discarding_intermediates()
def _fetch_batch(
    store: Store, batch: str, calls: DataFrame, service: ServiceConfig, log: StepLog
) -> None:
    with meanwhile(
        store.spark,
        lambda: store.highest_id("account_documents", "doc_id"),
        log.last_id,
    ):
        responses = materialize(
            call_service(calls, service, ["facility_code", "body"]), "responses"
        )
    documents = responses.withColumn(
        "doc_id", col("call_no") + store.highest_id("account_documents", "doc_id")
    )
    outcome = (
        when(isnotnull("call_error"), CALL_FAILED)
        .when(has_text("payload"), "answered")
        .otherwise(EMPTY)
    )
    outcomes = responses.withColumns({"outcome": outcome, "cause": col("call_error")})
    log_lines = call_log_lines(col("sent_at"), col("received_at"))
    output_tables = {
        "account_documents": documents.select(
            "run_id", "worklist_id", *schemas.ACCOUNT_DOCUMENTS.names
        ),
        RUN_LOG: log.events(
            outcomes, "task", "worklist_id", lambda _: log_lines, rank="call_no"
        ),
    }
    store.commit(batch, append=output_tables)
