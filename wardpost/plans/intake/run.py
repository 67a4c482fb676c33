"""Ingestion pipeline: load the worklists, then the accounts for all pending tasks."""

from pyspark.sql import DataFrame

from wardpost.plans.intake.checkout import check_out_pending
from wardpost.plans.intake.worklists import load_worklist
from wardpost.plans.run_log import RUN_ENDED, RUN_STARTED
from wardpost.plans.workqueue.tasks import filter_by_request_types
from wardpost.settings import IngestionSettings, RunContext
from wardpost.sources.store import Store


def ingest(
    store: Store,
    worklist_documents: DataFrame,
    account_documents: DataFrame,
    settings: IngestionSettings,
    context: RunContext,
) -> DataFrame:
    """Load the worklists of the configured request types and check out every pending task.

    Returns one row per pending task, with its outcome and the state of the request created for it.
    Each of the two phases is a single commit, so restarting with the same run ID is idempotent.
    """
    load_worklist(
        store,
        filter_by_request_types(worklist_documents, settings.request_type_list),
        context,
        [RUN_STARTED],
    )
    checkouts = check_out_pending(
        store, account_documents, context, settings.with_financials, [RUN_ENDED]
    )
    requests = store.read_batch(context.batch("checkout"), "requests").select(
        "req_id", "status_code", "validation_msg"
    )
    # Tasks without a request bypass the join to avoid skew: their null keys would all hash to one partition.
    with_request = checkouts.join(requests, "req_id")
    without_request = checkouts.filter(checkouts["req_id"].isNull())
    return with_request.unionByName(without_request, allowMissingColumns=True).select(
        "worklist_id", "doc_id", "outcome", "req_id", "status_code", "validation_msg"
    )
