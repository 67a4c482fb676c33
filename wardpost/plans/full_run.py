"""End-to-end pipeline: ingestion, fulfilment and the status feed."""

from pyspark.sql import DataFrame

from wardpost.plans.fulfilment.forms import FormTables
from wardpost.plans.fulfilment.run import fulfil
from wardpost.plans.intake.run import ingest
from wardpost.plans.workqueue.feed import publish_feed
from wardpost.settings import FulfilmentSettings, IngestionSettings, RunContext
from wardpost.sources.store import Store


def run_everything(
    store: Store,
    worklist_documents: DataFrame,
    account_documents: DataFrame,
    forms: FormTables,
    ingestion: IngestionSettings,
    fulfilment: FulfilmentSettings,
    context: RunContext,
    with_files: bool = False,
) -> DataFrame:
    """Ingest the documents, fulfil the requests, then publish and return the status feed.

    Restarting with the same run id is idempotent: committed phases are skipped, so nothing is
    loaded or mailed twice and the resulting feed is the same.
    """
    ingest(store, worklist_documents, account_documents, ingestion, context)
    fulfil(store, forms, fulfilment, context, with_files)
    return publish_feed(store, context)
