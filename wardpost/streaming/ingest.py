"""Ingest documents as they land. Each document ID is loaded exactly once despite late or duplicate delivery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, zeroifnull

from wardpost.plans.intake.accounts import account_additions, stage_account_documents
from wardpost.plans.intake.documents import PROCESSED_DOCUMENT_TABLES
from wardpost.plans.intake.worklists import stage_worklist_documents, worklist_additions
from wardpost.sources.store import Store, Tables
from wardpost.streaming.feeds import process_available_batches, first_deliveries

_ROW_COUNTS = {
    "summary": "summary_rows",
    "charges": "charge_rows",
    "payments": "payment_rows",
    "adjustments": "adjustment_rows",
}


def ingest_worklist_stream(documents: DataFrame, store: Store, host: str) -> None:
    """Append tasks from new worklist documents and quarantine the rejected ones."""
    _ingest(
        documents,
        store,
        host,
        "worklist_documents",
        stage_worklist_documents,
        worklist_additions,
    )


def ingest_account_stream(
    documents: DataFrame, store: Store, host: str, with_financials: bool = True
) -> None:
    """Atomically append new account documents to the requests and financial tables."""
    stage_documents = partial(stage_account_documents, with_financials=with_financials)
    _ingest(
        documents, store, host, "account_documents", stage_documents, account_additions
    )


def requests_with_row_counts(store: Store) -> DataFrame:
    """Return each stored request with its source document and its row count in each financial table."""
    requests = store.read("requests", annotated=True)
    joined_df = requests
    for table, column in _ROW_COUNTS.items():
        joined_df = joined_df.join(
            store.read(table).groupBy("req_id").agg(count("*").alias(column)),
            "req_id",
            "left",
        )
    return joined_df.select(
        *requests.columns,
        *(zeroifnull(column).alias(column) for column in _ROW_COUNTS.values())
    )


def _ingest(
    documents: DataFrame,
    store: Store,
    host: str,
    source_table: str,
    stage_documents: Callable[[DataFrame], DataFrame],
    build_additions: Callable[[Store, DataFrame, str], Tables],
) -> None:
    seen_table = PROCESSED_DOCUMENT_TABLES[source_table]

    def commit_batch(batch_df: DataFrame, batch: str) -> None:
        new_df = first_deliveries(
            stage_documents(batch_df), store, seen_table, "doc_id"
        )
        store.commit(
            batch,
            append={
                **build_additions(store, new_df, host),
                seen_table: new_df.select("doc_id"),
            },
        )

    process_available_batches(
        documents.select("doc_id", "received_at", "payload"),
        store,
        source_table,
        commit_batch,
    )
