"""Shared helpers for worklist and account documents. Each document is skipped, rejected or loaded as a whole."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, rtrim

from wardpost.operators.shredding import is_oversized, split_off_oversized
from wardpost.operators.sizing import (
    fits_broadcast,
    coalesce_if_small,
    repartition_if_small,
)
from wardpost.sources.workspace import materialize

# Document rejection reasons.
MALFORMED = "malformed"
MULTIPLE_ADDRESSES = "multiple_addresses"
TOO_WIDE = "too_wide"
BAD_VALUE = "bad_value"

# Maps each document table to the table of ids already processed by incremental loads.
PROCESSED_DOCUMENT_TABLES = {
    table: f"seen_{table}" for table in ("worklist_documents", "account_documents")
}


def filter_documents_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join the documents to a plain scan of `ids` on `doc_id`. A range filter avoids reading older payloads."""
    min_id, max_id = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_range = documents.filter(col("doc_id").between(min_id, max_id))
    doc_ids = ids.select("doc_id")
    return in_range.join(
        broadcast(doc_ids) if fits_broadcast(doc_ids) else doc_ids.distinct(),
        "doc_id",
        "left_semi",
    )


def drop_blank_documents(documents: DataFrame) -> DataFrame:
    """Drop documents with a null or blank payload. These are skipped, not rejected."""
    return repartition_if_small(documents.filter(rtrim("payload") != ""), "doc_id")


def stage_documents(documents: DataFrame, parse: Callable[..., DataFrame]) -> DataFrame:
    """Apply `parse` to the documents and materialize the result, scanning the source once.

    Documents that exceed the limits of Spark's parser are reparsed from the materialized rejected rows.
    """
    staged = coalesce_if_small(
        materialize(parse(documents, any_size=False), "documents")
    )
    parsed, oversized = split_off_oversized(
        staged, col("reason").eqNullSafe(MALFORMED) & is_oversized("payload")
    )
    if oversized is None:
        return parsed
    return parsed.unionByName(
        materialize(
            parse(oversized.select("doc_id", "received_at", "payload")), "documents"
        )
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that passed validation."""
    return parsed.filter(isnull("reason")).drop("reason", "payload")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that failed validation, with the columns needed to fix and resubmit them."""
    return parsed.filter(isnotnull("reason")).select(
        "doc_id", "received_at", "reason", "payload"
    )
