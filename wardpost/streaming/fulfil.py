"""Fulfil requests as they enter the queue."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from wardpost.functions.columns import holds
from wardpost.operators.joins import lookup_join
from wardpost.plans.fulfilment.delivery import find_new_collisions
from wardpost.plans.fulfilment.forms import FormTables
from wardpost.plans.fulfilment.run import MANIFEST, process_requests
from wardpost.plans.states import is_claimable
from wardpost.settings import FulfilmentSettings, RunContext
from wardpost.sources.store import Store
from wardpost.sources.workspace import discarding_intermediates, materialize
from wardpost.streaming.feeds import process_available_batches, first_deliveries


def fulfil_stream(
    requests: DataFrame,
    store: Store,
    forms: FormTables,
    settings: FulfilmentSettings,
    context: RunContext,
) -> None:
    """Process each new, unclaimed pending request once, and store all new requests in their resulting state.

    Each batch's mail records, manifest, reports and requests are committed atomically. Once the queue
    is drained, file name collisions across batches are also flagged.
    """

    def commit_batch(batch_df: DataFrame, batch: str) -> None:
        new_df = first_deliveries(batch_df, store, "requests", "req_id")
        additions = process_requests(
            store, new_df.filter(is_claimable()), forms, settings, context
        )
        additions["requests"] = additions["requests"].unionByName(
            new_df.filter(~holds(is_claimable()))
        )
        store.commit(batch, append=additions)

    process_available_batches(requests, store, "fulfil", commit_batch)
    _finalize_manifest(store)


@discarding_intermediates()
def _finalize_manifest(store: Store) -> None:
    manifest_df = store.read(MANIFEST)
    collisions_df = materialize(
        find_new_collisions(manifest_df).withColumn("missed", lit(True)), "collisions"
    )
    if not collisions_df.isEmpty():
        flagged_df = lookup_join(
            manifest_df, collisions_df, ["req_id", "kind"], "left", spread_by=["source"]
        )
        finalized_df = flagged_df.withColumn(
            "collides", coalesce("missed", "collides")
        ).drop("missed")
        store.commit(
            f"stream fulfil/manifest {uuid.uuid4()}", replace={MANIFEST: finalized_df}
        )
