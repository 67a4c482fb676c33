"""Maintain each request's current stage and status, handling late-arriving and duplicate commands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wardpost.plans.workqueue.updates import (
    apply_commands,
    commands_by_field,
    latest_commands,
)
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store
from wardpost.streaming.feeds import process_available_batches

LATEST_COMMANDS = MergedTable("latest_commands", latest_commands)


def upsert_latest_commands(updates: DataFrame, store: Store) -> None:
    """Upsert newly arrived commands into `LATEST_COMMANDS`. An older command never overwrites a newer one."""
    process_available_batches(
        commands_by_field(updates),
        store,
        "updates",
        lambda df, batch_id: LATEST_COMMANDS.merge(store, batch_id, df),
    )


def read_updated_request_states(store: Store) -> DataFrame:
    """Return the current stage and status, and when they were set, for each request with at least one command."""
    current_requests = apply_commands(
        store.read("requests"), LATEST_COMMANDS.read(store)
    )
    updated_requests = current_requests.filter(
        coalesce("stage_set_at", "status_set_at").isNotNull()
    )
    return updated_requests.select(
        "req_id", "stage_code", "stage_set_at", "status_code", "status_set_at"
    )
