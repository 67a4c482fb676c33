"""Monitor the log for workers that stopped mid-run and may have left stale locks.

The state is one row of maximum values per worker, so late or duplicate events cannot corrupt it.
It stays small in Spark's state store without a watermark, and each batch writes only the workers
that have events in that batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardpost.plans.monitoring.events import is_error
from wardpost.plans.run_log import RUN_ENDED, RUN_STARTED
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store
from wardpost.streaming.feeds import process_available_batches

_WORKER_KEY_COLUMNS = ("host_name", "process_name")


def _aggregate_latest_activity(signs: DataFrame) -> DataFrame:
    return signs.groupBy(*_WORKER_KEY_COLUMNS).agg(
        *(
            F.max(name).alias(name)
            for name in signs.columns
            if name not in _WORKER_KEY_COLUMNS
        )
    )


_WORKER_ACTIVITY = MergedTable("worker_signs", _aggregate_latest_activity)


def update_worker_health(events: DataFrame, store: Store) -> None:
    """Incrementally update the state behind `read_worker_health` from newly arrived events."""
    activity = events.select(
        *_WORKER_KEY_COLUMNS,
        struct("logged_at", "event_id", "message").alias("last_event"),
        when(col("message") == RUN_STARTED, col("logged_at")).alias("last_started_at"),
        when(is_error(), col("logged_at")).alias("last_error_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _WORKER_ACTIVITY.merge(store, batch_id, batch_df)

    process_available_batches(
        _aggregate_latest_activity(activity),
        store,
        _WORKER_ACTIVITY.name,
        process_batch,
        aggregated=True,
    )


def read_worker_health(store: Store, active_since: datetime) -> DataFrame:
    """Return each worker's latest activity and its `state`.

    A worker is 'idle' if its last event ended a run. Otherwise it is 'running' if it has logged since
    `active_since`, and 'stalled' if not.
    """
    state = (
        when(col("last_message") == RUN_ENDED, "idle")
        .when(col("last_seen_at") >= lit(active_since), "running")
        .otherwise("stalled")
    )
    last_event_columns = [
        col("last_event.logged_at").alias("last_seen_at"),
        col("last_event.message").alias("last_message"),
    ]
    return (
        _WORKER_ACTIVITY.read(store)
        .select(
            *_WORKER_KEY_COLUMNS,
            *last_event_columns,
            "last_started_at",
            "last_error_at",
        )
        .withColumn("state", state)
    )
