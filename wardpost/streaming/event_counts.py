"""Hourly counts of log events, warnings and errors per process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from wardpost.functions.times import utc_hour
from wardpost.plans.monitoring.events import is_error
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store
from wardpost.streaming.feeds import process_available_batches, first_deliveries

_SEEN_EVENTS_TABLE = "seen_events"


def add_up_hours(counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per process and hour."""
    return counts.groupBy("process_name", "hour_start").agg(
        *(
            F.sum(column).alias(column)
            for column in ("event_count", "warning_count", "error_count")
        ),
        F.max("last_error_at").alias("last_error_at"),
    )


HOURLY_COUNTS = MergedTable("hourly_event_counts", add_up_hours)


def update_hourly_counts(events: DataFrame, store: Store) -> None:
    """Merge new events into `HOURLY_COUNTS`, counting each exactly once despite late or duplicate delivery."""
    counts_df = events.select(
        "event_id",
        "process_name",
        utc_hour("logged_at").alias("hour_start"),
        lit(1).alias("event_count"),
        upper("log_level").eqNullSafe("WARN").cast("int").alias("warning_count"),
        is_error().cast("int").alias("error_count"),
        when(is_error(), col("logged_at")).alias("last_error_at"),
    )

    def commit_batch(batch_df: DataFrame, batch: str) -> None:
        new_df = first_deliveries(
            batch_df, store, _SEEN_EVENTS_TABLE, "event_id", rare_repeats=False
        )
        event_ids_df = new_df.select("event_id").sortWithinPartitions("event_id")
        HOURLY_COUNTS.merge(
            store,
            batch,
            new_df.drop("event_id"),
            also_append={_SEEN_EVENTS_TABLE: event_ids_df},
        )

    process_available_batches(counts_df, store, "event_counts", commit_batch)
