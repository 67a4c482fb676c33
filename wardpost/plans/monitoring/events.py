"""Sequence analysis of worker log events. Redelivered events are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    regexp_replace,
    split,
    struct,
    substring_index,
    unix_micros,
    upper,
    when,
)

from wardpost.functions.columns import holds
from wardpost.operators.ordered import (
    lead_value,
    preceding_max,
    plan_ordered_groups,
    previous,
)
from wardpost.plans.run_log import RUN_ENDED, RUN_STARTED

_WORKER_KEY = ("host_name", "process_name")
_ORDER_COLUMNS = ("logged_at", "event_id")
_FAILURE_MARKER = " failed for "
_CHECKOUT_MESSAGE_PATTERN = (
    r"\ACheckout (sent|answered|failed) for task [0-9]+ at [A-Za-z0-9]+\z"
)


def is_error() -> Column:
    """Return whether the event's log level is ERROR or FATAL (case-insensitive)."""
    return holds(upper("log_level").isin("ERROR", "FATAL"))


def runs(events: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Sessionize each worker's log into runs, splitting on start/end markers and inactivity gaps."""
    flagged = events.select(
        *_WORKER_KEY,
        *_ORDER_COLUMNS,
        col("message").eqNullSafe(RUN_STARTED).alias("starts"),
        col("message").eqNullSafe(RUN_ENDED).alias("ends"),
        is_error().alias("is_error"),
    )
    worker_groups = plan_ordered_groups(flagged, _WORKER_KEY, _ORDER_COLUMNS)
    gap_micros = unix_micros("logged_at") - unix_micros("before.logged_at")
    is_new_run = (
        isnull("before")
        | col("starts")
        | col("before.ends")
        | (gap_micros > max_gap_minutes * 60_000_000)
    )
    with_boundaries = worker_groups.scan(
        flagged.distinct(), before=previous(struct("logged_at", "ends"))
    )
    with_boundaries = with_boundaries.withColumn(
        "opening", when(is_new_run, struct(*_ORDER_COLUMNS))
    )
    return (
        worker_groups.scan(with_boundaries, last_opening=preceding_max("opening"))
        .groupBy(
            coalesce("opening", "last_opening")["event_id"].alias("first_event_id"),
            *_WORKER_KEY,
        )
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("event_count"),
            count_if("is_error").alias("error_count"),
            # A start marker can only be a run's first event, and an end marker only its last.
            bool_or("starts").alias("has_start"),
            bool_or("ends").alias("has_end"),
        )
    )


def count_failure_causes(events: DataFrame) -> DataFrame:
    """Count the logged failures per process, step and cause.

    The cause is the message of the worker's next event, provided that event is an error and not
    another failure. Numbers in the cause are masked as '#'.
    """
    error_text = when(upper("log_level") == "ERROR", col("message"))
    lines = events.select(*_WORKER_KEY, *_ORDER_COLUMNS, error_text.alias("error"))
    with_next_error = plan_ordered_groups(lines, _WORKER_KEY, _ORDER_COLUMNS).scan(
        lines.distinct(), next_error=lead_value("error")
    )
    cause = when(
        ~col("next_error").contains(_FAILURE_MARKER),
        regexp_replace("next_error", "[0-9]+", "#"),
    )
    return (
        with_next_error.filter(col("error").contains(_FAILURE_MARKER))
        .groupBy(
            "process_name",
            substring_index("error", _FAILURE_MARKER, 1).alias("step"),
            cause.alias("cause"),
        )
        .agg(
            count("*").alias("failures"),
            count_distinct("host_name").alias("host_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def compute_service_latency(events: DataFrame) -> DataFrame:
    """Return answered, failed and lost checkout call counts and response latency per facility."""
    tokens = split("message", " ")
    checkout_events = events.filter(
        col("message").startswith("Checkout ")
        & col("message").rlike(_CHECKOUT_MESSAGE_PATTERN)
    ).select(
        *_WORKER_KEY,
        *_ORDER_COLUMNS,
        tokens[1].alias("verb"),
        tokens[4].alias("task"),
        tokens[6].alias("facility"),
    )
    task_groups = plan_ordered_groups(
        checkout_events, ["task", "facility", *_WORKER_KEY], _ORDER_COLUMNS
    )
    calls = task_groups.scan(
        checkout_events.distinct(), reply=lead_value(struct("verb", "logged_at"))
    )
    is_answered = col("reply.verb").eqNullSafe("answered")
    is_failed = col("reply.verb").eqNullSafe("failed")
    latency_micros = when(
        is_answered, unix_micros("reply.logged_at") - unix_micros("logged_at")
    )
    return (
        calls.filter(col("verb") == "sent")
        .groupBy(upper("facility").alias("facility_code"))
        .agg(
            count("*").alias("calls"),
            count_if(is_answered).alias("answered"),
            count_if(is_failed).alias("failed"),
            count_if(~is_answered & ~is_failed).alias("lost"),
            (avg(latency_micros) / 1000).alias("mean_ms"),
            (F.max(latency_micros) / 1000).alias("max_ms"),
        )
    )
