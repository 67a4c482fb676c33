"""Audits of the fulfilment attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from wardpost import schemas
from wardpost.functions.times import utc_date
from wardpost.operators.ordered import preceding_max, plan_ordered_groups, preceding_sum


def compute_failure_rates(attempts: DataFrame) -> DataFrame:
    """Return daily attempt counts by first failed step, with a rolling 7-day failure rate."""
    result = when(isnull("ended_at"), "unfinished")
    for step in schemas.ATTEMPT_STEPS:
        result = result.when(isnotnull(f"{step}_error"), f"{step}_failures")
    result_names = [
        "passed",
        "unfinished",
        *(f"{step}_failures" for step in schemas.ATTEMPT_STEPS),
    ]
    daily_counts = attempts.groupBy(
        utc_date("started_at").alias("day"), result.otherwise("passed").alias("result")
    ).count()

    # Replicate each day's counts into the seven rolling windows that contain that day.
    windowed_counts = daily_counts.withColumn(
        "attempt_date", explode(sequence("day", date_add("day", 6)))
    )
    is_same_day, result = col("day") == col("attempt_date"), col("result")

    def count_attempts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_failed = ~result.isin("passed", "unfinished")
    is_finished = result != "unfinished"
    return (
        windowed_counts.groupBy("attempt_date")
        .agg(
            count_attempts_if(is_same_day).alias("attempts"),
            *(
                count_attempts_if(is_same_day & (result == name)).alias(name)
                for name in result_names
            ),
            try_divide(
                count_attempts_if(is_failed), count_attempts_if(is_finished)
            ).alias("week_failure_rate"),
        )
        .filter(col("attempts") > 0)
    )


def find_overlapping_attempts(attempts: DataFrame) -> DataFrame:
    """Return attempts that start while earlier attempts for the same request are still `running`.

    Uses a sweep line to avoid a self-join. Each request's start and end events are sorted by time,
    with ends first on ties, and `running` is the number of preceding starts minus preceding ends.
    An attempt with no end time never counts as running.
    """
    has_duration = col("ended_at") > col("started_at")
    intervals = attempts.select(
        "attempt_id", "req_id", "host_name", "started_at", "ended_at"
    )
    start_flags = when(has_duration, array(lit(True), lit(False))).otherwise(
        array(lit(True))
    )
    is_start = col("is_start")
    endpoints = intervals.withColumn("is_start", explode(start_flags)).withColumn(
        "moment", when(is_start, col("started_at")).otherwise(col("ended_at"))
    )
    with_concurrency = plan_ordered_groups(
        endpoints, ["req_id"], ["moment", "is_start", "attempt_id"]
    ).scan(
        endpoints,
        running=preceding_sum(when(~is_start, -1).when(has_duration, 1)),
        busy_until=preceding_max("ended_at"),
    )
    return with_concurrency.filter(is_start & (col("running") > 0)).select(
        "attempt_id", "req_id", "host_name", "started_at", "running", "busy_until"
    )


def find_state_conflicts(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    """Reconcile attempts against stored statuses, returning one row per request and `finding`.

    A finished attempt counts as delivered if no step before the status update failed. A request
    that is delivered but still pending would be sent again when the queue is next resumed.
    """
    is_delivered = (
        isnotnull("ended_at") & coalesce(*schemas.ATTEMPT_ERRORS[:-1]).isNull()
    )
    attempt_stats = attempts.groupBy("req_id").agg(
        count("*").alias("attempts"),
        count_if(is_delivered).alias("deliveries"),
        F.max(when(is_delivered, col("ended_at"))).alias("last_delivered_at"),
    )
    deliveries = col("deliveries")
    status = col("status_code")
    conflict_rules = {
        "unknown_request": isnull("is_stored"),
        "delivered_again": deliveries > 1,
        "delivered_but_pending": (deliveries > 0) & (status == schemas.PENDING),
        "delivered_but_dismissed": (deliveries > 0) & (status == schemas.DISMISSED),
        "completed_without_delivery": (deliveries == 0) & (status == schemas.COMPLETED),
    }
    findings = array_compact(
        array(
            *(when(condition, finding) for finding, condition in conflict_rules.items())
        )
    )
    return (
        requests.select("req_id", "status_code", lit(True).alias("is_stored"))
        .join(attempt_stats, "req_id", "full")
        .fillna(0, ["attempts", "deliveries"])
        .select(
            "req_id",
            explode(findings).alias("finding"),
            "status_code",
            *attempt_stats.columns[1:],
        )
    )
