"""Backlog reports: request ageing, daily backlog size and completion times."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    stack,
    struct,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)

from wardpost import schemas
from wardpost.functions.text import canonical
from wardpost.functions.times import utc_date, utc_midnight
from wardpost.operators.quantiles import exact_percentiles
from wardpost.plans.states import is_pending
from wardpost.plans.workqueue.updates import sets_field
from wardpost.sources.workspace import materialize


def compute_backlog_ageing(
    requests: DataFrame, facility_map: DataFrame, today: date
) -> DataFrame:
    """Count pending and in-review requests per facility by age bucket, with the exact median age in days.

    Requests are pre-aggregated, so the window processes only one row per facility and day.
    """
    age, count = col("age"), col("count")
    age_counts = (
        requests.filter(col("status_code").isin(schemas.PENDING, schemas.IN_REVIEW))
        .groupBy(
            canonical("facility_code").alias("facility_code"),
            datediff(lit(today), "req_date").alias("age"),
        )
        .count()
    )
    facility_window = Window.partitionBy("facility_code")
    dated_count = F.sum(when(age.isNotNull(), count))
    age_buckets = {
        "up_to_7": age <= 7,
        "up_to_30": age.between(8, 30),
        "up_to_90": age.between(31, 90),
        "over_90": age > 90,
        "undated": age.isNull(),
    }
    report = (
        age_counts.withColumn(
            "past_middle",
            dated_count.over(facility_window.orderBy("age")) * 2
            >= dated_count.over(facility_window),
        )
        .groupBy("facility_code")
        .agg(
            F.sum(count).alias("open_requests"),
            *(
                F.sum(when(in_bucket, count).otherwise(0)).alias(name)
                for name, in_bucket in age_buckets.items()
            ),
            F.min(when(col("past_middle"), age)).alias("median_age"),
            F.max(age).alias("max_age"),
        )
    )
    hospital_names = facility_map.groupBy(
        canonical("facility_code").alias("facility_code")
    ).agg(min_by("hospital_name", "map_id").alias("hospital_name"))
    return report.join(hospital_names, "facility_code", "left").select(
        "facility_code", "hospital_name", *report.columns[1:]
    )


def compute_daily_backlog(
    requests: DataFrame, updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count pending requests opened, closed and still open per facility and day, including days with no activity.

    The close date is that of the first dismiss or complete command, clamped to no earlier than the open date.
    """
    close_dates = (
        updates.filter(
            sets_field("status")
            & col("new_code").isin(schemas.DISMISSED, schemas.COMPLETED)
        )
        .groupBy("req_id")
        .agg(utc_date(F.min("issued_at")).alias("closed_on"))
    )
    closed_on = when(isnotnull("closed_on"), greatest("closed_on", "req_date"))
    one, zero = lit(1), lit(0)
    events = (
        _filter_dated_pending(requests)
        .join(close_dates, "req_id", "left")
        .select(
            canonical("facility_code").alias("facility_code"),
            stack(lit(2), "req_date", one, zero, closed_on, zero, one).alias(
                "day", "opened", "closed"
            ),
        )
        .filter(isnotnull("day"))
    )
    # Clamp events outside the reporting period to the day before or the day after it.
    day_before = lit(first_day - timedelta(days=1))
    day_after = lit(last_day + timedelta(days=1))
    counts_by_facility = (
        events.groupBy(
            "facility_code", least(greatest("day", day_before), day_after).alias("day")
        )
        .agg(
            struct(
                F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
            ).alias("moves")
        )
        .groupBy("facility_code")
        .agg(map_from_entries(collect_list(struct("day", "moves"))).alias("by_day"))
    )
    day_counts = try_element_at("by_day", "backlog_date")
    cumulative_window = Window.partitionBy("facility_code").orderBy("backlog_date")
    return (
        counts_by_facility.withColumn(
            "backlog_date", explode(sequence(day_before, lit(last_day)))
        )
        .select(
            "facility_code",
            "backlog_date",
            *(
                zeroifnull(day_counts[name]).alias(name)
                for name in ("opened", "closed")
            ),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .filter(col("backlog_date") > day_before)
    )


def compute_completion_times(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute exact percentiles of load-to-completion time in seconds, per facility and request type.

    A pending request is completed by its first completion command issued on or after its load date.
    """
    # Only the earliest completion per request and day is needed, which limits join fan-out for heavily updated requests.
    completions = (
        updates.filter(sets_field("status") & (col("new_code") == schemas.COMPLETED))
        .groupBy("req_id", utc_date("issued_at"))
        .agg(F.min("issued_at").alias("issued_at"))
    )
    seconds = unix_seconds("issued_at") - unix_seconds(utc_midnight("req_date"))
    group_keys = ["facility_code", "request_type"]
    durations = (
        _filter_dated_pending(requests)
        .join(completions, "req_id", "left")
        .groupBy("req_id", *(canonical(key).alias(key) for key in group_keys))
        .agg(F.min(when(seconds >= 0, seconds)).alias("seconds"))
    )
    histogram = materialize(
        durations.groupBy(*group_keys, "seconds").count(), "durations"
    )
    percentiles = exact_percentiles(
        histogram,
        group_keys,
        "seconds",
        "count",
        median_seconds=50,
        p90_seconds=90,
        max_seconds=100,
    )
    return percentiles.withColumnsRenamed(
        {"total": "request_count", "known": "completed"}
    )


def _filter_dated_pending(requests: DataFrame) -> DataFrame:
    return requests.filter(is_pending() & isnotnull("req_date"))
