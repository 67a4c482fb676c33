"""Duplicate request detection and repeat mail suppression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardpost import schemas
from wardpost.functions.columns import holds
from wardpost.functions.text import normalize_code_or_null
from wardpost.operators.joins import lookup_join
from wardpost.operators.ordered import (
    preceding_max,
    preceding_min,
    plan_ordered_groups,
    previous,
    row_number,
)


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Return every dated request after the first for the same facility, account and request type."""
    keys = ["account_number", "facility_code", "request_type"]
    is_completed = holds(col("status_code") == schemas.COMPLETED).alias("completed")
    keyed = requests.select(
        *_normalize_keys(keys), "req_date", "req_id", is_completed
    ).dropna()
    request = struct("req_date", "req_id")
    history = plan_ordered_groups(keyed, keys, ["req_date", "req_id"]).scan(
        keyed,
        repeat_no=row_number(),
        first=preceding_min(request),
        previous=previous(request),
        after_completed=preceding_max("completed"),
    )
    return history.filter(col("repeat_no") > 1).select(
        "req_id",
        "repeat_no",
        col("first.req_id").alias("first_req_id"),
        col("previous.req_id").alias("previous_req_id"),
        datediff("req_date", "previous.req_date").alias("days_since_previous"),
        "after_completed",
    )


def group_into_mailings(requests: DataFrame) -> DataFrame:
    """Group requests into one mailing per patient and facility, with the lowest id as the lead request.

    A request with a missing facility code or MRN gets its own mailing.
    """
    facility = normalize_code_or_null("facility_code")
    mrn = normalize_code_or_null("mrn")
    fallback_key = when(facility.isNull() | mrn.isNull(), col("req_id"))
    lead_request = struct(
        col("req_id").alias("lead_req_id"),
        "facility_code",
        "mrn",
        "account_number",
        "patient_name",
    )
    return (
        requests.groupBy(mrn, facility, fallback_key)
        .agg(
            min_by(lead_request, "req_id").alias("lead"),
            count("*").alias("request_count"),
            count_distinct(normalize_code_or_null("account_number")).alias(
                "account_count"
            ),
        )
        .select("lead.*", "request_count", "account_count")
    )


def apply_mail_suppression(requests: DataFrame, quiet_days: int) -> DataFrame:
    """Flag which requests to `send` so a patient gets each form at most once per `quiet_days`.

    A suppressed request is `covered_by` the last one sent and does not extend the suppression window,
    so the rule must be evaluated sequentially. Only the first request of a day can be sent, so the
    fold runs over a patient's distinct request dates and is bounded by date range, not request count.
    """
    keys = ["mrn", "facility_code", "request_type"]
    keyed = requests.select(*_normalize_keys(keys), "req_date", "req_id")

    def append_unless_suppressed(sent: Column, day: Column) -> Column:
        is_suppressed = (
            datediff(day["req_date"], try_element_at(sent, lit(-1))["req_date"])
            < quiet_days
        )
        return when(is_suppressed, sent).otherwise(array_append(sent, day))

    def attach_last_sent(day: Column) -> Column:
        last_sent = array_max(
            F.filter("sent", lambda request: request["req_date"] <= day["req_date"])
        )
        return struct(
            day["req_date"].alias("req_date"), last_sent["req_id"].alias("last_sent")
        )

    initial_sent = array().cast("array<struct<req_date: date, req_id: bigint>>")
    last_sent_by_date = (
        keyed.dropna()
        .groupBy(*keys, "req_date")
        .agg(F.min("req_id").alias("req_id"), count("*").alias("requests"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("req_date", "req_id"))).alias("days"),
            F.sum("requests").alias("all"),
        )
        .filter(col("all") > 1)
        .withColumn("sent", aggregate("days", initial_sent, append_unless_suppressed))
        .select(*keys, "sent", explode("days").alias("day"))
        .select(*keys, attach_last_sent(col("day")).alias("cover"))
        .select(*keys, "cover.*")
    )
    covered_by = nullif("last_sent", "req_id")
    return lookup_join(
        keyed, last_sent_by_date, [*keys, "req_date"], "left", spread_by=["req_id"]
    ).select(
        "req_id", covered_by.isNull().alias("send"), covered_by.alias("covered_by")
    )


def _normalize_keys(columns: list[str]) -> list[Column]:
    return [normalize_code_or_null(column).alias(column) for column in columns]
