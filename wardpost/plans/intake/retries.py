"""Retry scheduling for checkout calls that still have no usable response."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wardpost.functions.text import has_text
from wardpost.operators.joins import lookup_join
from wardpost.plans.intake.accounts import parse_account_documents
from wardpost.plans.intake.checkout import (
    CALL_COLUMNS,
    CALL_FAILED,
    CALL_KEY,
    EMPTY,
    KEY_BY_COLUMN,
    call_key,
)
from wardpost.sources.workspace import materialize


def plan_retries(
    responses: DataFrame, first_wait: timedelta, longest_wait: timedelta
) -> DataFrame:
    """Return one row per call whose latest response cannot be loaded, with its `cause` and `retry_at` time.

    Retries use exponential backoff: `failures` counts the responses since the call's last success,
    and the delay doubles with each. A quarantined document superseded by a valid one needs no
    repair and is excluded.
    """
    classified = materialize(_classify_responses(responses), "response-verdicts")
    arrival_order = struct("received_at", "doc_id")
    last_success = (
        classified.filter(isnull("cause"))
        .groupBy(*CALL_KEY)
        .agg(F.max(arrival_order).alias("last_good"))
    )
    failed = lookup_join(
        classified.filter(isnotnull("cause")),
        last_success,
        CALL_KEY,
        "left",
        spread_by=["doc_id"],
    )
    backoff_seconds = F.pow(2, col("failures") - 1) * first_wait.total_seconds()
    wait_seconds = least(backoff_seconds, lit(longest_wait.total_seconds())).cast(
        "long"
    )
    return (
        failed.filter(isnull("last_good") | (arrival_order > col("last_good")))
        .groupBy(*(col(KEY_BY_COLUMN[column]).alias(column) for column in CALL_COLUMNS))
        .agg(
            max_by("doc_id", arrival_order).alias("doc_id"),
            max_by("cause", arrival_order).alias("cause"),
            count("*").alias("failures"),
            F.min("received_at").alias("failing_since"),
            F.max("received_at").alias("last_failed_at"),
        )
        .withColumn(
            "retry_at",
            timestamp_micros(unix_micros("last_failed_at") + wait_seconds * 1_000_000),
        )
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response that has a complete call key with its failure `cause`, or null if it is valid."""
    keyed = responses.dropna(subset=list(CALL_COLUMNS)).select("*", *call_key())
    should_parse = isnull("call_error") & has_text("payload")
    parsed = parse_account_documents(keyed.filter(should_parse), keep=CALL_KEY)
    failure_cause = when(isnull("call_error"), EMPTY).otherwise(CALL_FAILED)
    response_columns = ("doc_id", "received_at", *CALL_KEY)
    return parsed.select(*response_columns, col("reason").alias("cause")).unionByName(
        keyed.filter(~should_parse).select(
            *response_columns, failure_cause.alias("cause")
        )
    )
