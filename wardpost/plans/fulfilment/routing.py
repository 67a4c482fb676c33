"""Routing and state transitions for claimed requests during a fulfilment run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from wardpost import schemas
from wardpost.functions.columns import holds, state_code
from wardpost.plans.fulfilment.forms import FormTables, with_form, with_template_check

# Values of `outcome`. Only FAIL and PASS are reported.
UNMAPPED = "unmapped"
SKIPPED = "skipped"
FAIL = "Fail"
PASS = "Pass"

TEMPLATE_MISSING = "Template file not found"


def route_requests(requests: DataFrame, forms: FormTables) -> DataFrame:
    """Lock the requests and add their form, their initial `outcome` and the `failure` reason for a Fail.

    A request without a valid facility is unmapped, one at an unknown stage is skipped, and one
    whose template is missing fails. The rest pass unless a later step fails them.
    """
    outcome = (
        when(isnull("doc_file_name"), UNMAPPED)
        .when(
            ~holds(col("stage_code").isin(schemas.NEW, schemas.MAIL_WRITTEN)), SKIPPED
        )
        .when(~col("has_template"), FAIL)
        .otherwise(PASS)
    )
    return (
        with_template_check(with_form(requests, forms.facility_map), forms.templates)
        .withColumns({"lock_flag": state_code(schemas.LOCKED), "outcome": outcome})
        .withColumn("failure", when(col("outcome") == FAIL, TEMPLATE_MISSING))
        .drop("has_template")
    )


def is_passing() -> Column:
    """Return whether the routed request's `outcome` is still Pass."""
    return col("outcome") == PASS


def needs_mail() -> Column:
    """Return whether the request is passing and has no mail record yet. Mail-written requests only need delivery."""
    return is_passing() & (col("stage_code") == schemas.NEW)


def mark_failed(routed: DataFrame, errors: DataFrame) -> DataFrame:
    """Mark requests as failed if they have an `error` in `errors`, which must have at most one row per request."""
    has_error = isnotnull("error")
    return (
        routed.join(
            errors.filter(has_error).select("req_id", "error"), "req_id", "left"
        )
        .withColumns(
            {
                "outcome": when(has_error, FAIL).otherwise(col("outcome")),
                "failure": coalesce("failure", "error"),
            }
        )
        .drop("error")
    )


def mark_mail_written(routed: DataFrame) -> DataFrame:
    """Advance the requests that needed mail to the mail-written stage and flag them with `mail_written`."""
    stage = when(needs_mail(), state_code(schemas.MAIL_WRITTEN)).otherwise(
        col("stage_code")
    )
    return routed.withColumns({"mail_written": needs_mail(), "stage_code": stage})


def mark_completed(routed: DataFrame) -> DataFrame:
    """Set the status to completed for requests that passed every step."""
    status = when(is_passing(), state_code(schemas.COMPLETED)).otherwise(
        col("status_code")
    )
    return routed.withColumn("status_code", status)
