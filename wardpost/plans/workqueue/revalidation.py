"""Revalidate stored requests against the dismissal rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from wardpost.plans.rules import validate_requests
from wardpost.plans.states import is_pending
from wardpost.settings import RunContext
from wardpost.sources.store import Store


def flag_billed(requests: DataFrame, charges: DataFrame) -> DataFrame:
    """Add a `has_charges` flag. Charge lines are deduplicated by `req_id` before the shuffle."""
    billed_ids = (
        charges.select("req_id").distinct().withColumn("has_charges", lit(True))
    )
    return requests.join(billed_ids, "req_id", "left").withColumn(
        "has_charges", isnotnull("has_charges")
    )


def find_unbilled_requests(requests: DataFrame, charges: DataFrame) -> DataFrame:
    """Return requests with no charge lines."""
    return (
        flag_billed(requests, charges).filter(~col("has_charges")).drop("has_charges")
    )


def validate_against_charges(requests: DataFrame, charges: DataFrame) -> DataFrame:
    """Apply the address, name and charges rules. Valid rows are left unchanged."""
    return validate_requests(flag_billed(requests, charges), col("has_charges")).drop(
        "has_charges"
    )


def revalidate_pending(
    store: Store, charges: DataFrame, context: RunContext
) -> DataFrame:
    """Revalidate all pending requests, including locked ones, commit the result and return those rows."""
    return store.update(
        context.batch("revalidate"),
        "requests",
        is_pending(),
        lambda df: validate_against_charges(df, charges),
    )
