"""Lifecycle states of tasks and requests, expressed as column predicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardpost import schemas
from wardpost.functions.columns import state_code
from wardpost.functions.times import utc_date


def is_pending() -> Column:
    """Check whether the row is pending, regardless of its lock state."""
    return col("status_code") == schemas.PENDING


def is_claimable() -> Column:
    """Check whether the row is pending and unlocked, so a worker can claim it."""
    return is_pending() & (col("lock_flag") == schemas.FREE)


def is_claimed() -> Column:
    """Check whether the row is pending and locked by a worker, which may no longer be running."""
    return is_pending() & (col("lock_flag") == schemas.LOCKED)


def is_settled() -> Column:
    """Check whether the row has a non-null status other than pending."""
    return col("status_code") != schemas.PENDING


def add_initial_state(df: DataFrame, host: str) -> DataFrame:
    """Add the load date, loading host and initial state columns to newly loaded rows."""
    null_message = lit(None).cast("string")
    return df.withColumns(
        {
            "req_date": utc_date("received_at"),
            "status_code": state_code(schemas.PENDING),
            "stage_code": state_code(schemas.NEW),
            "lock_flag": state_code(schemas.FREE),
            "validation_msg": null_message,
            "user_name": lit(host),
            "exception_msg": null_message,
        }
    )
