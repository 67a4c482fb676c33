"""Apply stage and status update commands to requests. Commands may arrive late or be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, struct, when

from wardpost.operators.joins import lookup_join
from wardpost.operators.ordered import (
    lead_value,
    plan_ordered_groups,
    previous,
    row_number,
)
from wardpost.settings import RunContext
from wardpost.sources.store import Store

# Values of target_field; each sets the column '<field>_code'.
FIELDS = ("stage", "status")


def sets_field(*fields: str) -> Column:
    """Return a predicate for commands that target one of `fields` and have non-null `req_id` and `new_code`."""
    return (
        col("target_field").isin(*fields) & isnotnull("req_id") & isnotnull("new_code")
    )


def commands_by_field(updates: DataFrame) -> DataFrame:
    """Return each valid command as its `req_id` and a struct in the `stage` or `status` column."""
    command = struct("issued_at", "update_id", "new_code")
    field_cols = [
        when(col("target_field") == field, command).alias(field) for field in FIELDS
    ]
    return updates.filter(sets_field(*FIELDS)).select("req_id", *field_cols)


def latest_commands(commands: DataFrame) -> DataFrame:
    """Aggregate `commands_by_field` output to the latest command per request and field, by timestamp then ID."""
    return commands.groupBy("req_id").agg(
        *(F.max(field).alias(field) for field in FIELDS)
    )


def apply_commands(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Update stage and status codes from `latest_commands`. Any transition is allowed; locks are unchanged.

    Adds a `changed` flag and the timestamps of the applied commands, `stage_set_at` and `status_set_at`.
    """
    codes = {
        f"{field}_code": coalesce(f"{field}.new_code", f"{field}_code")
        for field in FIELDS
    }
    timestamps = {f"{field}_set_at": col(f"{field}.issued_at") for field in FIELDS}
    changed = array(*codes.values()) != array(*codes)
    return (
        requests.join(latest, "req_id", "left")
        .withColumns({**codes, **timestamps, "changed": changed})
        .drop(*FIELDS)
    )


def update_requests(store: Store, updates: DataFrame, context: RunContext) -> DataFrame:
    """Apply all commands to the stored requests, then commit and return the `apply_commands` output."""
    batch = context.batch("updates")
    latest = latest_commands(commands_by_field(updates))
    store.commit(
        batch, replace={"requests": apply_commands(store.read("requests"), latest)}
    )
    return store.read_batch(batch, "requests")


def build_status_history(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per status transition, using each request's stored status as the initial state."""
    status_updates = updates.filter(sets_field("status")).select(
        "req_id", "issued_at", "update_id", "new_code"
    )
    window_plan = plan_ordered_groups(
        status_updates, ["req_id"], ["issued_at", "update_id"]
    )
    commands = lookup_join(
        status_updates.distinct(),
        requests.select("req_id", "status_code"),
        ["req_id"],
        "inner",
        ["update_id"],
    )
    changes = (
        window_plan.scan(commands, last_code=previous("new_code"))
        .withColumn("from_status", coalesce("last_code", "status_code"))
        .filter(~col("from_status").eqNullSafe(col("new_code")))
    )
    return window_plan.scan(
        changes, change_no=row_number(), valid_to=lead_value("issued_at")
    ).select(
        "req_id",
        col("change_no").cast("int"),
        "from_status",
        col("new_code").alias("to_status"),
        col("issued_at").alias("valid_from"),
        "valid_to",
    )
