"""Claim requests for workers with exclusive locks, and release stale locks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, when

from wardpost import schemas
from wardpost.functions.columns import holds, state_code
from wardpost.operators.numbering import assign_ids
from wardpost.plans.states import is_claimable, is_claimed
from wardpost.settings import RunContext
from wardpost.sources.store import Store

BATCH_ASSIGNMENTS = "batch_assignments"


def lock(requests: DataFrame) -> DataFrame:
    """Mark the requests as locked by a worker."""
    return requests.withColumn("lock_flag", state_code(schemas.LOCKED))


def claim_next(store: Store, context: RunContext, count: int) -> DataFrame:
    """Lock the `count` claimable requests with the lowest ids and return them after the commit.

    Intended for a single worker's batch; use `claim_in_batches` to split the whole queue.
    """
    next_ids = (
        store.read("requests")
        .filter(is_claimable())
        .select("req_id")
        .orderBy("req_id")
        .limit(count)
    )
    last_id = next_ids.agg(F.max("req_id")).first()[0]
    return store.update(
        context.batch("claim"),
        "requests",
        is_claimable() & (col("req_id") <= last_id),
        lock,
    )


def assign_batches(requests: DataFrame, size: int) -> DataFrame:
    """Assign requests to batches of `size` in id order. Returns each request's 1-based `batch_no` and `slot_no`."""
    if size < 1:
        raise ValueError(f"a batch must hold at least one request, not {size}")
    index = col("index")
    return assign_ids(requests.select("req_id"), ["req_id"], "index", after=-1).select(
        "req_id",
        (floor(index / size) + 1).alias("batch_no"),
        (index % size + 1).cast("int").alias("slot_no"),
    )


def claim_in_batches(store: Store, context: RunContext, size: int) -> DataFrame:
    """Lock all claimable requests and write their batch assignments in the same commit."""
    batch = context.batch("claim all")
    if not store.has_batch(batch):
        claimable = store.read("requests").filter(is_claimable())
        store.commit(
            batch,
            remove={"requests": is_claimable()},
            append={
                "requests": lock(claimable),
                BATCH_ASSIGNMENTS: assign_batches(claimable, size),
            },
        )
    return store.read_batch(batch, BATCH_ASSIGNMENTS)


def unlock_idle(
    claimed: DataFrame, attempts: DataFrame, active_since: datetime
) -> DataFrame:
    """Unlock requests with no worker activity since `active_since`, and add attempt statistics.

    The stage is preserved so that an unlocked request resumes where it stopped.
    """
    attempt_stats = attempts.groupBy("req_id").agg(
        F.count("*").alias("attempts"),
        F.count(coalesce(*schemas.ATTEMPT_ERRORS)).alias("failed_attempts"),
        F.max(greatest("started_at", "ended_at")).alias("last_activity"),
    )
    is_active = holds(col("last_activity") >= lit(active_since))
    return (
        claimed.join(attempt_stats, "req_id", "left")
        .fillna(0, ["attempts", "failed_attempts"])
        .withColumn(
            "lock_flag",
            when(is_active, col("lock_flag")).otherwise(state_code(schemas.FREE)),
        )
    )


def release_locks(
    store: Store, attempts: DataFrame, context: RunContext, idle_timeout: timedelta
) -> DataFrame:
    """Release stale locks and commit the result. Returns all previously claimed requests, whether released or not."""
    active_since = context.clock - idle_timeout
    return store.update(
        context.batch("release"),
        "requests",
        is_claimed(),
        lambda claimed: unlock_idle(claimed, attempts, active_since),
    )
