"""Reconcile worklist tasks with their requests and publish statuses to the source system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, unix_date

from wardpost import schemas
from wardpost.functions.columns import state_code
from wardpost.functions.text import canonical
from wardpost.operators.joins import lookup_join
from wardpost.operators.ordered import preceding_min, plan_ordered_groups
from wardpost.plans.states import is_pending, is_settled
from wardpost.settings import RunContext
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store
from wardpost.sources.workspace import discarding_intermediates, materialize

STATUS_FEED = "status_feed"
FEED_CHANGES = "status_feed_changes"


def _sum_row_deltas(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*rows.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return totals.filter(col("copies") != 0)


# Running total of all published deltas, maintained to avoid scanning the full change history.
_PUBLISHED_FEED = MergedTable("published_feed", _sum_row_deltas)


def same_day_join_keys(account_col: str) -> dict[str, Column]:
    """Return the join keys that match tasks to requests in the feed, given the account column name."""
    return {
        "account_key": canonical(account_col),
        "facility_key": canonical("facility_code"),
        "mrn_key": canonical("mrn"),
        "date_key": col("req_date"),
    }


def find_tasks_without_request(worklist: DataFrame, requests: DataFrame) -> DataFrame:
    """Return tasks with no same-day request for the same facility, account and patient.

    Null join keys never match, so a task with a null in any of the four keys is always returned.
    """
    task_keys = same_day_join_keys("account_no")
    request_keys = (
        requests.withColumns(same_day_join_keys("account_number"))
        .select(*task_keys)
        .distinct()
    )
    unmatched = lookup_join(
        worklist.withColumns(task_keys),
        request_keys,
        list(task_keys),
        "left_anti",
        ["worklist_id"],
    )
    return unmatched.select(*worklist.columns)


def select_settled_rows(rows: DataFrame) -> DataFrame:
    """Filter to requests or tasks that are no longer pending and select the six feed columns."""
    return (
        rows.filter(is_settled())
        .withColumnsRenamed({"account_no": "account_number", "validation_msg": "notes"})
        .select(
            "facility_code",
            "request_type",
            "account_number",
            "user_name",
            "status_code",
            "notes",
        )
    )


def build_status_feed(requests: DataFrame, worklist: DataFrame) -> DataFrame:
    """Union settled requests with settled tasks that have no matching request, preserving duplicates."""
    unmatched_tasks = find_tasks_without_request(
        worklist.filter(is_settled()), requests
    )
    return select_settled_rows(requests).unionByName(
        select_settled_rows(unmatched_tasks)
    )


def publish_feed(store: Store, context: RunContext) -> DataFrame:
    """Rebuild the stored feed from a consistent snapshot of both queues and return it."""
    batch = context.batch("feed")
    if not store.has_batch(batch):
        store.commit(
            batch,
            replace={
                STATUS_FEED: build_status_feed(
                    store.read("requests"), store.read("worklist")
                )
            },
        )
    return store.read_batch(batch, STATUS_FEED)


@discarding_intermediates()
def publish_feed_changes(store: Store, context: RunContext) -> DataFrame:
    """Append and return the feed changes not yet published to the source system.

    `copies` is a signed row count: positive for inserts, negative for deletes. The published deltas
    sum to the current feed, so the first call returns the full feed.
    """
    batch = context.batch("feed changes")
    if not store.has_batch(batch):
        feed = build_status_feed(store.read("requests"), store.read("worklist"))
        deltas = feed.withColumn("copies", lit(1))
        if store.has_table(_PUBLISHED_FEED.name):
            deltas = deltas.unionByName(
                store.read(_PUBLISHED_FEED.name).withColumn("copies", -col("copies"))
            )
        changes = materialize(_sum_row_deltas(deltas), "feed-changes")
        _PUBLISHED_FEED.merge(
            store, batch, changes, also_append={FEED_CHANGES: changes}
        )
    return store.read_batch(batch, FEED_CHANGES)


def with_request_status(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Set each task's status from the first request for its account and type on or after its date.

    This forward as-of join also adds the request's `req_id` and `days_to_checkout`. To avoid a
    many-to-many join on the account, tasks and requests are unioned and ordered by date descending,
    and each task takes the earliest request among its preceding rows.
    """
    partition_cols = ["account_key", "facility_key", "type_key"]
    order_cols = ["days_back", "is_task", "row_id"]

    def build_window_cols(account_col: str, id_col: str, is_task: int) -> list[Column]:
        key_exprs = [
            canonical(column)
            for column in (account_col, "facility_code", "request_type")
        ]
        # Sort tasks with a null date first so that they match no request.
        days_back = coalesce(-unix_date("req_date"), lit(-(2**31)))
        exprs = [*key_exprs, days_back, lit(is_task), col(id_col)]
        return [
            expr.alias(name) for expr, name in zip(exprs, partition_cols + order_cols)
        ]

    candidates = requests.dropna(
        subset=["facility_code", "account_number", "request_type", "req_date"]
    ).select(
        *build_window_cols("account_number", "req_id", 0),
        struct("req_date", "req_id", "status_code").alias("request")
    )
    timeline = tasks.select(
        "*", *build_window_cols("account_no", "worklist_id", 1)
    ).unionByName(candidates, allowMissingColumns=True)
    with_matches = plan_ordered_groups(timeline, partition_cols, order_cols).scan(
        timeline, answer=preceding_min("request")
    )
    return (
        with_matches.filter(col("is_task") == 1)
        .withColumn(
            "status_code", coalesce("answer.status_code", state_code(schemas.PENDING))
        )
        .select(
            *tasks.columns,
            "answer.req_id",
            datediff("answer.req_date", "req_date").alias("days_to_checkout")
        )
    )


def sync_task_statuses(store: Store, context: RunContext) -> DataFrame:
    """Update pending tasks in the stored worklist with their request's status and return those tasks."""
    requests = store.read("requests")
    return store.update(
        context.batch("sync"),
        "worklist",
        is_pending(),
        lambda tasks: with_request_status(tasks, requests),
    )
