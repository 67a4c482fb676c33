"""Archive old settled requests and their related rows out of the active tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardpost import schemas
from wardpost.functions.times import utc_date
from wardpost.operators.joins import materialized_lookup_join
from wardpost.plans.intake.accounts import FINANCIAL_TABLES
from wardpost.plans.states import is_settled
from wardpost.plans.workqueue.feed import same_day_join_keys
from wardpost.plans.workqueue.updates import (
    apply_commands,
    commands_by_field,
    latest_commands,
)
from wardpost.settings import RunContext
from wardpost.sources.store import Store, archive_table_name
from wardpost.sources.workspace import discarding_intermediates, materialize

_ROW_COUNTS = {
    "worklist": "task_rows",
    "charges": "charge_rows",
    "request_updates": "update_rows",
    "fulfil_attempts": "attempt_rows",
}


@discarding_intermediates()
def archive_settled(store: Store, before: date, context: RunContext) -> DataFrame:
    """Archive dismissed and completed requests whose `last_activity` is earlier than `before`.

    Requests that an unapplied command would reopen are skipped. Each request is archived with its financial
    rows, commands, attempts and the settled tasks it excludes from the status feed. All tables are updated
    in a single commit. Returns each archived request with the counts of its archived related rows.
    """
    batch = context.batch("archive")
    if not store.has_batch(batch):
        archivable = materialize(
            _find_archivable_requests(store, before), "requests-to-archive"
        )
        tables = {"requests", *_ROW_COUNTS, *filter(store.has_table, FINANCIAL_TABLES)}
        retained, archived = {}, {}
        for table in sorted(tables):
            df = store.read(table)
            marked = (
                _mark_tasks_for_archive(df, archivable)
                if table == "worklist"
                else _mark_rows_for_archive(df, archivable)
            )
            retained[table] = marked.filter(isnull("last_activity")).select(*df.columns)
            archived[archive_table_name(table)] = marked.filter(
                isnotnull("last_activity")
            )
        store.commit(batch, replace=retained, append=archived)
    return _count_archived_rows(store, batch)


def _find_archivable_requests(store: Store, before: date) -> DataFrame:
    is_closed = col("status_code").isin(schemas.DISMISSED, schemas.COMPLETED)
    updates = store.read("request_updates")
    activity_dates = (
        store.read("charges").select("req_id", col("posted_date").alias("day")),
        updates.dropna(subset="req_id").select("req_id", utc_date("issued_at")),
        store.read("fulfil_attempts").select(
            "req_id", utc_date(greatest("started_at", "ended_at"))
        ),
    )
    latest_activity = (
        reduce(DataFrame.union, activity_dates)
        .groupBy("req_id")
        .agg(F.max("day").alias("day"))
    )
    return (
        apply_commands(
            store.read("requests").filter(is_closed),
            latest_commands(commands_by_field(updates)),
        )
        .join(latest_activity, "req_id", "left")
        .withColumn("last_activity", greatest("req_date", "day"))
        .filter(is_closed & (col("last_activity") < before))
        .select(
            "req_id",
            "last_activity",
            *(
                key.alias(name)
                for name, key in same_day_join_keys("account_number").items()
            )
        )
    )


def _mark_rows_for_archive(df: DataFrame, archivable: DataFrame) -> DataFrame:
    """Add the `last_activity` of each row's request, or null if the request is not archivable."""
    marked = materialized_lookup_join(
        df,
        archivable.select("req_id", "last_activity"),
        ["req_id"],
        "left",
        spread_by=df.columns,
    )
    return marked.select(*df.columns, "last_activity")


def _mark_tasks_for_archive(tasks: DataFrame, archivable: DataFrame) -> DataFrame:
    """Add `req_id` and `last_activity` to each settled task from the matching archivable request with the lowest id."""
    join_keys = {
        name: when(is_settled(), key)
        for name, key in same_day_join_keys("account_no").items()
    }
    request_lookup = archivable.groupBy(*join_keys).agg(
        F.min(struct("req_id", "last_activity")).alias("owner")
    )
    marked = materialized_lookup_join(
        tasks.withColumns(join_keys),
        request_lookup,
        list(join_keys),
        "left",
        spread_by=["worklist_id"],
    )
    return marked.select(*tasks.columns, "owner.*")


def _count_archived_rows(store: Store, batch: str) -> DataFrame:
    archived = (
        store.read_batch(batch, archive_table_name(table)).select("req_id", lit(table))
        for table in _ROW_COUNTS
    )
    count_exprs = (
        count_if(col("table") == table).alias(name)
        for table, name in _ROW_COUNTS.items()
    )
    row_counts = (
        reduce(DataFrame.union, archived)
        .toDF("req_id", "table")
        .groupBy("req_id")
        .agg(*count_exprs)
    )
    requests = store.read_batch(batch, archive_table_name("requests")).select(
        "req_id", "status_code", "last_activity"
    )
    return requests.join(row_counts, "req_id", "left").fillna(
        0, list(_ROW_COUNTS.values())
    )
