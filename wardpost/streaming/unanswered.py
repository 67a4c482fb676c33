"""Monitor the worklist and account streams for tasks with no account response within an hour.

Responses are aggregated by call key and hourly bucket into first and last timestamps. A task is
answered if its own bucket has a response at or after `listed_at`, or the next bucket has one by its
deadline. This avoids joining tasks to individual responses.

Both state tables are written sorted by hour, and a batch reads only its own and adjacent hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from wardpost.functions.columns import ColumnOrName, holds
from wardpost.functions.text import has_text
from wardpost.functions.times import SECONDS_PER_HOUR
from wardpost.operators.joins import lookup_join
from wardpost.operators.ranges import compute_covering_ranges, in_ranges
from wardpost.plans.intake.checkout import CALL_COLUMNS, CALL_KEY, call_key
from wardpost.plans.intake.documents import filter_accepted
from wardpost.plans.intake.worklists import extract_tasks, parse_worklist_documents
from wardpost.plans.rules import is_bad_debt
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store
from wardpost.sources.workspace import materialize
from wardpost.streaming.feeds import process_available_batches

_RESPONSE_HOURS = "response_hours"
_TASK_COLUMNS = ("doc_id", "task_no", "listed_at", *CALL_COLUMNS, "task_hour")

# Tasks that were unanswered on arrival. `answered` is set once a late-arriving response matches.
_WAITING_TASKS = MergedTable(
    "waiting_tasks",
    lambda df: df.groupBy(*_TASK_COLUMNS).agg(bool_or("answered").alias("answered")),
    order="task_hour",
)


def update_unanswered_tasks(
    worklist_documents: DataFrame, account_documents: DataFrame, store: Store
) -> None:
    """Incrementally update the state behind `read_unanswered_tasks` from both streams.

    Either side may arrive first: new tasks are matched against stored responses, and late-arriving
    responses against waiting tasks, within the relevant hourly buckets.
    """
    responses = account_documents.filter(
        isnull("call_error") & has_text("payload")
    ).dropna(subset=list(CALL_COLUMNS))
    combined_stream = worklist_documents.select(
        "doc_id", "received_at", "payload"
    ).unionByName(
        responses.select("received_at", *CALL_COLUMNS), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df, "documents-and-answers")
        candidates = materialize(_extract_new_tasks(batch_df), "new-tasks").withColumn(
            "is_new", lit(True)
        )
        hourly_responses = new_hourly_responses = _aggregate_responses_by_hour(
            batch_df.filter(isnull("doc_id"))
        )
        if store.has_table(_WAITING_TASKS.name):
            stored_hourly_responses, waiting_tasks = read_state_in_window(
                batch_df, store
            )
            hourly_responses = hourly_responses.unionByName(stored_hourly_responses)
            candidates = candidates.unionByName(
                waiting_tasks.withColumn("is_new", lit(False))
            )
        # Write only new tasks that are unanswered and waiting tasks that are now answered.
        changes = _flag_answered(candidates, hourly_responses).filter(
            col("is_new") != col("answered")
        )
        tables_to_append = {
            _RESPONSE_HOURS: new_hourly_responses.sortWithinPartitions("hour")
        }
        _WAITING_TASKS.merge(
            store, batch_id, changes.drop("is_new"), also_append=tables_to_append
        )

    process_available_batches(combined_stream, store, "unanswered", process_batch)


def read_unanswered_tasks(store: Store) -> DataFrame:
    """Return pending tasks that so far have no response within an hour after `listed_at`."""
    return _read_waiting_tasks(store).drop("task_hour")


def read_state_in_window(
    documents: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return stored responses and waiting tasks within one hourly bucket of any document's `received_at`."""
    hour = _hour_bucket("received_at")
    affected_hours = documents.select(
        explode(sequence(hour - 1, hour + 1)).alias("hour")
    )
    hour_ranges = compute_covering_ranges(affected_hours, col("hour"))
    responses = store.read(_RESPONSE_HOURS).filter(in_ranges("hour", hour_ranges))
    return responses, _read_waiting_tasks(store).filter(
        in_ranges("task_hour", hour_ranges)
    )


def _read_waiting_tasks(store: Store) -> DataFrame:
    return _WAITING_TASKS.read(store).filter(~col("answered")).drop("answered")


def _extract_new_tasks(documents: DataFrame) -> DataFrame:
    tasks = extract_tasks(filter_accepted(parse_worklist_documents(documents))).filter(
        ~holds(is_bad_debt())
    )
    return tasks.withColumns(
        {"listed_at": col("received_at"), "task_hour": _hour_bucket("received_at")}
    ).select(*_TASK_COLUMNS)


def _hour_bucket(timestamp: ColumnOrName) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def _aggregate_responses_by_hour(responses: DataFrame) -> DataFrame:
    return responses.groupBy(
        *call_key(), _hour_bucket("received_at").alias("hour")
    ).agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def _flag_answered(tasks: DataFrame, hourly_responses: DataFrame) -> DataFrame:
    hour = col("hour")
    is_same_hour = col("task_hour") == col("hour")
    response_bounds = (
        hourly_responses.withColumn("task_hour", explode(array(hour, hour - 1)))
        .groupBy(*CALL_KEY, "task_hour")
        .agg(
            F.max(when(is_same_hour, col("last_at"))).alias("last_in_hour"),
            F.min(when(~is_same_hour, col("first_at"))).alias("first_in_next"),
        )
    )
    keyed_tasks = tasks.select("*", *call_key())
    wait_micros = unix_micros("first_in_next") - unix_micros("listed_at")
    is_answered = (col("last_in_hour") >= col("listed_at")) | (
        wait_micros <= SECONDS_PER_HOUR * 1_000_000
    )
    joined = lookup_join(
        keyed_tasks,
        response_bounds,
        [*CALL_KEY, "task_hour"],
        "left",
        spread_by=["doc_id", "task_no"],
    )
    return joined.select(*tasks.columns, holds(is_answered).alias("answered"))
