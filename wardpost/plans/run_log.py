"""Event log for pipeline runs, written in the same commit as the rows it describes.

It uses the columns and message format of the workers' `run_events`, so the monitoring reports can read it
directly. Three extra columns identify each event's item and its line number within that item.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from wardpost.operators.numbering import assign_ids
from wardpost.settings import RunContext
from wardpost.sources.log_files import append_log_files
from wardpost.sources.store import Rows, Store

RUN_LOG = "run_log"
RUN_STARTED = "Run started"
RUN_ENDED = "Run ended"
RUN_BOUNDARY_MARKERS = (RUN_STARTED, RUN_ENDED)
# Values of process_name.
INGEST, FULFIL = "ingest", "fulfil"

# Builds an item's log lines from the step's completion timestamp.
LogLineBuilder = Callable[[Column], Sequence[Column]]


def now() -> Column:
    """Return the current UTC timestamp as a literal, captured at call time rather than at plan execution."""
    return lit(datetime.now(timezone.utc))


def line(timestamp: Column, message: Column, level: Column | str = "INFO") -> Column:
    """Build a log event struct for an item. Events with a null message are not logged."""
    return struct(
        timestamp.alias("logged_at"),
        lit(level).alias("log_level"),
        message.alias("message"),
    )


def build_outcome_lines(
    timestamp: Column, step: str, subject: Column, cause: Column, success: str = "done"
) -> list[Column]:
    """Build a '<step> done for <subject>' line or, if `cause` is not null, a failure line followed by the cause.

    Nothing is logged when `subject` is null.
    """
    failed = isnotnull(cause)
    message = concat(
        lit(f"{step} "),
        when(failed, "failed").otherwise(success),
        lit(" for "),
        subject,
    )
    return [
        line(timestamp, message, when(failed, "ERROR").otherwise("INFO")),
        line(timestamp, when(isnotnull(subject), cause), "ERROR"),
    ]


class StepLog:
    """Log event builder for the step that commits `batch`. The start time is captured on construction.

    `markers` selects which run boundary events the step emits: start, end or both.
    """

    def __init__(
        self,
        store: Store,
        context: RunContext,
        process: str,
        batch: str,
        markers: Collection[str] = RUN_BOUNDARY_MARKERS,
    ):
        self._store, self._marks = store, markers
        self._stamps = {
            "host_name": context.host,
            "process_name": process,
            "current_task": batch,
        }
        self.started = now()

    def last_id(self) -> int:
        """Return the highest event id so far. The store caches it, so it can be prefetched."""
        return self._store.highest_id(RUN_LOG, "event_id")

    def events(
        self,
        items: DataFrame,
        kind: str,
        id_column: str,
        build_lines: LogLineBuilder,
        rank: str | None = None,
    ) -> Rows:
        """Return a callable that builds the item and run boundary events. `items` should be a plain scan.

        An item's lines get consecutive ids, so a failure is always immediately followed by its cause.
        `rank` optionally names an existing 1-based row number column, which avoids sorting the items.
        """
        return partial(self._events, items, kind, id_column, build_lines, rank)

    def _events(
        self,
        items: DataFrame,
        kind: str,
        id_column: str,
        build_lines: LogLineBuilder,
        rank: str | None,
    ) -> DataFrame:
        lines = build_lines(now())
        last_id = self.last_id()
        id_offset = last_id + len(RUN_BOUNDARY_MARKERS)
        if rank is None:
            numbered = assign_ids(
                items, [id_column], "first_id", id_offset, size=lit(len(lines))
            )
        else:
            numbered = items.withColumn(
                "first_id", (col(rank) - 1) * len(lines) + (id_offset + 1)
            )
        non_null_lines = F.filter(
            array(*lines), lambda event: event["message"].isNotNull()
        )
        item_events = numbered.select(
            lit(kind), id_column, "first_id", posexplode(non_null_lines)
        )

        marker_lines = array(
            *(
                line(ts, lit(marker), "EXECUTION")
                for ts, marker in zip((self.started, now()), RUN_BOUNDARY_MARKERS)
            )
        )
        single_row = self._store.spark.range(1, numPartitions=1)
        run_events = single_row.select(
            lit("run"), "id", lit(last_id + 1), posexplode(marker_lines)
        )
        events = item_events.union(
            run_events.filter(col("col.message").isin(*self._marks))
        )
        return (
            events.toDF("item_kind", "item_id", "first_id", "place", "event")
            .withColumns({name: lit(value) for name, value in self._stamps.items()})
            .select(
                "item_kind",
                "item_id",
                (col("place") + 1).alias("line_no"),
                (col("first_id") + col("place")).alias("event_id"),
                *(
                    "event.logged_at",
                    "host_name",
                    "process_name",
                    "event.log_level",
                    "current_task",
                    "event.message",
                ),
            )
        )


def export_run_log(store: Store, context: RunContext, log_dir: str) -> None:
    """Append a run's stored log to the CSV logs, skipping tasks that were already exported."""
    if not store.has_table(RUN_LOG):
        return
    lines = store.read(RUN_LOG).filter(
        col("current_task").startswith(context.batch(""))
    )
    for (task,) in lines.select("current_task").distinct().collect():
        export_batch = f"{task} log"
        if not store.has_batch(export_batch):
            append_log_files(
                lines.filter(col("current_task") == task),
                log_dir,
                f"{log_dir}/_invalid",
            )
            store.commit(export_batch)
