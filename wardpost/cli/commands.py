"""CLI command handlers. Each handler's docstring is used as its help text."""

import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from wardpost.catalog import QUERIES
from wardpost.cli.options import CommandContext
from wardpost.plans.cycles import filter_received_until, run_cycles
from wardpost.plans.fulfilment import run as fulfilment
from wardpost.plans.fulfilment.repair import plan_repairs, write_repaired_folder
from wardpost.plans.fulfilment.reports import report_attempts
from wardpost.plans.full_run import run_everything
from wardpost.plans.intake.accounts import load_accounts
from wardpost.plans.intake.checkout import check_out_pending
from wardpost.plans.intake.fetching import fetch_accounts
from wardpost.plans.intake.run import ingest
from wardpost.plans.intake.worklists import (
    fetch_worklists,
    load_worklist,
    merge_worklist,
)
from wardpost.plans.run_log import export_run_log
from wardpost.plans.upkeep.archive import archive_settled
from wardpost.plans.upkeep.constraints import CONSTRAINTS, find_violations
from wardpost.plans.upkeep.tables import (
    compact_store,
    describe_store,
    import_table,
    reset_store,
)
from wardpost.plans.workqueue.claims import claim_in_batches, release_locks
from wardpost.plans.workqueue.feed import (
    publish_feed,
    publish_feed_changes,
    sync_task_statuses,
)
from wardpost.plans.workqueue.revalidation import revalidate_pending
from wardpost.plans.workqueue.updates import update_requests
from wardpost.settings import IngestionSettings
from wardpost.sources.database import DatabaseTable
from wardpost.sources.service import ServiceConfig
from wardpost.sources.tables import table_path
from wardpost.streaming.event_counts import HOURLY_COUNTS, update_hourly_counts
from wardpost.streaming.fulfil import fulfil_stream
from wardpost.streaming.ingest import ingest_account_stream, ingest_worklist_stream
from wardpost.streaming.unanswered import read_unanswered_tasks, update_unanswered_tasks
from wardpost.streaming.updates import (
    read_updated_request_states,
    upsert_latest_commands,
)
from wardpost.streaming.workers import update_worker_health, read_worker_health

_RUN_OPTIONS = ("store", "run-id")
_DOCUMENT_OPTIONS = ("worklist-documents", "account-documents")
_INGESTION_OPTIONS = (*_DOCUMENT_OPTIONS, "request-types", "no-financials")
_FULFILMENT_OPTIONS = (
    "shipping-method",
    "mail-folder",
    "template-folder",
    "outbox-folder",
    "log-folder",
    "mail-encoding",
)

Command = Callable[[CommandContext], None]

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = (command, options)
        return command

    return register


@_register_command("list")
def _list_queries(call: CommandContext) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:36}{query.__doc__}")


@_register_command("query", "name", "data", "output")
def _run_query(call: CommandContext) -> None:
    """Run a built-in query on a folder of tables."""
    _write_or_show(QUERIES[call.name](call.spark, call.data), call.output)


@_register_command("adopt", *_RUN_OPTIONS, "data", "tables")
def _init_from_parquet(call: CommandContext) -> None:
    """Initialize store tables from existing Parquet tables."""
    paths = {table: table_path(call.data, table) for table in call.tables}
    call.store.adopt(call.context.batch("adopt"), paths)


@_register_command(
    "import", *_RUN_OPTIONS, "table", "url", "source-table", "key", "connections"
)
def _import_table(call: CommandContext) -> None:
    """Overwrite a store table with a database table read over JDBC."""
    source = DatabaseTable(call.url, call.source_table, call.key)
    import_table(call.store, call.table, source, call.context, call.connections)


@_register_command("reset", *_RUN_OPTIONS)
def _reset_queues(call: CommandContext) -> None:
    """Truncate the queues and their dependent tables, and create the facility tables if missing."""
    reset_store(call.store, call.context)


@_register_command("compact", *_RUN_OPTIONS, "max-parts")
def _compact(call: CommandContext) -> None:
    """Compact the small data folders created by repeated loads."""
    compact_store(call.store, call.context, call.max_parts)


@_register_command("archive", *_RUN_OPTIONS, "before")
def _archive_requests(call: CommandContext) -> None:
    """Archive settled requests idle since before the cutoff, with their tasks, line items, commands and attempts."""
    _show_counts_by(
        "status_code", archive_settled(call.store, call.before, call.context)
    )


@_register_command("describe", "store")
def _describe_store(call: CommandContext) -> None:
    """Show the store's tables with their row counts."""
    describe_store(call.store).show(100, truncate=80)


@_register_command("unused", "store")
def _list_unused_folders(call: CommandContext) -> None:
    """List store folders superseded by later batches."""
    for folder in call.store.unused_folders():
        print(folder)


@_register_command("export", "store", "stored-table", "output")
def _export_table(call: CommandContext) -> None:
    """Export the current snapshot of a store table."""
    _write_or_show(call.stored(call.stored_table), call.output)


@_register_command("check", "store", "output")
def _check_constraints(call: CommandContext) -> None:
    """Report stored rows that violate key, required-column or length constraints."""
    _write_or_show(
        find_violations({table: call.store.read(table) for table in CONSTRAINTS}),
        call.output,
    )


@_register_command(
    "run",
    *_RUN_OPTIONS,
    *_INGESTION_OPTIONS,
    *_FULFILMENT_OPTIONS,
    "with-files",
    "only-new",
    "until",
    "output",
)
def _run_pipeline(call: CommandContext) -> None:
    """Ingest, fulfil and publish the status feed. With --only-new, no task is ever loaded or mailed twice."""
    pipeline = run_cycles if call.only_new else run_everything
    document_dfs = [filter_received_until(df, call.until) for df in call.documents]
    feed_df = pipeline(
        call.store,
        *document_dfs,
        call.forms,
        call.ingestion,
        call.fulfilment,
        call.context,
        call.with_files,
    )
    _write_or_show(feed_df, call.output)


@_register_command("ingest", *_RUN_OPTIONS, *_INGESTION_OPTIONS)
def _ingest(call: CommandContext) -> None:
    """Load the worklists and create a request from each pending task's account."""
    _show_counts_by(
        "outcome", ingest(call.store, *call.documents, call.ingestion, call.context)
    )


@_register_command("download", *_RUN_OPTIONS, "client", "request-types", "only-new")
def _download_worklists(call: CommandContext) -> None:
    """Fetch and load tasks from the worklist service for each request type."""
    request_types = IngestionSettings(call.request_types).request_type_list
    documents_df = fetch_worklists(
        call.store,
        ServiceConfig(pkgutil.resolve_name(call.client)),
        request_types,
        call.context,
    )
    documents_df.select("request_type", "call_error").show(truncate=False)
    _load_tasks(documents_df, call)


@_register_command("load-worklists", *_RUN_OPTIONS, "json-folder", "only-new")
def _load_worklists(call: CommandContext) -> None:
    """Load tasks from a folder of JSON files."""
    _load_tasks(call.json_documents, call)


@_register_command("load-accounts", *_RUN_OPTIONS, "json-folder", "no-financials")
def _load_accounts(call: CommandContext) -> None:
    """Create a request from each JSON file in a folder, with or without a matching task."""
    _show_counts_by(
        "status_code",
        load_accounts(
            call.store, call.json_documents, call.context, not call.no_financials
        ),
    )


@_register_command(
    "check-out", *_RUN_OPTIONS, "client", "performer", "connections", "no-financials"
)
def _check_out_tasks(call: CommandContext) -> None:
    """Call the account service for each pending task and create requests from the responses."""
    service = ServiceConfig(pkgutil.resolve_name(call.client), call.connections)
    responses_df = fetch_accounts(call.store, service, call.performer, call.context)
    outcomes_df = check_out_pending(
        call.store, responses_df, call.context, not call.no_financials, log_calls=False
    )
    _show_counts_by("outcome", outcomes_df)


@_register_command("fulfil", *_RUN_OPTIONS, *_FULFILMENT_OPTIONS, "with-files")
def _fulfil_requests(call: CommandContext) -> None:
    """Claim, mail, deliver, complete and report every claimable request."""
    _run_fulfilment_job(fulfilment.fulfil, call)


@_register_command("resume", *_RUN_OPTIONS, *_FULFILMENT_OPTIONS, "with-files")
def _resume_requests(call: CommandContext) -> None:
    """Resume requests that earlier runs claimed but did not complete."""
    _run_fulfilment_job(fulfilment.resume, call)


@_register_command(
    "repair-mail", "store", "mail-files", "shipping-method", "new-mail-folder", "output"
)
def _repair_mail(call: CommandContext) -> None:
    """Reconcile the mail files with the queue and write them to a new folder."""
    tables = (
        call.scan(call.mail_files, "mail_files"),
        call.stored("requests"),
        call.stored("facility_map"),
    )
    _write_or_show(
        write_repaired_folder(
            plan_repairs(*tables, call.shipping_method), call.new_mail_folder
        ),
        call.output,
    )


@_register_command("feed", *_RUN_OPTIONS, "only-changes", "output")
def _publish_status_feed(call: CommandContext) -> None:
    """Publish the status feed."""
    publish = publish_feed_changes if call.only_changes else publish_feed
    _write_or_show(publish(call.store, call.context), call.output)


@_register_command("sync", *_RUN_OPTIONS)
def _sync_task_statuses(call: CommandContext) -> None:
    """Sync request statuses to pending tasks so that settled tasks are not checked out again."""
    _show_counts_by("status_code", sync_task_statuses(call.store, call.context))


@_register_command("claim", *_RUN_OPTIONS, "batch-size", "output")
def _claim_requests(call: CommandContext) -> None:
    """Claim all available requests in numbered batches for external workers."""
    _write_or_show(
        claim_in_batches(call.store, call.context, call.batch_size), call.output
    )


@_register_command("update", *_RUN_OPTIONS, "updates")
def _apply_updates(call: CommandContext) -> None:
    """Apply stage and status commands to the requests."""
    updates_df = call.scan(call.updates, "request_updates")
    _show_counts_by("changed", update_requests(call.store, updates_df, call.context))


@_register_command("release", *_RUN_OPTIONS, "attempts", "idle-hours")
def _release_stale_claims(call: CommandContext) -> None:
    """Release locks on claimed requests with no worker activity within the idle timeout."""
    attempts_df = call.scan(call.attempts, "fulfil_attempts")
    idle_timeout = timedelta(hours=call.idle_hours)
    _show_counts_by(
        "lock_flag", release_locks(call.store, attempts_df, call.context, idle_timeout)
    )


@_register_command("report", *_RUN_OPTIONS, "attempts", "log-folder")
def _report_attempts(call: CommandContext) -> None:
    """Add a Pass or Fail report for each unreported attempt by an external worker."""
    attempts_df = call.scan(call.attempts, "fulfil_attempts")
    _show_counts_by(
        "process_status",
        report_attempts(call.store, attempts_df, call.context, call.log_folder),
    )


@_register_command("revalidate", *_RUN_OPTIONS)
def _revalidate_requests(call: CommandContext) -> None:
    """Revalidate pending requests against the address, name and charges rules."""
    _show_counts_by(
        "status_code",
        revalidate_pending(call.store, call.stored("charges"), call.context),
    )


@_register_command("export-log", *_RUN_OPTIONS, "log-folder")
def _export_log(call: CommandContext) -> None:
    """Append a run's log to the CSV logs."""
    export_run_log(call.store, call.context, call.log_folder)


@_register_command("stream-worklists", *_RUN_OPTIONS, "landing")
def _stream_worklists(call: CommandContext) -> None:
    """Ingest new worklist documents from the landing folder."""
    worklist_stream = call.watch(call.landing, "worklist_documents")
    ingest_worklist_stream(worklist_stream, call.store, call.context.host)


@_register_command("stream-accounts", *_RUN_OPTIONS, "landing", "no-financials")
def _stream_accounts(call: CommandContext) -> None:
    """Ingest new account documents from the landing folder."""
    account_stream = call.watch(call.landing, "account_documents")
    host = call.context.host
    ingest_account_stream(account_stream, call.store, host, not call.no_financials)


@_register_command("stream-fulfil", *_RUN_OPTIONS, "landing", *_FULFILMENT_OPTIONS)
def _stream_fulfil(call: CommandContext) -> None:
    """Fulfil new requests from the landing folder."""
    request_stream = call.watch(call.landing, "requests")
    fulfil_stream(request_stream, call.store, call.forms, call.fulfilment, call.context)


@_register_command("stream-updates", "store", "landing", "output")
def _stream_updates(call: CommandContext) -> None:
    """Upsert new commands from the landing folder and output the resulting request states."""
    upsert_latest_commands(call.watch(call.landing, "request_updates"), call.store)
    _write_or_show(read_updated_request_states(call.store), call.output)


@_register_command("stream-events", "store", "landing", "output")
def _stream_events(call: CommandContext) -> None:
    """Aggregate new log events from the landing folder and output the hourly counts."""
    update_hourly_counts(call.watch(call.landing, "run_events"), call.store)
    _write_or_show(HOURLY_COUNTS.read(call.store), call.output)


@_register_command("stream-unanswered", "store", *_DOCUMENT_OPTIONS, "output")
def _stream_unanswered(call: CommandContext) -> None:
    """Match new tasks and responses, and output the tasks with no response within an hour."""
    worklist_stream = call.watch(call.worklist_documents, "worklist_documents")
    update_unanswered_tasks(
        worklist_stream,
        call.watch(call.account_documents, "account_documents"),
        call.store,
    )
    _write_or_show(read_unanswered_tasks(call.store), call.output)


@_register_command("stream-workers", "store", "landing", "silent-minutes", "output")
def _stream_workers(call: CommandContext) -> None:
    """Process new log events from the landing folder and output each worker's health state."""
    update_worker_health(call.watch(call.landing, "run_events"), call.store)
    active_since = datetime.now(timezone.utc) - timedelta(minutes=call.silent_minutes)
    _write_or_show(read_worker_health(call.store, active_since), call.output)


def _load_tasks(documents_df: DataFrame, call: CommandContext) -> None:
    if call.only_new:
        _show_counts_by(
            "action", merge_worklist(call.store, documents_df, call.context)
        )
    else:
        _show_counts_by(
            "status_code", load_worklist(call.store, documents_df, call.context)
        )


def _run_fulfilment_job(job: Callable[..., DataFrame], call: CommandContext) -> None:
    _show_counts_by(
        "outcome",
        job(call.store, call.forms, call.fulfilment, call.context, call.with_files),
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _show_counts_by(column: str, df: DataFrame) -> None:
    df.groupBy(column).count().orderBy(column).show()
