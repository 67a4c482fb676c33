"""Fulfilment jobs over the tables in a data directory. Any output is written to new workspace folders."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from wardpost.functions.times import utc_date
from wardpost.plans import defaults
from wardpost.plans.cycles import run_cycles, build_task_histories
from wardpost.plans.fulfilment import delivery, mail, repair, reports, routing, run
from wardpost.plans.fulfilment.forms import read_forms, readiness
from wardpost.plans.full_run import run_everything
from wardpost.plans.states import is_claimable
from wardpost.sources.folders import Folder
from wardpost.sources.landing import land_templates
from wardpost.sources.store import create_scratch_store
from wardpost.sources.tables import read_table, read_tables
from wardpost.sources.workspace import new_temp_path, write_and_read


def facility_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each facility's mail backlog before a run, and whether its map entry or template blocks it."""
    return readiness(
        read_table(spark, data_dir, "requests"), read_forms(spark, data_dir)
    )


def fulfilment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run plan with each pending request's form, required steps and expected outcome."""
    return _route_pending_requests(spark, data_dir).select(
        "req_id",
        "doc_file_name",
        "num_of_pages",
        routing.needs_mail().alias("needs_write"),
        routing.is_passing().alias("needs_delivery"),
        "outcome",
        "failure",
    )


def mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing house record for each request that is ready to be mailed."""
    ready_requests = _route_pending_requests(spark, data_dir).filter(
        routing.needs_mail()
    )
    return mail.build_mail_records(ready_requests, defaults.FULFILMENT.shipping_method)


def write_mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each mail record to its own file, and return the lines as read back from the files."""
    settings = replace(defaults.FULFILMENT, mail_folder=new_temp_path(spark, "mail"))
    write_results = mail.write_mail(
        _route_pending_requests(spark, data_dir).filter(routing.needs_mail()), settings
    )
    return mail.read_mail(write_results, settings)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of files that a run would deliver, flagging file name collisions."""
    manifest = delivery.build_manifest(
        _route_pending_requests(spark, data_dir).filter(routing.is_passing()),
        defaults.FULFILMENT,
    )
    return write_and_read(manifest, new_temp_path(spark, run.MANIFEST))


def outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Pass or Fail report of every finished attempt that the workers recorded."""
    store = create_scratch_store(spark, data_dir, "requests")
    attempts = read_table(spark, data_dir, "fulfil_attempts")
    stored_reports = reports.report_attempts(
        store, attempts, defaults.CONTEXT, defaults.FULFILMENT.log_folder
    )
    return stored_reports.drop("req_id", "report_json")


def fulfil_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim, mail, deliver, complete and report every pending request, and return the outcomes."""
    store = create_scratch_store(spark, data_dir, "requests")
    return run.fulfil(
        store, read_forms(spark, data_dir), defaults.FULFILMENT, defaults.CONTEXT
    ).drop("failure")


def fulfil_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fulfil every pending request, writing real files to an outbox, and return the outcomes and failure reasons."""
    folders = {
        name: new_temp_path(spark, name)
        for name in ("mail_folder", "template_folder", "outbox_folder")
    }
    settings = replace(defaults.FULFILMENT, **folders)
    forms = read_forms(spark, data_dir)
    land_templates(forms.templates, settings.template_folder)
    for folder in (settings.mail_folder, settings.outbox_folder):
        Folder(spark, folder).create()
    return run.fulfil(
        create_scratch_store(spark, data_dir, "requests"),
        forms,
        settings,
        defaults.CONTEXT,
        with_files=True,
    )


def resume_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the requests still claimed by stopped workers, and return the outcomes."""
    store = create_scratch_store(spark, data_dir, "requests")
    return run.resume(
        store, read_forms(spark, data_dir), defaults.FULFILMENT, defaults.CONTEXT
    ).drop("failure")


def documents_to_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest worklist and account documents into an empty store, fulfil the queue and return the status feed."""
    return run_everything(
        create_scratch_store(spark),
        *read_tables(spark, data_dir, "worklist_documents", "account_documents"),
        read_forms(spark, data_dir),
        defaults.INGESTION,
        defaults.FULFILMENT,
        defaults.CONTEXT,
    )


def run_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all documents in two incremental runs against an empty store, and return the task histories."""
    store = create_scratch_store(spark)
    forms = read_forms(spark, data_dir)
    worklists, accounts = read_tables(
        spark, data_dir, "worklist_documents", "account_documents"
    )
    median_date = worklists.agg(
        percentile_approx(utc_date("received_at"), 0.5, 100)
    ).first()[0]
    for run_id, until in (("earlier days", median_date), ("later days", None)):
        context = replace(defaults.CONTEXT, run_id=run_id)
        run_cycles(
            store,
            worklists,
            accounts,
            forms,
            defaults.INGESTION,
            defaults.FULFILMENT,
            context,
            until=until,
        )
    return build_task_histories(store)


def repair_mail_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new mail folder, rebuilding missing and stale files and omitting completed or dismissed requests."""
    tables = read_tables(spark, data_dir, "mail_files", "requests", "facility_map")
    repairs = repair.plan_repairs(*tables, defaults.FULFILMENT.shipping_method)
    return repair.write_repaired_folder(repairs, new_temp_path(spark, "mail"))


def _route_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    pending_requests = read_table(spark, data_dir, "requests").filter(is_claimable())
    return routing.route_requests(pending_requests, read_forms(spark, data_dir))
