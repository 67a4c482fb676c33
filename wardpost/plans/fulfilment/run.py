"""Batch fulfilment job: claim requests, write mail, deliver it, mark requests complete and report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from wardpost import schemas
from wardpost.operators.sizing import coalesce_if_small
from wardpost.plans.fulfilment import routing
from wardpost.plans.fulfilment.delivery import deliver_files, build_manifest
from wardpost.plans.fulfilment.forms import FormTables
from wardpost.plans.fulfilment.mail import build_mail_records, write_mail
from wardpost.plans.fulfilment.reports import REPORTS, build_run_reports
from wardpost.plans.run_log import (
    FULFIL,
    RUN_LOG,
    StepLog,
    line,
    now,
    build_outcome_lines,
)
from wardpost.plans.states import is_claimable, is_claimed
from wardpost.session import meanwhile
from wardpost.settings import FulfilmentSettings, RunContext
from wardpost.sources.folders import require_folders
from wardpost.sources.store import Rows, Store, Tables
from wardpost.sources.workspace import discarding_intermediates, materialize

MAIL_RECORDS = "mail_records"
MANIFEST = "delivery_manifest"
OUTCOMES = "fulfilment_outcomes"
UNMAPPED_REQUESTS = "unmapped_requests"


@discarding_intermediates()
def fulfil(
    store: Store,
    forms: FormTables,
    settings: FulfilmentSettings,
    context: RunContext,
    with_files: bool = False,
) -> DataFrame:
    """Claim and process all unlocked pending requests, and return their outcomes and final states.

    Failures are isolated per request. Unmapped, skipped and failed requests stay pending and
    locked, so `resume` can retry them once the cause is fixed.

    Without `with_files`, the output is the mail records and the manifest, and the run is a single
    commit. With it, the mail files are also written and copied to the outbox.
    """
    if with_files:
        return _fulfil_in_stages(
            store, "fulfil", is_claimable(), forms, settings, context, with_files
        )
    batch = context.batch("fulfil")
    if not store.has_batch(batch):
        output_tables = process_requests(
            store,
            store.read("requests").filter(is_claimable()),
            forms,
            settings,
            context,
        )
        store.commit(batch, remove={"requests": is_claimable()}, append=output_tables)
    return store.read_batch(batch, OUTCOMES)


@discarding_intermediates()
def resume(
    store: Store,
    forms: FormTables,
    settings: FulfilmentSettings,
    context: RunContext,
    with_files: bool = False,
) -> DataFrame:
    """Resume requests left claimed by an interrupted run, each from its last committed stage."""
    return _fulfil_in_stages(
        store, "resume", is_claimed(), forms, settings, context, with_files
    )


def process_requests(
    store: Store,
    claimed: DataFrame,
    forms: FormTables,
    settings: FulfilmentSettings,
    context: RunContext,
) -> dict[str, Rows]:
    """Return the `claimed` requests in their final state, plus the rows to append to the other tables."""
    log = StepLog(store, context, FULFIL, context.batch("fulfil"))
    with meanwhile(store.spark, log.last_id):
        routed = routing.mark_completed(
            routing.mark_mail_written(routing.route_requests(claimed, forms))
        )
        processed = coalesce_if_small(materialize(routed, "handled"))
    return {
        "requests": processed.select(*schemas.REQUESTS.names),
        MAIL_RECORDS: build_mail_records(
            processed.filter("mail_written"), settings.shipping_method
        ),
        **_build_completion_tables(processed, settings, context, log),
    }


def _fulfil_in_stages(
    store: Store,
    step: str,
    predicate: Column,
    forms: FormTables,
    settings: FulfilmentSettings,
    context: RunContext,
    with_files: bool,
) -> DataFrame:
    """Fulfil requests in two commits: the new stage with the mail, then the new status after delivery.

    No request is mailed or reported twice, wherever the run is interrupted and whichever run resumes it.
    """
    mail_batch = context.batch(f"{step} mail")
    completion_batch = context.batch(step)
    if store.has_batch(completion_batch):
        return store.read_batch(completion_batch, OUTCOMES)
    if with_files:
        require_folders(
            store.spark,
            settings.mail_folder,
            settings.template_folder,
            settings.outbox_folder,
        )

    log = StepLog(store, context, FULFIL, completion_batch)
    if store.has_batch(mail_batch):
        # Other runs may have completed, unlocked or dismissed some of these requests since the interruption.
        still_claimed = store.read("requests").filter(is_claimed())
        routed = store.read_batch(mail_batch, "requests").join(
            still_claimed, "req_id", "left_semi"
        )
    else:
        routed = _commit_mail(store, mail_batch, predicate, forms, settings, with_files)

    if with_files:
        errors = deliver_files(
            routed.filter(routing.is_passing()), forms.templates, settings
        )
        routed = materialize(routing.mark_failed(routed, errors), "delivered")
    processed = routing.mark_completed(routed)
    delivered = processed.filter(routing.is_passing()).select(
        "req_id", col("status_code").alias("new_status")
    )
    claimed = (
        store.read("requests").filter(is_claimed()).join(delivered, "req_id", "left")
    )
    claimed = claimed.withColumn(
        "status_code", coalesce("new_status", "status_code")
    ).drop("new_status")
    output_tables = {
        "requests": claimed,
        **_build_completion_tables(processed, settings, context, log),
    }
    store.commit(
        completion_batch, remove={"requests": is_claimed()}, append=output_tables
    )
    return store.read_batch(completion_batch, OUTCOMES)


def _commit_mail(
    store: Store,
    batch: str,
    predicate: Column,
    forms: FormTables,
    settings: FulfilmentSettings,
    with_files: bool,
) -> DataFrame:
    """Route the requests matching `predicate`, and commit their locks, stages and mail records atomically."""
    routed = routing.route_requests(store.read("requests").filter(predicate), forms)
    if with_files:
        routed = routing.mark_failed(
            routed,
            write_mail(routed.filter(routing.needs_mail()), settings, tolerant=True),
        )
    routed = routing.mark_mail_written(routed)
    records = build_mail_records(
        routed.filter("mail_written"), settings.shipping_method
    )
    store.commit(
        batch,
        remove={"requests": predicate},
        append={"requests": routed, MAIL_RECORDS: records},
    )
    return store.read_batch(batch, "requests")


def _build_completion_tables(
    processed: DataFrame,
    settings: FulfilmentSettings,
    context: RunContext,
    log: StepLog,
) -> Tables:
    return {
        OUTCOMES: processed.select(
            "req_id",
            "outcome",
            "doc_file_name",
            "mail_written",
            "status_code",
            "stage_code",
            "lock_flag",
            "failure",
        ),
        MANIFEST: lambda: build_manifest(
            processed.filter(routing.is_passing()), settings
        ),
        REPORTS: lambda: build_run_reports(processed, context, settings.log_folder),
        UNMAPPED_REQUESTS: processed.filter(col("outcome") == routing.UNMAPPED).select(
            *schemas.REQUESTS.names
        ),
        RUN_LOG: log.events(processed, "request", "req_id", _log_lines),
    }


def _log_lines(moment: Column) -> list[Column]:
    outcome = col("outcome")
    subject = concat(lit("request "), "req_id")
    attempted = outcome.isin(routing.PASS, routing.FAIL)
    return [
        *build_outcome_lines(
            moment, "Fulfilment", when(attempted, subject), col("failure")
        ),
        line(
            moment,
            when(
                ~attempted, concat(lit("Fulfilment "), outcome, lit(" for "), subject)
            ),
            "WARN",
        ),
    ]
