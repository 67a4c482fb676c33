"""Intake jobs over a directory of tables. Jobs that write use a new scratch store in the workspace."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, zeroifnull

from wardpost.plans import defaults
from wardpost.plans.intake import accounts, checkout, worklists
from wardpost.plans.intake.current_accounts import CURRENT_ACCOUNTS, upsert_accounts
from wardpost.plans.intake.documents import filter_accepted, rejected
from wardpost.plans.intake.payload_profile import profile_paths
from wardpost.plans.intake.retries import plan_retries
from wardpost.plans.intake.run import ingest
from wardpost.plans.run_log import RUN_LOG
from wardpost.sources.landing import land_documents, read_documents
from wardpost.sources.store import Store, create_scratch_store
from wardpost.sources.tables import read_table, read_tables
from wardpost.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_temp_path,
)


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each worklist response to its own landing file and read the files back as documents."""
    landing_dir = new_temp_path(spark, "landing")
    land_documents(read_table(spark, data_dir, "worklist_documents"), landing_dir)
    return read_documents(spark, landing_dir).drop("received_at")


def shred_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid worklist documents into one typed row per task, without assigning IDs or applying rules."""
    parsed = worklists.parse_worklist_documents(
        read_table(spark, data_dir, "worklist_documents")
    )
    return worklists.extract_tasks(filter_accepted(parsed))


def quarantine_worklist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine worklist documents that are malformed or have a value exceeding its column width."""
    parsed = worklists.parse_worklist_documents(
        read_table(spark, data_dir, "worklist_documents")
    )
    return _write_and_read_back(worklists.QUARANTINE, rejected(parsed))


def ingest_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tasks of all worklist documents to the worklist and dismiss those in bad debt."""
    store = create_scratch_store(spark, data_dir, "worklist")
    documents = read_table(spark, data_dir, "worklist_documents")
    return worklists.load_worklist(store, documents, defaults.CONTEXT).drop("task_no")


def merge_new_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only tasks not already in the worklist and return the merge action for every task."""
    store = create_scratch_store(spark, data_dir, "worklist")
    return worklists.merge_worklist(
        store, read_table(spark, data_dir, "worklist_documents"), defaults.CONTEXT
    )


def shred_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row of account, patient and address fields per valid account document."""
    return accounts.parse_valid_accounts(
        read_table(spark, data_dir, "account_documents")
    ).drop("received_at")


def quarantine_account_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid account documents with their payloads and return the rejection reasons."""
    parsed = accounts.parse_account_documents(
        read_table(spark, data_dir, "account_documents")
    )
    return _write_and_read_back(accounts.QUARANTINE, rejected(parsed)).select(
        "doc_id", "reason"
    )


def load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reported totals from account documents that have a name and a complete address."""
    return _load_financial_table(spark, data_dir, "summary")


def load_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the charge lines from account documents that have a name and a complete address."""
    return _load_financial_table(spark, data_dir, "charges")


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment lines from account documents that have a name and a complete address."""
    return _load_financial_table(spark, data_dir, "payments")


def load_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the adjustment lines from account documents that have a name and a complete address."""
    return _load_financial_table(spark, data_dir, "adjustments")


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account documents into the requests table and the four financial tables."""
    store = create_scratch_store(spark, data_dir, "requests")
    return accounts.load_accounts(
        store, read_table(spark, data_dir, "account_documents"), defaults.CONTEXT
    )


def ingest_accounts_without_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account documents for form mailings, which need only a name and an address."""
    store = create_scratch_store(spark, data_dir, "requests")
    documents = read_table(spark, data_dir, "account_documents")
    return accounts.load_accounts(
        store, documents, defaults.CONTEXT, with_financials=False
    )


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the configured worklists, check out every pending task, and return each task's outcome."""
    return _ingest(
        create_scratch_store(spark, data_dir, "worklist", "requests"), data_dir
    )


def ingestion_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion and return the timestamped log events for each document and call."""
    store = create_scratch_store(spark, data_dir, "worklist", "requests")
    _ingest(store, data_dir)
    return store.read(RUN_LOG)


def checkout_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON body of the checkout call for every pending task."""
    calls = checkout.build_pending_calls(
        read_table(spark, data_dir, "worklist"), defaults.PERFORMER
    )
    return calls.select("worklist_id", "facility_code", "body")


def checkout_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose account, facility or request type differs from the one requested."""
    return checkout.find_mismatched_fields(
        read_table(spark, data_dir, "account_documents")
    )


def checkout_retries(
    spark: SparkSession, data_dir: str, first_wait: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return the cause, consecutive failure count and retry time of calls whose latest response cannot be loaded."""
    return plan_retries(
        read_table(spark, data_dir, "account_documents"),
        first_wait,
        longest_wait=timedelta(days=1),
    )


@discarding_intermediates()
def upsert_latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents in two batches, in arrival order, and return the latest row per account."""
    parsed = materialize(
        accounts.parse_valid_accounts(read_table(spark, data_dir, "account_documents")),
        "accounts",
    )
    median_doc_id = parsed.agg(
        zeroifnull(percentile_approx("doc_id", 0.5, 100))
    ).first()[0]
    store = create_scratch_store(spark)
    upsert_accounts(
        store, "earlier documents", parsed.filter(col("doc_id") <= median_doc_id)
    )
    upsert_accounts(
        store, "later documents", parsed.filter(col("doc_id") > median_doc_id)
    )
    return CURRENT_ACCOUNTS.read(store)


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in account payloads, with counts and first and last seen times."""
    return profile_paths(read_table(spark, data_dir, "account_documents"))


def _ingest(store: Store, data_dir: str) -> DataFrame:
    worklist_documents, account_documents = read_tables(
        store.spark, data_dir, "worklist_documents", "account_documents"
    )
    return ingest(
        store,
        worklist_documents,
        account_documents,
        defaults.INGESTION,
        defaults.CONTEXT,
    )


def _load_financial_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    parsed = accounts.parse_valid_accounts(
        read_table(spark, data_dir, "account_documents"), [table]
    )
    return _write_and_read_back(
        table, accounts.financial_rows(parsed, table, ["doc_id"])
    )


def _write_and_read_back(table: str, df: DataFrame) -> DataFrame:
    store = create_scratch_store(df.sparkSession)
    batch = defaults.CONTEXT.batch(table)
    store.commit(batch, append={table: df})
    return store.read_batch(batch, table)
