"""Pass/Fail reports for the operations team, one per fulfilment attempt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from wardpost import schemas
from wardpost.functions.records import record_to_json
from wardpost.functions.times import log_day, report_time
from wardpost.operators.joins import lookup_join
from wardpost.plans.fulfilment.routing import FAIL, PASS
from wardpost.settings import RunContext
from wardpost.sources.store import Store

REPORTS = "reports"


def build_attempt_reports(
    attempts: DataFrame, requests: DataFrame, process: str, log_folder: str
) -> DataFrame:
    """Build one report per finished attempt with a matching request. A Fail reports the first failed step's error."""
    finished = attempts.filter(isnotnull("ended_at")).withColumn(
        "failure", coalesce(*schemas.ATTEMPT_ERRORS)
    )
    request_info = requests.select(
        "req_id", "facility_code", "account_number", "request_type", "mrn"
    )
    return _format_reports(
        lookup_join(finished, request_info, ["req_id"], "inner", ["attempt_id"]),
        process,
        log_folder,
    )


def build_run_reports(
    routed: DataFrame, context: RunContext, log_folder: str
) -> DataFrame:
    """Build one report per request that passed or failed in this run, with a null `attempt_id`."""
    attempts = routed.filter(col("outcome").isin(PASS, FAIL)).withColumns(
        {
            "attempt_id": lit(None).cast("long"),
            "host_name": lit(context.host),
            "user_name": lit(context.user),
            "started_at": lit(context.clock),
        }
    )
    return _format_reports(attempts, context.process, log_folder)


def report_attempts(
    store: Store, attempts: DataFrame, context: RunContext, log_folder: str
) -> DataFrame:
    """Append and return reports for the attempts not already reported by an earlier run."""
    batch = context.batch("reports")
    if not store.has_batch(batch):
        if store.has_table(REPORTS):
            attempts = attempts.join(
                store.read(REPORTS).select("attempt_id").dropna(),
                "attempt_id",
                "left_anti",
            )
        reports = build_attempt_reports(
            attempts, store.read("requests"), context.process, log_folder
        )
        store.commit(batch, append={REPORTS: reports})
    return store.read_batch(batch, REPORTS)


def _format_reports(attempts: DataFrame, process: str, log_folder: str) -> DataFrame:
    """Build the 11 report fields and serialize them as `report_json` for downstream consumers."""
    log_file = concat(
        lit(f"{log_folder}/"),
        log_day("started_at"),
        lit("/"),
        "host_name",
        lit(f"_{process}.csv"),
    )
    fields = {
        "user_id": col("user_name"),
        "bot_name": col("host_name"),
        "facility_code": col("facility_code"),
        "account_number": col("account_number"),
        "process_name": lit(process),
        "process_status": when(isnull("failure"), PASS).otherwise(FAIL),
        "log_file_path": log_file,
        "start_process": report_time("started_at"),
        "status_description": col("failure"),
        "request_type": col("request_type"),
        "mrn": col("mrn"),
    }
    return attempts.withColumns(fields).select(
        "attempt_id", "req_id", *fields, record_to_json(*fields).alias("report_json")
    )
