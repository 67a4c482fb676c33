"""Checkout: build the account service call for each pending task and load the responses."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from wardpost.functions.records import text_or_empty
from wardpost.functions.text import canonical, normalize_code_or_null
from wardpost.operators.joins import lookup_join, materialized_lookup_join
from wardpost.operators.numbering import assign_ids
from wardpost.operators.sizing import fits_broadcast
from wardpost.plans.intake.accounts import (
    QUARANTINE,
    build_account_tables,
    parse_account_documents,
    stage_account_documents,
)
from wardpost.plans.intake.documents import (
    filter_accepted,
    filter_documents_by_ids,
    rejected,
)
from wardpost.plans.run_log import (
    INGEST,
    RUN_LOG,
    RUN_BOUNDARY_MARKERS,
    StepLog,
    line,
    now,
    build_outcome_lines,
)
from wardpost.plans.states import is_claimable
from wardpost.session import meanwhile
from wardpost.settings import RunContext
from wardpost.sources.store import Store, Tables
from wardpost.sources.workspace import discarding_intermediates, materialize

CHECKOUTS = "checkouts"

# Values of `outcome`.
NO_RESPONSE = "no_response"
CALL_FAILED = "call_failed"
EMPTY = "empty"
REJECTED = "rejected"
LOADED = "loaded"

# Call parameters. Both tasks and responses have these columns.
CALL_COLUMNS = ("facility_code", "account_no", "request_type")
KEY_BY_COLUMN = {
    "account_no": "account_key",
    "facility_code": "facility_key",
    "request_type": "type_key",
}
CALL_KEY = tuple(KEY_BY_COLUMN.values())


def call_key() -> list[Column]:
    """Return the normalized `CALL_KEY` columns, the join key between tasks and responses."""
    return [canonical(column).alias(key) for column, key in KEY_BY_COLUMN.items()]


def checkout_body(performer: str) -> Column:
    """Build the JSON body of a task's checkout call, made on behalf of the user `performer`."""
    identifier = struct(
        lit("AccountNumber").alias("type"), text_or_empty("account_no").alias("value")
    )
    focus = struct(
        lit("Account").alias("type"),
        text_or_empty("request_type").alias("display"),
        identifier.alias("identifier"),
    )
    user = struct(lit("user").alias("type"), lit(performer).alias("code"))
    return to_json(struct(focus.alias("focus"), user.alias("performer")))


def build_pending_calls(worklist: DataFrame, performer: str) -> DataFrame:
    """Return one row per task pending checkout, with its call parameters and `body`."""
    return worklist.filter(is_claimable()).select(
        "worklist_id", *CALL_COLUMNS, checkout_body(performer).alias("body")
    )


def join_latest_responses(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each task to the `doc_id` and `call_error` of the latest response for its call key.

    Payloads are not read.
    """
    latest = (
        responses.dropna(subset=list(CALL_COLUMNS))
        .groupBy(*call_key())
        .agg(F.max(struct("received_at", "doc_id", "call_error")).alias("response"))
    )
    keyed_tasks = tasks.select("worklist_id", "facility_code", *call_key())
    joined = lookup_join(
        keyed_tasks, latest, CALL_KEY, "left", spread_by=["worklist_id"]
    )
    return joined.select(
        "worklist_id", "facility_code", "response.doc_id", "response.call_error"
    )


@discarding_intermediates()
def check_out_pending(
    store: Store,
    responses: DataFrame,
    context: RunContext,
    with_financials: bool = True,
    log_marks: Collection[str] = RUN_BOUNDARY_MARKERS,
    log_calls: bool = True,
) -> DataFrame:
    """Create a request for each pending task from its latest response, and return every task's outcome.

    The outcome is 'no_response', 'call_failed', 'empty', 'rejected' or 'loaded', and failures are
    isolated per task. A response shared by several tasks is parsed once, and each of those tasks
    gets its own request. The worklist is not modified. Disable `log_calls` if the calls were
    already logged when they were made.
    """
    batch = context.batch("checkout")
    if store.has_batch(batch):
        return store.read_batch(batch, CHECKOUTS)

    log = StepLog(store, context, INGEST, batch, log_marks)
    calls = materialize(
        join_latest_responses(store.read("worklist").filter(is_claimable()), responses),
        "calls",
    )
    responded_at = now()
    with meanwhile(
        store.spark, lambda: store.highest_id("requests", "req_id"), log.last_id
    ):
        parsed = stage_responses(calls, responses, with_financials)
    outcomes = materialize(with_outcome(calls, parsed), "checkout-outcomes")

    def build_log_lines(loaded_at: Column) -> list[Column]:
        return [
            *(call_log_lines(log.started, responded_at) if log_calls else ()),
            *load_log_lines(loaded_at),
        ]

    output_tables = {
        **build_request_tables(store, outcomes, parsed, context.host),
        QUARANTINE: rejected(parsed),
        RUN_LOG: log.events(outcomes, "task", "worklist_id", build_log_lines),
    }
    store.commit(batch, append=output_tables)
    return store.read_batch(batch, CHECKOUTS)


def stage_responses(
    calls: DataFrame, responses: DataFrame, with_financials: bool
) -> DataFrame:
    """Stage the responses matched to successful calls, parsing each only once."""
    return stage_account_documents(
        filter_documents_by_ids(responses, calls.filter(isnull("call_error"))),
        with_financials,
    )


def with_outcome(calls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add an `outcome` to each call, and replace `call_error` with the failure `cause`."""
    parse_results = parsed.select("doc_id", "reason", lit(True).alias("has_payload"))
    outcome = (
        when(isnull("doc_id"), NO_RESPONSE)
        .when(isnotnull("call_error"), CALL_FAILED)
        .when(isnull("has_payload"), EMPTY)
        .when(isnotnull("reason"), REJECTED)
        .otherwise(LOADED)
    )
    return lookup_join(
        calls, parse_results, ["doc_id"], "left", spread_by=["worklist_id"]
    ).select(
        *(column for column in calls.columns if column != "call_error"),
        outcome.alias("outcome"),
        coalesce("call_error", "reason").alias("cause"),
    )


def build_request_tables(
    store: Store, outcomes: DataFrame, parsed: DataFrame, host: str
) -> Tables:
    """Build a request and its financial rows per loaded outcome, plus all outcomes with their `req_id`."""
    is_loaded = col("outcome") == LOADED
    with_ids = assign_ids(
        outcomes.filter(is_loaded),
        ["worklist_id"],
        "req_id",
        store.highest_id("requests", "req_id"),
    )
    with_ids = materialize(with_ids, "new-request-ids")
    ids = with_ids.select("req_id", "doc_id")
    if fits_broadcast(ids):
        accounts = filter_accepted(parsed).join(broadcast(ids), "doc_id")
    else:
        accounts = materialized_lookup_join(
            ids, filter_accepted(parsed), ["doc_id"], "inner", spread_by=["req_id"]
        )
    checkouts = with_ids.unionByName(
        outcomes.filter(~is_loaded), allowMissingColumns=True
    )
    return {**build_account_tables(accounts, host), CHECKOUTS: checkouts}


def call_log_lines(sent_at: Column, ended_at: Column) -> list[Column]:
    """Build the log lines for a task's call from `outcome` and `cause`. An empty response has no result line."""
    outcome = col("outcome")
    subject = concat(
        lit("task "), "worklist_id", lit(" at "), trim(text_or_empty("facility_code"))
    )
    cause = when(outcome == NO_RESPONSE, "No response").when(
        outcome == CALL_FAILED, col("cause")
    )
    return [
        line(sent_at, concat(lit("Checkout sent for "), subject)),
        *build_outcome_lines(
            ended_at,
            "Checkout",
            when(outcome != EMPTY, subject),
            cause,
            success="answered",
        ),
    ]


def load_log_lines(loaded_at: Column) -> list[Column]:
    """Build the log lines for a task whose response was loaded or rejected."""
    subject = when(
        col("outcome").isin(LOADED, REJECTED), concat(lit("task "), "worklist_id")
    )
    return build_outcome_lines(loaded_at, "Load", subject, col("cause"))


def find_mismatched_fields(responses: DataFrame) -> DataFrame:
    """Return one row per field in which a valid response differs from its call parameters.

    The comparison ignores case and trailing spaces, and treats all blank values as equal.
    """

    def build_field_pair(call_column: str, response_column: str) -> Column:
        return struct(
            lit(response_column).alias("field_name"),
            col(f"call.{call_column}").alias("asked"),
            col(response_column).alias("answered"),
        )

    accounts = filter_accepted(
        parse_account_documents(
            responses.withColumn("call", struct(*CALL_COLUMNS)), keep=["call"]
        )
    )
    pairs = map(
        build_field_pair,
        CALL_COLUMNS,
        ("facility_code", "account_number", "request_type"),
    )
    fields = accounts.select("doc_id", inline(array(*pairs)))
    return fields.filter(
        ~normalize_code_or_null("asked").eqNullSafe(normalize_code_or_null("answered"))
    )
