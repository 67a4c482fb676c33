"""Parse and load account documents. Each holds one patient and account, with totals and line items."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnotnull, size, when

from wardpost import schemas
from wardpost.functions.columns import any_of
from wardpost.functions.json_values import AMOUNT, DATE, SMALLINT
from wardpost.functions.text import blank_to_null, exceeds_width, full_name
from wardpost.operators.numbering import assign_ids_materialized
from wardpost.operators.shredding import (
    RepeatedField,
    Field,
    compute_once,
    shred,
    unnest,
    unnest_outer,
)
from wardpost.plans.intake.documents import (
    BAD_VALUE,
    MALFORMED,
    MULTIPLE_ADDRESSES,
    TOO_WIDE,
    filter_accepted,
    drop_blank_documents,
    rejected,
    stage_documents,
)
from wardpost.plans.rules import lacks_address, lacks_name, validate_requests
from wardpost.plans.states import add_initial_state
from wardpost.session import meanwhile
from wardpost.settings import RunContext
from wardpost.sources.store import Store, Tables
from wardpost.sources.workspace import discarding_intermediates

QUARANTINE = "account_quarantine"

# The JSON path of each column in an account document, with its type or truncation width.
_HEADER_LAYOUT = (
    Field("account_number", "Account.accountNumber", width=40),
    Field("facility_code", "Account.facilityCode", width=4),
    Field("request_type", "Account.meta.tag[0].code"),
    Field("given_name", "Patient.name[0].given[0]"),
    Field("family_name", "Patient.name[0].family"),
    Field("mrn", "Patient.mrn", width=40),
    Field("dob", "Patient.dateOfBirth", DATE),
    Field("guarantor_name", "Patient.identifier[0].value", width=100),
    RepeatedField(
        "addresses",
        "Patient.address",
        (
            Field("address_line1", "line[0]", width=100),
            Field("address_line2", "line[1]", width=100),
            Field("address_city", "city", width=20),
            Field("address_state", "state", width=20),
            Field("zip_code", "postalCode", width=20),
        ),
    ),
)
_FINANCIALS_LAYOUT = (
    RepeatedField(
        "summary",
        "Account.summary",
        (
            Field("charge_amt", "charged.value", AMOUNT),
            Field("paid_amt", "paid.value", AMOUNT),
            Field("adjustment_amt", "contractualAdjustment.value", AMOUNT),
            RepeatedField(
                "patient_shares",
                "patientSummary",
                (Field("patient_paid_amt", "paid.value", AMOUNT),),
            ),
            RepeatedField(
                "payer_shares",
                "payerSummary",
                (Field("payer_paid_amt", "paid.value", AMOUNT),),
            ),
        ),
    ),
    RepeatedField(
        "charges",
        "Account.charge",
        (
            Field("charge_desc", "chargeDesc", width=2000),
            Field("posted_date", "date", DATE),
            Field("charge_code", "chargeItemCode", width=20),
            Field("gl_code", "glCode", width=20),
            Field("units", "service.supplement.value", SMALLINT),
            Field("charge_amt", "amount.value", AMOUNT),
        ),
    ),
    RepeatedField(
        "payments",
        "Account.payment",
        (
            Field("payment_desc", "type", width=2000),
            Field("posted_date", "date", DATE),
            Field("remittance_code", "remittanceCode", width=20),
            Field("payment_type", "paymentMode.type", width=10),
            Field("payer_plan_name", "payerPlan.display", width=2000),
            Field("payment_amt", "paymentPlan.amount.value", AMOUNT),
        ),
    ),
    RepeatedField(
        "adjustments",
        "Account.adjustment",
        (
            Field("adjustment_desc", "type", width=2000),
            Field("posted_date", "date", DATE),
            Field("payer_plan_name", "payerPlan.display", width=2000),
            Field("adjustment_amt", "amount.value", AMOUNT),
        ),
    ),
)

FINANCIAL_TABLES = tuple(field.name for field in _FINANCIALS_LAYOUT)

# Request columns extracted from the account document.
REQUEST_FIELDS = (
    "account_number",
    "facility_code",
    "request_type",
    "patient_name",
    "mrn",
    "dob",
    "guarantor_name",
    *schemas.ADDRESS_COLUMNS,
)


def parse_account_documents(
    documents: DataFrame,
    tables: Collection[str] = (),
    with_financials: bool = True,
    keep: Sequence[str] = (),
    any_size: bool = True,
) -> DataFrame:
    """Parse each non-blank document into one row of request fields, with a `reason` and `payload` if rejected.

    Each financial table in `tables` becomes an array column. The others are only validated, or
    not read at all if `with_financials` is false. A document missing a name or a complete
    address has no financial rows, so invalid financial values cannot cause its rejection.
    `keep` lists extra columns of `documents` to pass through, and `any_size` is forwarded to `shred`.
    """
    financials = _FINANCIALS_LAYOUT if with_financials else ()
    selected = [field for field in financials if field.name in tables]
    validate_only = [field for field in financials if field.name not in tables]
    shredded = shred(
        drop_blank_documents(documents),
        "payload",
        (*_HEADER_LAYOUT, *selected),
        validate_only,
        any_size=any_size,
    )
    normalized = shredded.withColumns(_request_fields()).withColumn(
        "mailable", ~(lacks_address() | lacks_name())
    )

    bad_values = [col("failed.dob")] + [
        col("mailable") & col(f"failed.{field.name}") for field in financials
    ]
    reason = (
        when(~col("well_formed"), MALFORMED)
        .when(size("addresses") > 1, MULTIPLE_ADDRESSES)
        .when(
            any_of(
                exceeds_width(name, schemas.WIDTHS[name])
                for name in ("request_type", "patient_name")
            ),
            TOO_WIDE,
        )
        .when(any_of(bad_values), BAD_VALUE)
    )
    return compute_once(
        normalized.withColumn("reason", reason),
        ["doc_id", "received_at", *keep],
        reason=col("reason"),
        payload=when(isnotnull("reason"), col("payload")),
        **{name: col(name) for name in REQUEST_FIELDS},
        **{
            name: when(col("mailable"), col(name)).otherwise(array()) for name in tables
        },
    )


def parse_valid_accounts(
    documents: DataFrame, tables: Collection[str] = ()
) -> DataFrame:
    """Return the request fields and the selected financial arrays of each valid document."""
    return filter_accepted(parse_account_documents(documents, tables))


def financial_rows(accounts: DataFrame, table: str, keep: Sequence[str]) -> DataFrame:
    """Explode one financial array into rows, passing through the document columns in `keep`.

    A summary entry produces one row for each combination of its patient and payer shares.
    """
    if table != "summary":
        return unnest(accounts, table, keep, position="line_no")
    return unnest_outer(
        unnest_outer(unnest(accounts, table, keep), "patient_shares"), "payer_shares"
    )


def build_account_tables(accounts: DataFrame, host: str) -> Tables:
    """Split accepted accounts that have a `req_id` into validated requests and their financial rows."""
    tables = [table for table in FINANCIAL_TABLES if table in accounts.columns]

    def build_requests() -> DataFrame:
        validated = validate_requests(
            add_initial_state(accounts, host), size("charges") > 0 if tables else None
        )
        return validated.select("doc_id", *schemas.REQUESTS.names)

    return {
        "requests": build_requests,
        **{
            table: partial(financial_rows, accounts, table, ["req_id"])
            for table in tables
        },
    }


def stage_account_documents(documents: DataFrame, with_financials: bool) -> DataFrame:
    """Parse and materialize the documents once for reuse across all output tables."""
    tables = FINANCIAL_TABLES if with_financials else ()
    return stage_documents(
        documents,
        partial(
            parse_account_documents, tables=tables, with_financials=with_financials
        ),
    )


def account_additions(store: Store, parsed: DataFrame, host: str) -> Tables:
    """Build the rows to append to the requests, financial and quarantine tables from staged documents."""
    with_ids = assign_ids_materialized(
        filter_accepted(parsed),
        "doc_id",
        "req_id",
        after=store.highest_id("requests", "req_id"),
    )
    return {**build_account_tables(with_ids, host), QUARANTINE: rejected(parsed)}


@discarding_intermediates()
def load_accounts(
    store: Store,
    documents: DataFrame,
    context: RunContext,
    with_financials: bool = True,
) -> DataFrame:
    """Create one request per valid document, commit all tables atomically and return the new requests."""
    batch = context.batch("accounts")
    if not store.has_batch(batch):
        with meanwhile(store.spark, lambda: store.highest_id("requests", "req_id")):
            parsed = stage_account_documents(documents, with_financials)
        store.commit(batch, append=account_additions(store, parsed, context.host))
    return store.read_batch(batch, "requests")


def _request_fields() -> dict[str, Column]:
    """Build the string columns of `REQUEST_FIELDS` from a shredded document. Blanks become null; nothing is trimmed."""
    address = get("addresses", 0)
    string_columns = (
        "account_number",
        "facility_code",
        "request_type",
        "mrn",
        "guarantor_name",
    )
    return {
        **{name: blank_to_null(name) for name in string_columns},
        **{name: blank_to_null(address[name]) for name in schemas.ADDRESS_COLUMNS},
        "patient_name": full_name("given_name", "family_name"),
    }
