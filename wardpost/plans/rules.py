"""The business rules that dismiss a task or a request.

Each rule is a projection, so any number of them run in the stage that produces the rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from wardpost import schemas
from wardpost.functions.columns import any_of, state_code
from wardpost.functions.text import append_message, text_equals

REQUIRED_ADDRESS_COLUMNS = (
    "address_line1",
    "address_city",
    "address_state",
    "zip_code",
)


@dataclass(frozen=True)
class Dismissal:
    """What happens to a row that breaks a rule, besides getting the dismissed status."""

    validation_msg: str
    exception_msg: str
    locks: bool = True
    keeps_earlier_messages: bool = True


# The messages are data: the source system and staff match on their exact wording.
BAD_DEBT = Dismissal(
    "Unable to process. Account in bad debt",
    "Business rule - Dismissed request - account in bad debt",
    keeps_earlier_messages=False,
)
INCOMPLETE_ADDRESS = Dismissal(
    "Unable to process. Incomplete address fields",
    "Business rule - Dismissed request - incomplete address fields",
    keeps_earlier_messages=False,
)
MISSING_NAME = Dismissal(
    "Patient Name is missing.",
    "Business rule - Dismissed request - Patient Name is missing",
)
NO_CHARGES = Dismissal(
    "Unable to process. Charges and payments data unavailable.",
    "Business rule - Under review request - charges and payments data unavailable",
    locks=False,
)


def is_bad_debt() -> Column:
    """The task's account has been handed to debt collection."""
    return text_equals("account_type", lit("BD"))


def lacks_address() -> Column:
    """A part of the address without which no mail arrives is null."""
    return any_of(isnull(column) for column in REQUIRED_ADDRESS_COLUMNS)


def lacks_name() -> Column:
    """There is nobody to address the mail to."""
    return isnull("patient_name")


def dismiss(rows: DataFrame, broken: Column, dismissal: Dismissal) -> DataFrame:
    """Apply a dismissal to the rows for which `broken` is true; leave the others as they are."""
    changes = {"status_code": state_code(schemas.DISMISSED)}
    if dismissal.locks:
        changes["lock_flag"] = state_code(schemas.LOCKED)
    for column, message in (
        ("validation_msg", dismissal.validation_msg),
        ("exception_msg", dismissal.exception_msg),
    ):
        changes[column] = (
            append_message(column, message)
            if dismissal.keeps_earlier_messages
            else lit(message)
        )
    return rows.withColumns(
        {
            column: when(broken, new).otherwise(col(column))
            for column, new in changes.items()
        }
    )


def dismiss_bad_debt(tasks: DataFrame) -> DataFrame:
    """Dismiss and lock the tasks whose account is in bad debt."""
    return dismiss(tasks, is_bad_debt(), BAD_DEBT)


def dismiss_incomplete_address(requests: DataFrame) -> DataFrame:
    """Dismiss and lock the requests that cannot be addressed. The second line is optional."""
    return dismiss(requests, lacks_address(), INCOMPLETE_ADDRESS)


def dismiss_missing_name(requests: DataFrame) -> DataFrame:
    """Dismiss and lock the requests without a patient name."""
    return dismiss(requests, lacks_name(), MISSING_NAME)


def dismiss_no_charges(requests: DataFrame, has_charges: Column) -> DataFrame:
    """Dismiss, without locking, the requests for which nothing was billed."""
    return dismiss(requests, ~has_charges, NO_CHARGES)


def validate_requests(
    requests: DataFrame, has_charges: Column | None = None
) -> DataFrame:
    """Apply the request rules in their order. Without `has_charges`, charges are not asked for."""
    checked = dismiss_missing_name(dismiss_incomplete_address(requests))
    return checked if has_charges is None else dismiss_no_charges(checked, has_charges)
