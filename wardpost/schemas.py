"""Table schemas, column widths and state codes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of status_code.
PENDING = 1
IN_REVIEW = 2
DISMISSED = 3
COMPLETED = 4
# Values of stage_code.
NEW, MAIL_WRITTEN = 0, 1
# Values of lock_flag.
FREE, LOCKED = 0, 1

_ID = LongType()
_TEXT = StringType()
_SMALL = ShortType()
_DATE = DateType()
_TIME = TimestampType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WORKLIST_DOCUMENTS = _build_schema(
    doc_id=_ID, received_at=_TIME, request_type=_TEXT, payload=_TEXT
)

ACCOUNT_DOCUMENTS = _build_schema(
    doc_id=_ID,
    received_at=_TIME,
    facility_code=_TEXT,
    account_no=_TEXT,
    request_type=_TEXT,
    call_error=_TEXT,
    payload=_TEXT,
)

_QUEUE_STATE = {
    "status_code": _SMALL,
    "stage_code": _SMALL,
    "lock_flag": _SMALL,
    "validation_msg": _TEXT,
    "user_name": _TEXT,
    "exception_msg": _TEXT,
}

WORKLIST = _build_schema(
    worklist_id=_ID,
    req_date=_DATE,
    request_type=_TEXT,
    request_no=_TEXT,
    facility_code=_TEXT,
    mrn=_TEXT,
    account_no=_TEXT,
    account_type=_TEXT,
    **_QUEUE_STATE,
)

REQUESTS = _build_schema(
    req_id=_ID,
    req_date=_DATE,
    account_number=_TEXT,
    facility_code=_TEXT,
    request_type=_TEXT,
    patient_name=_TEXT,
    mrn=_TEXT,
    dob=_DATE,
    guarantor_name=_TEXT,
    address_line1=_TEXT,
    address_line2=_TEXT,
    address_city=_TEXT,
    address_state=_TEXT,
    zip_code=_TEXT,
    **_QUEUE_STATE,
)

CHARGES = _build_schema(
    req_id=_ID,
    charge_desc=_TEXT,
    posted_date=_DATE,
    charge_code=_TEXT,
    gl_code=_TEXT,
    units=_SMALL,
    charge_amt=AMOUNT,
)

REQUEST_UPDATES = _build_schema(
    update_id=_ID, issued_at=_TIME, req_id=_ID, target_field=_TEXT, new_code=_SMALL
)

# Steps of a fulfilment attempt, in execution order.
ATTEMPT_STEPS = ("template", "write", "stage", "delivery", "status")
ATTEMPT_ERRORS = tuple(f"{step}_error" for step in ATTEMPT_STEPS)

FULFIL_ATTEMPTS = _build_schema(
    attempt_id=_ID,
    req_id=_ID,
    host_name=_TEXT,
    user_name=_TEXT,
    started_at=_TIME,
    ended_at=_TIME,
    **dict.fromkeys(ATTEMPT_ERRORS, _TEXT),
)

RUN_EVENTS = _build_schema(
    event_id=_ID,
    logged_at=_TIME,
    host_name=_TEXT,
    process_name=_TEXT,
    log_level=_TEXT,
    current_task=_TEXT,
    message=_TEXT,
)

FACILITY_MAP = _build_schema(
    map_id=_ID,
    facility_code=_TEXT,
    hospital_name=_TEXT,
    application_name=_TEXT,
    num_of_pages=IntegerType(),
)

EXCEPTION_LIST = _build_schema(
    exception_id=_ID, facility_code=_TEXT, facility_name=_TEXT, request_types=_TEXT
)

TEMPLATE_FILES = _build_schema(file_name=_TEXT, modified_at=_TIME, content=BinaryType())

MAIL_FILES = _build_schema(
    req_id=_ID, file_name=_TEXT, modified_at=_TIME, content=_TEXT
)

TABLES = {
    "worklist_documents": WORKLIST_DOCUMENTS,
    "account_documents": ACCOUNT_DOCUMENTS,
    "worklist": WORKLIST,
    "requests": REQUESTS,
    "charges": CHARGES,
    "request_updates": REQUEST_UPDATES,
    "fulfil_attempts": FULFIL_ATTEMPTS,
    "run_events": RUN_EVENTS,
    "facility_map": FACILITY_MAP,
    "exception_list": EXCEPTION_LIST,
    "template_files": TEMPLATE_FILES,
    "mail_files": MAIL_FILES,
}

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "zip_code",
)

# Declared width in characters of each string column, shared across all tables.
WIDTHS = {
    "facility_code": 4,
    "request_type": 5,
    "account_type": 10,
    "address_city": 20,
    "address_state": 20,
    "zip_code": 20,
    "request_no": 40,
    "mrn": 40,
    "account_no": 40,
    "account_number": 40,
    "user_name": 40,
    "application_name": 60,
    "patient_name": 100,
    "guarantor_name": 100,
    "address_line1": 100,
    "address_line2": 100,
    "facility_name": 100,
    "hospital_name": 120,
}
