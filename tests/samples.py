"""Factories for synthetic test documents and rows. All defaults are valid."""

import json
from datetime import date, datetime

from pyspark.sql import SparkSession

from tests.support import at, create_df
from wardpost.plans.fulfilment.forms import FormTables


def task(
    request_no: str | None = "R1", account: str = "A1", account_type: str = "Account-AR"
) -> dict:
    focus = {"reference": request_no, "display": "F1", "type": account_type}
    return {
        "focus": focus
        | {"identifier": {"value": account}, "supplement": {"value": "M1"}}
    }


def worklist_document(doc_id: int, *tasks: dict, **columns) -> dict:
    payload = json.dumps(
        [{"partOf": {"identifier": {"value": "CHRTY"}}, "task": tasks}]
    )
    return {
        "doc_id": doc_id,
        "received_at": at(),
        "request_type": "CHRTY",
        "payload": payload,
    } | columns


def charge(amount: object = 10, units: object = 1, day: object = "2023-05-01") -> dict:
    service = {"supplement": {"value": units}}
    return {
        "chargeDesc": "Assay",
        "date": day,
        "service": service,
        "amount": {"value": amount},
    }


ADDRESS = {"line": ["1 Way"], "city": "Town", "state": "ZZ", "postalCode": "00001"}


def make_account_payload(patient: dict | None = None, **account) -> str:
    """Build a JSON payload from valid defaults and the given `Patient` and `Account` field overrides."""
    default_patient = {
        "mrn": "M1",
        "dateOfBirth": "1980-02-03",
        "name": [{"given": ["Ann"], "family": "Lee"}],
        "address": [ADDRESS],
    }
    default_account = {
        "accountNumber": "A1",
        "facilityCode": "F1",
        "meta": {"tag": [{"code": "CHRTY"}]},
        "summary": {"charged": {"value": 10}},
        "charge": [charge()],
        "payment": [{"type": "Card", "paymentPlan": {"amount": {"value": 7}}}],
        "adjustment": [{"type": "Relief", "amount": {"value": 3}}],
    }
    return json.dumps(
        {
            "Patient": default_patient | (patient or {}),
            "Account": default_account | account,
        }
    )


def account_document(doc_id: int, account: str = "A1", **columns) -> dict:
    request_params = {
        "facility_code": "F1",
        "account_no": account,
        "request_type": "CHRTY",
    }
    return {
        "doc_id": doc_id,
        "received_at": at(),
        **request_params,
        "payload": make_account_payload(accountNumber=account),
    } | columns


def request_row(req_id: int, **columns) -> dict:
    """Build an unlocked, pending request for a facility that has a form and a template."""
    identity = {
        "account_number": f"A{req_id}",
        "facility_code": "F1",
        "patient_name": "Ann Lee",
        "mrn": "M1",
    }
    state = {"status_code": 1, "stage_code": 0, "lock_flag": 0}
    return {
        "req_id": req_id,
        "req_date": date(2023, 10, 2),
        "request_type": "CHRTY",
        **identity,
        **state,
    } | columns


def make_task_row(worklist_id: int, **columns) -> dict:
    """Build an unlocked, pending task that matches the `request_row` with the same ID."""
    identity = {
        "account_no": f"A{worklist_id}",
        "facility_code": "F1",
        "mrn": "M1",
        "request_type": "CHRTY",
    }
    state = {"status_code": 1, "stage_code": 0, "lock_flag": 0}
    return {
        "worklist_id": worklist_id,
        "req_date": date(2023, 10, 2),
        **identity,
        **state,
    } | columns


def command(
    update_id: int,
    req_id: int | None,
    new_code: int | None,
    issued_at: datetime,
    **columns,
) -> dict:
    """Build an update command that sets a request's status."""
    values = {
        "update_id": update_id,
        "req_id": req_id,
        "new_code": new_code,
        "issued_at": issued_at,
    }
    return values | {"target_field": "status"} | columns


FACILITY_MAP = [
    {
        "map_id": 1,
        "facility_code": "F1",
        "hospital_name": "One",
        "application_name": "Aid",
        "num_of_pages": 2,
    },
    {
        "map_id": 2,
        "facility_code": "F2",
        "hospital_name": "Two",
        "application_name": "Lost",
        "num_of_pages": 1,
    },
]


def forms(spark: SparkSession) -> FormTables:
    """Build form tables where F1 is fully configured, F2 has no template and other facilities are unmapped."""
    return FormTables(
        create_df(spark, "facility_map", FACILITY_MAP),
        create_df(spark, "template_files", [{"file_name": "AID.PDF"}]),
    )
