"""Generate small synthetic test tables with frequent key collisions.

Covers cases too rare in the sample data to test reliably: low-cardinality keys with inconsistent
formatting, tied timestamps, many nulls, and a skewed key that accounts for about half of the rows.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import at, write_tables

FACILITIES = ["F1"] * 9 + ["f1", "F1 ", " F1", "F2", "F2", "F3", "F4", "F5", "", None]
ACCOUNTS = ["A1"] * 9 + ["a1 ", "A2", "A3", "A/4", 'A"5', " ", None]
MRNS = ["M1"] * 9 + ["m1", "M2", "M3", "M4", "M5", "M6", "", None]
REQUEST_TYPES = ["CHRTY"] * 9 + ["chrty ", "CSUCF", "EST", " EST", "", None]
NAMES = ["Ann Lee"] * 4 + [
    "ann lee ",
    " Ann Lee",
    "Ann Lea",
    "Anne Leé",
    "ANNE LEÉ",
    "A",
    "Bo\\ O'Neil,\nJr",
    "",
    None,
]
MESSAGES = [None, None, "", "Bad zip", " bad ZIP ; Other;;bad zip", ";"]
LOG_MESSAGES = [
    *["Checkout sent for task 1 at F1"] * 6,
    *["Checkout answered for task 1 at F1"] * 4,
    "Checkout failed for task 1 at F1",
    "Checkout sent for task 01 at f1",
    "Checkout sent for task 1 at F1\n",
    "checkout sent for task 1 at F1",
    "Delivery failed for request 7 failed for good",
    ' Code 503, "busy" \\ retry in 12 s\r\n  at line 3 ',
    "Run started",
    "Run ended",
    "",
    None,
]
# Amounts and units as raw JSON. The last few values in each list fail type conversion.
AMOUNTS = [
    "10",
    "10.5",
    '"-3.255"',
    "0.004",
    "99999999.994",
    '" "',
    "null",
    "[1]",
] * 20 + ['"1,2"', "99999999.995"]
UNITS = ["1", '"-2"', "32767", '""', "null", "{}"] * 20 + ["1.5", "32768", "true"]
DATES = ["2023-05-01", "2023-05-02", "2023-06-30T23:30:00-05:00", "", None] * 30 + [
    "2023-02-30",
    "2023-5-1",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "\n",
    "<html>",
    '{"Patient": {',
    "{} {}",
    "7",
    "null",
    "[]",
    "{}",
]


def write_key_collision_tables(output_dir: Path, seed: int) -> str:
    """Write tables with colliding keys to a directory. Output is deterministic for a given seed."""
    generator = _RowGenerator(random.Random(seed))
    request_ids = generator.ids(300)
    foreign_keys = [request_ids[0]] * 40 + request_ids[:40] + [-5]
    tables = {
        "worklist": [generator.task(worklist_id) for worklist_id in generator.ids(200)],
        "requests": [generator.request(request_id) for request_id in request_ids],
        "charges": [generator.charge(foreign_keys) for _ in range(400)],
        "request_updates": generator.with_copies(
            [
                generator.update(update_id, foreign_keys)
                for update_id in generator.ids(300)
            ]
        ),
        "fulfil_attempts": [
            generator.attempt(attempt_id, foreign_keys)
            for attempt_id in generator.ids(200)
        ],
        "run_events": generator.with_copies(
            [generator.event(event_id) for event_id in generator.ids(400)]
        ),
        "worklist_documents": [
            generator.worklist_document(doc_id) for doc_id in generator.ids(60)
        ],
        "account_documents": [
            generator.account_document(doc_id) for doc_id in generator.ids(200)
        ],
        "mail_files": [
            (request_id, "_old.DAT", at(), "stale\r\n")
            for request_id in {-5, *request_ids[::3]}
        ],
    }
    return write_tables(output_dir, **tables, **_build_facility_tables())


def _build_facility_tables() -> dict[str, list]:
    facilities = [
        ("F1", None, 1),
        ("f1 ", "Aid", 2),
        ("F1", "Late", 3),
        ("F2", "AID", 4),
        ("F3", "Lost", 1),
    ]
    facilities += [("F4", "Aid", None), ("", "Aid", 1), ("TOO LONG", "Aid", 1)]
    exceptions = [
        ("F1", "CHRTY, chrty,,"),
        ("f1", " EST ,\tCSUCF"),
        ("F2", None),
        ("F3", ""),
        ("F4", "CHRTY|EST"),
    ]
    return {
        "facility_map": [
            (i, code, f"Hospital {i}", template, pages)
            for i, (code, template, pages) in enumerate(facilities)
        ],
        "exception_list": [
            {"exception_id": i, "facility_code": code, "request_types": types}
            for i, (code, types) in enumerate(exceptions)
        ],
        "template_files": [
            {"file_name": name, "modified_at": at(), "content": b"form"}
            for name in ("aid.PDF", "Aid.pdf", "Late.pdf", "Lost.pdf.bak")
        ],
    }


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def ids(self, count: int) -> list[int]:
        return self.chance.sample(
            [*range(1, count), *range(2**40, 2**40 + count)], count
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.chance.sample(rows, 30) + rows[:1] * 100
        return self.chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    def day(self) -> date | None:
        offset = self.pick(
            [-200, -31, -30, -1, 0, 0, 0, 1, 29, 30, 60, 61, 83, 84, 90, 95, None]
        )
        return None if offset is None else at().date() + timedelta(days=offset)

    def moment(self):
        days = self.pick([-1, 0, 0, 0, 6, 7])
        half_hours = self.pick(range(8))
        return at(days=days, minutes=30 * half_hours, microseconds=self.pick([0, 0, 1]))

    def state(self) -> dict:
        return {
            "req_date": self.day(),
            "facility_code": self.pick(FACILITIES),
            "request_type": self.pick(REQUEST_TYPES),
            "mrn": self.pick(MRNS),
            "status_code": self.pick([1, 1, 1, 1, 1, 2, 3, 3, 4, 9, None]),
            "stage_code": self.pick([0, 0, 0, 1, 2, None]),
            "lock_flag": self.pick([0, 0, 0, 1, 1, None]),
            "validation_msg": self.pick(MESSAGES),
            "exception_msg": self.pick(MESSAGES),
        }

    def task(self, worklist_id: int) -> dict:
        return self.state() | {
            "worklist_id": worklist_id,
            "request_no": self.pick(["R1", "r1 ", "R2", "", None]),
            "account_no": self.pick(ACCOUNTS),
            "account_type": self.pick(["AR", "bd ", "over ten letters", None]),
        }

    def request(self, request_id: int) -> dict:
        address_columns = (
            "address_line1",
            "address_line2",
            "address_city",
            "address_state",
            "zip_code",
        )
        return self.state() | {
            "req_id": request_id,
            "account_number": self.pick(ACCOUNTS),
            "patient_name": self.pick(NAMES),
            "dob": self.pick([date(1900, 1, 1)] * 3 + [date(1980, 2, 3), None]),
            **{
                column: self.pick(["x"] * 10 + ["", None]) for column in address_columns
            },
        }

    def charge(self, request_ids: list[int]) -> dict:
        amount = self.pick(
            [
                "10.00",
                "10.00",
                "0.05",
                "2.00",
                "50.00",
                "50.01",
                "999.99",
                "0",
                "-10.00",
                None,
            ]
        )
        return {
            "req_id": self.pick(request_ids),
            "charge_desc": self.pick(["Assay", "assay", "Tablet", None]),
            "posted_date": self.day(),
            "charge_code": self.pick(["C1", "C1", "c1 ", "C2", " ", None]),
            "gl_code": self.pick(["G1", "g1 ", "G2", "", None]),
            "units": self.pick([1, 1, 1, 2, 3, 0, -1, None]),
            "charge_amt": amount and Decimal(amount),
        }

    def update(self, update_id: int, request_ids: list[int]) -> dict:
        return {
            "update_id": update_id,
            "issued_at": self.moment(),
            "req_id": self.pick([*request_ids, None]),
            "target_field": self.pick(
                ["status", "status", "status", "stage", "Status"]
            ),
            "new_code": self.pick([1, 3, 4, 4, 200, None]),
        }

    def attempt(self, attempt_id: int, request_ids: list[int]) -> dict:
        error_columns = (
            "template_error",
            "write_error",
            "stage_error",
            "delivery_error",
            "status_error",
        )
        return {
            "attempt_id": attempt_id,
            "req_id": self.pick(request_ids),
            "host_name": self.pick(["h1", "h2"]),
            "user_name": self.pick(["u1", None]),
            "started_at": self.moment(),
            "ended_at": self.pick([self.moment(), self.moment(), None]),
            **{
                column: self.pick([None] * 8 + ["", "Disk 3 is full"])
                for column in error_columns
            },
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "logged_at": self.moment(),
            "host_name": self.pick(["h1"] * 12 + ["007", "a/b: c%20 ", ""]),
            "process_name": self.pick(["ingest"] * 5 + ["fulfil"]),
            "log_level": self.pick(
                [
                    "INFO",
                    "ERROR",
                    "ERROR",
                    "error",
                    "ERROR ",
                    "fatal",
                    "warn",
                    "TRACE",
                    None,
                ]
            ),
            "current_task": self.pick(["X:\\jobs\\", "", " ", None]),
            "message": self.pick(LOG_MESSAGES),
        }

    def node(self, make_entry) -> object:
        """Generate a JSON list field as an array, a single object, null or a string."""
        entries = [
            self.pick([make_entry()] * 9 + [None, 5])
            for _ in range(self.pick(range(5)))
        ]
        return self.pick([entries] * 6 + [make_entry(), make_entry(), None, "none"])

    def worklist_document(self, doc_id: int) -> dict:
        def make_task() -> dict:
            focus = {
                "reference": self.pick(
                    ["R1", "R7", "r7 ", "R7", 8, f"R{doc_id}", " ", None] * 10
                    + ["R" * 41]
                ),
                "display": self.pick([*FACILITIES, "F1  -East", {"text": "F1"}]),
                "type": self.pick(
                    ["Account-AR", "Account-AR", "account-Account-bd ", None]
                ),
                "identifier": {"value": self.pick(ACCOUNTS)},
                "supplement": {
                    "value": self.pick([*MRNS, "[M1]", "M" * 40 + " " * 10 + "cut"])
                },
            }
            return {self.pick(["focus"] * 20 + ["Focus"]): focus}

        groups = self.node(
            lambda: {
                "partOf": {"identifier": {"value": self.pick(REQUEST_TYPES)}},
                "task": self.node(make_task),
            }
        )
        payload = self.pick([json.dumps(groups)] * 50 + MALFORMED_PAYLOADS)
        return {
            "doc_id": doc_id,
            "received_at": self.moment(),
            "request_type": self.pick(["CHRTY", "csucf ", "EST"]),
            "payload": payload,
        }

    def account_document(self, doc_id: int) -> dict:
        def make_raw_value(choices: list[str]) -> dict:
            return {"value": f"<{self.pick(choices)}>".replace('"', "'")}

        def make_line_item() -> dict:
            return {
                "chargeDesc": self.pick(["Assay", "{not an object}", " ", 12, ["x"]]),
                "type": "Card",
                "date": self.pick(DATES),
                "payerPlan": {"display": self.pick(["Gold", "gold ", " ", None])},
                "paymentMode": {"type": "Longer than ten"},
                "service": {"supplement": make_raw_value(UNITS)},
                "amount": make_raw_value(AMOUNTS),
                "paymentPlan": {"amount": make_raw_value(AMOUNTS)},
            }

        def make_summary() -> dict:
            payment_summaries = {
                name: self.node(lambda: {"paid": make_raw_value(AMOUNTS)})
                for name in ("patientSummary", "payerSummary")
            }
            return payment_summaries | {
                name: make_raw_value(AMOUNTS)
                for name in ("charged", "paid", "contractualAdjustment")
            }

        address = {
            "line": self.pick(
                [["1 Way"]] * 5
                + [["1 way "], ["1 Way", "Apt 2"], ["2 Road", " "], "1 Way"]
            ),
            "city": self.pick(["Town"] * 12 + [" " * 20 + "cut", {"text": "Town"}]),
            "state": "ZZ",
            "postalCode": self.pick(["123", 123]),
        }
        patient_name = {
            "given": [self.pick(["Ann"] * 30 + ["", None, "A" * 99])],
            "family": self.pick(["Lee"] * 9 + [""]),
        }
        document = {
            "Patient": {
                "mrn": self.pick(MRNS),
                "dateOfBirth": self.pick(DATES),
                "name": self.pick([[patient_name]] * 15 + [patient_name]),
                "address": self.pick(
                    [[address]] * 15 + [address, [address, None], [None], None]
                ),
            },
            "Account": {
                "accountNumber": self.pick(ACCOUNTS),
                "facilityCode": self.pick(FACILITIES),
                "meta": {
                    "tag": [
                        {
                            "code": self.pick(
                                [*REQUEST_TYPES, *REQUEST_TYPES, "TOO WIDE"]
                            )
                        }
                    ]
                },
                "summary": self.node(make_summary),
                **{
                    line_type: self.node(make_line_item)
                    for line_type in ("charge", "payment", "adjustment")
                },
            },
        }
        # The angle-bracket markers preserve exact numeric literals, which a float conversion would alter.
        payload = (
            json.dumps(document).replace('"<', "").replace('>"', "").replace("'", '"')
        )
        return {
            "doc_id": doc_id,
            "received_at": self.moment(),
            "facility_code": self.pick(FACILITIES),
            "account_no": self.pick(ACCOUNTS),
            "request_type": self.pick(REQUEST_TYPES),
            "call_error": self.pick([None] * 9 + ["Timed out"]),
            "payload": self.pick([payload] * 90 + MALFORMED_PAYLOADS),
        }
