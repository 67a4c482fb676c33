"""Tests for document ingestion: rejection reasons, dismissal rules and idempotent loads."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.samples import (
    ADDRESS,
    account_document,
    make_account_payload,
    charge,
    request_row,
    task,
    make_task_row,
    worklist_document,
)
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows
from wardpost.plans import rules
from wardpost.plans.defaults import CONTEXT, INGESTION
from wardpost.plans.intake import accounts, checkout, worklists
from wardpost.plans.intake.current_accounts import CURRENT_ACCOUNTS, upsert_accounts
from wardpost.plans.intake.fetching import fetch_accounts
from wardpost.plans.intake.payload_profile import profile_paths
from wardpost.plans.intake.retries import plan_retries
from wardpost.plans.intake.run import ingest
from wardpost.settings import IngestionSettings, MissingSettingError, RunContext
from wardpost.sources.service import ServiceConfig
from wardpost.sources.store import Store


def responses(spark, *payloads):
    rows = [
        account_document(doc_id, payload=payload)
        for doc_id, payload in enumerate(payloads, 1)
    ]
    return create_df(spark, "account_documents", rows)


def test_account_documents_are_rejected_with_first_matching_reason(spark):
    # These payloads are intentionally corrupted.
    oversized_meta = {"tag": [{"code": "TOO WIDE"}]}
    expected_reasons = {
        make_account_payload(): None,
        make_account_payload()[:-1]: "malformed",
        make_account_payload() + " x": "malformed",
        f"[{make_account_payload()}]": "malformed",
        make_account_payload(
            {"address": [ADDRESS, None]}, meta=oversized_meta
        ): "multiple_addresses",
        make_account_payload({"dateOfBirth": "never"}, meta=oversized_meta): "too_wide",
        make_account_payload(meta={"tag": [{"code": "CHRTY   "}]}): None,
        make_account_payload(
            {"dateOfBirth": "1980-02-30", "address": None}
        ): "bad_value",
        make_account_payload(charge=[charge(), charge(units=40000)]): "bad_value",
        make_account_payload(charge=charge(amount=123456789)): "bad_value",
        make_account_payload(
            summary={"payerSummary": [{"paid": {"value": "n/a"}}]}
        ): "bad_value",
        make_account_payload(charge=[charge(amount="[1]")]): "bad_value",
        make_account_payload(charge=[charge(amount=[1], units=" ", day="")]): None,
        make_account_payload({"address": None}, charge=[charge(amount="n/a")]): None,
        make_account_payload({"dateOfBirth": "1980-02-03TBD"}): "bad_value",
        make_account_payload(charge=[charge(amount="?")]).replace(
            '"?"', "1e3"
        ): "bad_value",
        make_account_payload(charge=[charge(units=2.0)]): "bad_value",
        make_account_payload() + ",0] <html>": "malformed",
    }
    parsed = accounts.parse_account_documents(
        responses(spark, *expected_reasons, None, "", "  ")
    )
    assert collect_sorted_rows(parsed, "doc_id", "reason") == list(
        enumerate(expected_reasons.values(), 1)
    )


def test_valid_values_parse_identically_regardless_of_json_formatting(spark):
    lines = [
        charge("1.005", "+7", "2024-02-29"),
        charge(-2.675, -32768, "2023-06-14T23:30:00-05:00"),
        charge(" 99999999.994 ", " 12 ", " "),
        charge({"value": 1}, None, ["2023-06-14"]),
    ]
    payload = make_account_payload(charge=lines)
    equivalent_payloads = [
        payload,
        json.dumps(json.loads(payload), indent=2),
        payload.replace('"amount"', '"\\u0061mount"'),
    ]
    parsed = accounts.parse_valid_accounts(
        responses(spark, *equivalent_payloads), ["charges"]
    )
    expected = [
        (1, Decimal("1.01"), 7, date(2024, 2, 29)),
        (2, Decimal("-2.68"), -32768, date(2023, 6, 14)),
        (3, Decimal("99999999.99"), 12, None),
        (4, None, None, None),
    ]
    charges = accounts.financial_rows(parsed, "charges", [])
    assert collect_sorted_rows(
        charges, "line_no", "charge_amt", "units", "posted_date"
    ) == sorted(expected * len(equivalent_payloads))


def test_numbers_in_string_fields_preserve_original_text(spark):
    payload = make_account_payload(
        {"mrn": "?"}, accountNumber=int("1234567890" * 4)
    ).replace('"?"', "100.10")
    parsed = accounts.parse_valid_accounts(responses(spark, payload))
    assert collect_sorted_rows(parsed, "account_number", "mrn") == [
        ("1234567890" * 4, "100.10")
    ]


def test_documents_exceeding_spark_parser_limits_load_normally(spark, store):
    nested_json = "[" * 1200 + "]" * 1200
    payloads = [
        make_account_payload(),
        make_account_payload(
            charge=[charge() | {"chargeDesc": "x" * 21_000_000}, None]
        ),
        make_account_payload(unread="?", charge=charge(1.005)).replace(
            '"?"', nested_json
        ),
        make_account_payload(**{"k" * 60_000: 1}),
        make_account_payload(unread="?", charge=charge("n/a")).replace(
            '"?"', nested_json
        ),
    ]
    loaded = accounts.load_accounts(store, responses(spark, *payloads), CONTEXT)
    assert (
        collect_sorted_rows(loaded.drop("doc_id", "req_id"))
        == collect_sorted_rows(loaded.filter("doc_id = 1").drop("doc_id", "req_id")) * 4
    )
    assert collect_sorted_rows(
        store.read("charges"), "req_id", "charge_desc", "charge_amt"
    ) == [
        (1, "Assay", 10),
        (2, None, None),
        (2, "x" * 2000, 10),
        (3, "Assay", Decimal("1.01")),
        (4, "Assay", 10),
    ]
    assert collect_sorted_rows(store.read(accounts.QUARANTINE), "doc_id", "reason") == [
        (5, "bad_value")
    ]

    worklist_doc = worklist_document(1, task("R1") | {"unread": "?"}, task("R2"))
    documents = create_df(
        spark,
        "worklist_documents",
        [
            worklist_doc
            | {"payload": worklist_doc["payload"].replace('"?"', nested_json)}
        ],
    )
    assert collect_sorted_rows(
        worklists.load_worklist(store, documents, CONTEXT), "request_type", "request_no"
    ) == [
        ("CHRTY", "R1"),
        ("CHRTY", "R2"),
    ]


def test_document_loads_atomically_and_rules_apply_in_order(spark, store):
    store.commit(
        "earlier", append={"requests": create_df(spark, "requests", [request_row(40)])}
    )
    invalid_payload = make_account_payload(adjustment={"amount": {"value": "n/a"}})
    documents = responses(
        spark,
        make_account_payload(),
        invalid_payload,
        make_account_payload({"address": None, "name": None}),
        make_account_payload(charge=[]),
    )
    for _ in range(2):
        loaded = accounts.load_accounts(store, documents, CONTEXT)

    ordered_rules = (rules.INCOMPLETE_ADDRESS, rules.MISSING_NAME, rules.NO_CHARGES)
    combined_message = "; ".join(rule.validation_msg for rule in ordered_rules)
    assert collect_sorted_rows(
        loaded, "doc_id", "req_id", "status_code", "lock_flag", "validation_msg"
    ) == [
        (1, 41, 1, 0, None),
        (3, 42, 3, 1, combined_message),
        (4, 43, 3, 0, rules.NO_CHARGES.validation_msg),
    ]
    assert store.read("requests").count() == 4
    assert collect_sorted_rows(store.read("charges"), "req_id", "charge_amt") == [
        (41, Decimal(10))
    ]
    for table in ("summary", "payments", "adjustments"):
        assert collect_sorted_rows(store.read(table), "req_id") == [(41,), (43,)]
    assert collect_sorted_rows(
        store.read(accounts.QUARANTINE), "doc_id", "reason", "payload"
    ) == [(2, "bad_value", invalid_payload)]


def test_load_without_financials_skips_line_item_validation_and_writes(spark, store):
    documents = responses(
        spark,
        make_account_payload(charge=[charge(amount="n/a")]),
        make_account_payload(charge=None),
    )
    loaded = accounts.load_accounts(store, documents, CONTEXT, with_financials=False)
    assert collect_sorted_rows(loaded, "req_id", "status_code") == [(1, 1), (2, 1)]
    assert store.tables() == [accounts.QUARANTINE, "requests"]


def test_summary_is_cartesian_product_of_patient_and_payer_entries(spark):
    def make_paid_entries(*values):
        return [{"paid": {"value": value}} for value in values]

    payload = make_account_payload(
        summary=[
            {
                "patientSummary": make_paid_entries(1, 2),
                "payerSummary": make_paid_entries(3, 4, 5),
            },
            {},
        ]
    )
    summary = accounts.financial_rows(
        accounts.parse_valid_accounts(responses(spark, payload), ["summary"]),
        "summary",
        [],
    )
    combinations = [(patient, payer) for patient in (1, 2) for payer in (3, 4, 5)]
    assert collect_sorted_rows(summary, "patient_paid_amt", "payer_paid_amt") == [
        (None, None),
        *combinations,
    ]


def test_worklists_load_atomically_and_once_per_run(spark, store):
    existing_row = {"worklist_id": 7, "account_type": "BD", "status_code": 1}
    store.commit(
        "earlier", append={"worklist": create_df(spark, "worklist", [existing_row])}
    )
    documents = [
        worklist_document(2, task("R1"), task("R2", account_type="account-bd ")),
        worklist_document(1, task("R3"), task("R" * 45)),
    ]
    for run_id in ("first", "first", "second"):
        worklists.load_worklist(
            store, create_df(spark, "worklist_documents", documents), RunContext(run_id)
        )
    assert collect_sorted_rows(
        store.read("worklist"), "worklist_id", "request_no", "status_code"
    ) == [
        (7, None, 1),
        (8, "R1", 1),
        (9, "R2", 3),
        (10, "R1", 1),
        (11, "R2", 3),
    ]
    assert (
        collect_sorted_rows(store.read(worklists.QUARANTINE), "doc_id", "reason")
        == [(1, "too_wide")] * 2
    )


def test_merge_worklist_is_idempotent(spark, store):
    rows = [
        worklist_document(
            1, task("R1"), task(None), task("r1 "), task("R2", account_type="BD")
        )
    ]
    documents = create_df(spark, "worklist_documents", rows)
    first_merge, second_merge = (
        worklists.merge_worklist(store, documents, RunContext(run_id))
        for run_id in ("first", "second")
    )
    assert collect_sorted_rows(first_merge, "task_no", "action") == [
        (1, "insert"),
        (2, "no_key"),
        (3, "repeat"),
        (4, "insert"),
    ]
    assert collect_sorted_rows(second_merge, "task_no", "known_worklist_id") == [
        (1, 1),
        (2, None),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted_rows(
        store.read("worklist"), "worklist_id", "request_no", "status_code"
    ) == [(1, "R1", 1), (2, "R2", 3)]
    assert collect_sorted_rows(
        store.read_batch("first/merge tasks", "keyless_tasks"), "task_no"
    ) == [(2,)]


@pytest.mark.parametrize("stopped_in", ["worklist", "checkout"])
def test_restarted_ingestion_loads_exactly_once(
    spark, store, stop_before_commit, stopped_in
):
    in_scope_doc = worklist_document(
        1, *(task(account=account) for account in ("A1", "a1 ", "A2", "A3", "A4", "A5"))
    )
    worklist_docs = create_df(
        spark,
        "worklist_documents",
        [in_scope_doc, worklist_document(2, task(), request_type="EST")],
    )
    response_rows = [
        account_document(1, "A1", received_at=at(hours=1)),
        account_document(2, "A1", call_error="Older, though it came later"),
        account_document(3, "A2", call_error="Timed out"),
        account_document(4, "A3", payload=" "),
        account_document(5, "A4", payload="<html>"),
    ]
    account_docs = create_df(spark, "account_documents", response_rows)
    stop_before_commit(stopped_in)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest(store, worklist_docs, account_docs, INGESTION, CONTEXT)

    store = Store(spark, store.root)
    assert collect_sorted_rows(
        ingest(store, worklist_docs, account_docs, INGESTION, CONTEXT),
        "worklist_id",
        "outcome",
        "req_id",
    ) == [
        (1, "loaded", 1),
        (2, "loaded", 2),
        (3, "call_failed", None),
        (4, "empty", None),
        (5, "rejected", None),
        (6, "no_response", None),
    ]
    assert (
        collect_sorted_rows(store.read("worklist"), "status_code", "lock_flag")
        == [(1, 0)] * 6
    )
    for table in ("requests", *accounts.FINANCIAL_TABLES):
        assert collect_sorted_rows(store.read(table), "req_id") == [(1,), (2,)]
    assert collect_sorted_rows(store.read(accounts.QUARANTINE), "doc_id") == [(5,)]
    log_rows = collect_sorted_rows(store.read("run_log"), "message")
    assert [
        log_rows.count((message,))
        for message in ("Run started", "Timed out", "Run ended")
    ] == [1, 1, 1]


def test_request_and_financial_tables_are_written_without_shuffle(
    spark, store, as_if_large, monkeypatch
):
    plans, original_write = [], Store._write

    def write_and_capture_plan(store, table, build_df, *superseded):
        if table in ("requests", *accounts.FINANCIAL_TABLES):
            plans.append(get_physical_plan(build_df()))
        return original_write(store, table, build_df, *superseded)

    monkeypatch.setattr(Store, "_write", write_and_capture_plan)
    documents = responses(spark, make_account_payload())
    store.commit(
        "tasks", append={"worklist": create_df(spark, "worklist", [make_task_row(1)])}
    )
    accounts.load_accounts(store, documents, CONTEXT)
    checkout.check_out_pending(store, documents, CONTEXT)
    assert len(plans) == 10
    assert not any("Exchange" in plan for plan in plans)


def test_small_load_writes_one_file_per_table_regardless_of_partition_count(
    spark, store
):
    accounts.load_accounts(
        store, responses(spark, *[make_account_payload()] * 40).repartition(8), CONTEXT
    )
    assert store.read("requests").count() == 40
    assert {
        len(store.read(table).inputFiles())
        for table in ("requests", *accounts.FINANCIAL_TABLES)
    } == {1}


@pytest.mark.parametrize("absent", [None, "", "  "])
def test_missing_setting_raises(absent):
    with pytest.raises(MissingSettingError, match="request_types"):
        IngestionSettings(request_types=absent)


def test_fetch_calls_once_per_task_retries_timeouts_and_continues_on_error(
    spark, store, tmp_path
):
    call_log = tmp_path / "calls.txt"

    # Fake service with simulated failures.
    def fake_call(facility_code, body):
        account = json.loads(body)["focus"]["identifier"]["value"]
        with call_log.open("a") as log:
            log.write(f"{account}\n")
        if account == "refused":
            raise PermissionError("Code 403")
        if account == "down" or (
            account == "slow" and call_log.read_text().count("slow") == 1
        ):
            raise TimeoutError
        return f"{facility_code}:{account}"

    tasks = [
        {
            "worklist_id": i,
            "facility_code": "F1",
            "account_no": account,
            "status_code": 1,
            "lock_flag": lock_flag,
        }
        for i, (account, lock_flag) in enumerate(
            [("fine", 0), ("locked", 1), ("refused", 0), ("slow", 0), ("down", 0)]
        )
    ]
    store.commit("tasks", append={"worklist": create_df(spark, "worklist", tasks)})
    for _ in range(2):
        fetched_docs = fetch_accounts(
            store,
            ServiceConfig(lambda: fake_call, connections=2, first_wait=0),
            "U1",
            CONTEXT,
        )
    assert collect_sorted_rows(fetched_docs, "doc_id", "call_error", "payload") == [
        (1, None, "F1:fine"),
        (2, "Code 403", None),
        (3, None, "F1:slow"),
        (4, "TimeoutError", None),
    ]
    assert (
        sorted(call_log.read_text().split())
        == ["down"] * 3 + ["fine", "refused"] + ["slow"] * 2
    )


def test_interrupted_fetch_repeats_only_uncommitted_batch(
    spark, store, tmp_path, stop_before_commit
):
    call_log = tmp_path / "calls.txt"
    payload = make_account_payload()

    # Fake service that records each call.
    def fake_call(facility_code, body):
        with call_log.open("a") as log:
            log.write(json.loads(body)["focus"]["identifier"]["value"] + "\n")
        return payload

    service = ServiceConfig(lambda: fake_call, connections=1, calls_per_wave=2)
    store.commit(
        "tasks",
        append={
            "worklist": create_df(
                spark, "worklist", [make_task_row(i) for i in range(1, 6)]
            )
        },
    )
    stop_before_commit("fetch 1")
    with pytest.raises(RuntimeError, match="stopped"):
        fetch_accounts(store, service, "U1", CONTEXT)
    store = Store(spark, store.root)
    fetched_docs = fetch_accounts(store, service, "U1", CONTEXT)

    assert collect_sorted_rows(fetched_docs, "worklist_id", "doc_id") == [
        (i, i) for i in range(1, 6)
    ]
    assert sorted(call_log.read_text().split()) == [
        "A1",
        "A2",
        "A3",
        "A3",
        "A4",
        "A4",
        "A5",
    ]
    checkout.check_out_pending(store, fetched_docs, CONTEXT, log_calls=False)
    assert (
        collect_sorted_rows(store.read("requests"), "status_code", "lock_flag")
        == [(1, 0)] * 5
    )
    assert store.read("run_log").filter("message LIKE 'Checkout sent%'").count() == 5


def test_fetch_batches_are_logged_in_task_order_without_reassigning_ids(
    spark, store, monkeypatch
):
    monkeypatch.setattr(
        "wardpost.plans.run_log.assign_ids",
        lambda *_, **__: pytest.fail("numbered again"),
    )
    store.commit(
        "tasks",
        append={
            "worklist": create_df(
                spark,
                "worklist",
                [make_task_row(worklist_id) for worklist_id in (30, 7, 12)],
            )
        },
    )
    # Fake service that always returns an empty JSON object.
    fetch_accounts(
        store,
        ServiceConfig(lambda: lambda *_: "{}", connections=2, calls_per_wave=2),
        "U1",
        CONTEXT,
    )
    assert collect_sorted_rows(store.read("run_log"), "event_id", "message") == [
        (1, "Run started"),
        (3, "Checkout sent for task 7 at F1"),
        (4, "Checkout answered for task 7 at F1"),
        (6, "Checkout sent for task 12 at F1"),
        (7, "Checkout answered for task 12 at F1"),
        (9, "Run ended"),
        (10, "Checkout sent for task 30 at F1"),
        (11, "Checkout answered for task 30 at F1"),
    ]


def test_retry_backoff_counts_only_failures_since_last_success(spark, at_any_size):
    # The failures and malformed payloads are synthetic test data.
    response_rows = [
        account_document(1, "healed", payload="<html>"),
        account_document(2, "healed"),
        account_document(3, "relapsed", call_error="Timed out"),
        account_document(4, "relapsed"),
        account_document(5, "Relapsed ", payload=" "),
        account_document(6, "relapsed", payload="<html>"),
        *(account_document(doc_id, "down", call_error="") for doc_id in range(7, 1107)),
    ]
    plan = plan_retries(
        create_df(spark, "account_documents", response_rows),
        timedelta(minutes=5),
        timedelta(hours=8),
    )
    assert collect_sorted_rows(plan, "account_no", "cause", "failures", "retry_at") == [
        ("DOWN", "call_failed", 1100, at(hours=8)),
        ("RELAPSED", "malformed", 2, at(minutes=10)),
    ]


def test_late_arriving_document_does_not_overwrite_newer_version(spark, store):
    newer = create_df(
        spark, "account_documents", [account_document(1, received_at=at(days=1))]
    )
    older = create_df(spark, "account_documents", [account_document(2, "a1 ")])
    for batch, documents in [("first", newer), ("second", older), ("first", newer)]:
        upsert_accounts(store, batch, accounts.parse_valid_accounts(documents))
    assert collect_sorted_rows(
        CURRENT_ACCOUNTS.read(store), "doc_id", "versions", "first_received_at"
    ) == [(1, 2, at())]


def test_profile_handles_deep_nesting_and_preserves_keys(spark):
    nested_json = '{"deep":' + "[" * 300 + "]" * 300 + "}"
    payloads = [
        '{"a.b": [1, 2.5, "3", null], "É\\n": {"": true}}',
        '{"a.b": 1}',
        nested_json,
        '{"x": NaN}',
        "[1]",
        "{",
    ]
    profile = collect_sorted_rows(
        profile_paths(responses(spark, *payloads)),
        "path",
        "json_kind",
        "occurrences",
        "document_count",
    )
    assert [row for row in profile if "deep" not in row[0]] == [
        ("$.a.b", "array", 1, 1),
        ("$.a.b", "number", 1, 1),
        ("$.a.b[]", "null", 1, 1),
        ("$.a.b[]", "number", 2, 1),
        ("$.a.b[]", "string", 1, 1),
        ("$.É\n", "object", 1, 1),
        ("$.É\n.", "boolean", 1, 1),
    ]
    assert ("$.deep" + "[]" * 299, "array", 1, 1) in profile


def test_profile_counts_documents_within_and_beyond_parser_limits(spark):
    payloads = [
        '{"d":' + "[" * depth + "1" + "]" * depth + "}"
        for depth in (997, 998, 1000, 12_000)
    ]
    profile = profile_paths(responses(spark, *payloads, '{"d":' + "7" * 2000 + "}"))
    filtered_profile = profile.filter("json_kind = 'number' OR path = '$.d'")
    assert collect_sorted_rows(
        filtered_profile.selectExpr(
            "(length(path) - 3) div 2", "json_kind", "document_count"
        )
    ) == [
        (0, "array", 4),
        *((depth, "number", 1) for depth in (0, 997, 998, 1000, 12_000)),
    ]
