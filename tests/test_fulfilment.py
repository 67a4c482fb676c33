"""Tests for fulfilment runs: final request states, related tables, output files and restart recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.samples import account_document, forms, request_row, task, worklist_document
from tests.support import at, create_df, collect_sorted_rows
from wardpost.plans.defaults import CONTEXT, FULFILMENT, INGESTION
from wardpost.plans.fulfilment import mail, repair, reports, routing, run
from wardpost.plans.full_run import run_everything
from wardpost.settings import MissingSettingError, RunContext
from wardpost.sources.files import NAME_TAKEN
from wardpost.sources.store import Store

STATE_COLUMNS = ("req_id", "status_code", "stage_code", "lock_flag")


def enqueue(store, *requests):
    store.commit(
        "requests",
        append={"requests": create_df(store.spark, "requests", list(requests))},
    )


def list_files(folder):
    return sorted(
        str(path.relative_to(folder))
        for path in Path(folder).rglob("*")
        if path.is_file()
    )


@pytest.fixture
def folders(tmp_path):
    """Return fulfilment settings backed by temporary folders, with the single template listed in `forms`."""
    paths = {
        name: tmp_path / name
        for name in ("mail_folder", "template_folder", "outbox_folder")
    }
    for path in paths.values():
        path.mkdir()
    (paths["template_folder"] / "AID.PDF").write_bytes(b"form\x00")
    return replace(FULFILMENT, **{name: str(path) for name, path in paths.items()})


def test_each_outcome_sets_request_state_and_related_table_rows(spark, store):
    enqueue(
        store,
        request_row(1, facility_code="F9"),
        request_row(2, facility_code="F2"),
        request_row(3),
        request_row(4, stage_code=1),
        request_row(5, stage_code=2),
        request_row(6, lock_flag=1),
        request_row(7, lock_flag=None),
    )
    outcomes = run.fulfil(store, forms(spark), FULFILMENT, CONTEXT)
    assert run.fulfil(store, forms(spark), FULFILMENT, RunContext("next run")).isEmpty()

    assert collect_sorted_rows(outcomes, "req_id", "outcome") == list(
        enumerate(["unmapped", "Fail", "Pass", "Pass", "skipped"], 1)
    )
    assert collect_sorted_rows(store.read("requests"), *STATE_COLUMNS) == [
        (1, 1, 0, 1),
        (2, 1, 0, 1),
        (3, 4, 1, 1),
        (4, 4, 1, 1),
        (5, 1, 2, 1),
        (6, 1, 0, 1),
        (7, 1, 0, None),
    ]
    assert collect_sorted_rows(store.read(run.MAIL_RECORDS), "req_id", "req_date") == [
        (3, "10/02/2023")
    ]
    assert collect_sorted_rows(store.read(run.UNMAPPED_REQUESTS), "req_id") == [(1,)]
    assert collect_sorted_rows(store.read(run.MANIFEST), "req_id") == [
        (3,),
        (3,),
        (4,),
        (4,),
    ]
    assert collect_sorted_rows(
        store.read(reports.REPORTS),
        "req_id",
        "process_status",
        "status_description",
        "user_id",
    ) == [
        (2, "Fail", "Template file not found", "user-1"),
        (3, "Pass", None, "user-1"),
        (4, "Pass", None, "user-1"),
    ]


@pytest.mark.parametrize("stopped_in", ["resume mail", "resume"])
@pytest.mark.parametrize(
    "next_run", [CONTEXT, RunContext("another run")], ids=["same run", "another run"]
)
def test_resume_after_interruption_does_not_duplicate_mail(
    spark, store, stop_before_commit, stopped_in, next_run
):
    enqueue(
        store,
        request_row(1, lock_flag=1),
        request_row(2, lock_flag=1, stage_code=1),
        request_row(3),
    )
    stop_before_commit(stopped_in)
    with pytest.raises(RuntimeError, match="stopped"):
        run.resume(store, forms(spark), FULFILMENT, CONTEXT)
    store = Store(spark, store.root)
    assert collect_sorted_rows(store.read("requests"), *STATE_COLUMNS)[0] == (
        1,
        1,
        int(stopped_in == "resume"),
        1,
    )

    for context in (next_run, CONTEXT):
        run.resume(store, forms(spark), FULFILMENT, context)
    assert collect_sorted_rows(store.read("requests"), *STATE_COLUMNS) == [
        (1, 4, 1, 1),
        (2, 4, 1, 1),
        (3, 1, 0, 0),
    ]
    assert collect_sorted_rows(store.read(run.MAIL_RECORDS), "req_id") == [(1,)]
    assert collect_sorted_rows(store.read(reports.REPORTS), "req_id") == [(1,), (2,)]


def test_delivers_files_and_isolates_failures_per_request(spark, store, folders):
    enqueue(
        store,
        request_row(1),
        request_row(2, account_number="a1"),
        request_row(3, patient_name="é" * 130),
        request_row(4, stage_code=1),
    )
    outcomes = run.fulfil(store, forms(spark), folders, CONTEXT, with_files=True)
    assert collect_sorted_rows(
        outcomes, "req_id", "status_code", "stage_code", "failure"
    ) == [
        (1, 4, 1, None),
        (2, 1, 1, NAME_TAKEN),
        (3, 1, 0, "File name is longer than 255 bytes"),
        (4, 4, 1, None),
    ]
    assert list_files(folders.outbox_folder) == [
        "Aid.pdf",
        "Ann Lee_A1_M1.DAT",
        "Ann Lee_A4_M1.DAT",
    ]
    assert Path(folders.outbox_folder, "Aid.pdf").read_bytes() == b"form\x00"


def test_existing_outbox_mail_is_not_overwritten(spark, store, folders):
    enqueue(
        store, request_row(1), request_row(2, account_number="A1", request_type="CSUCF")
    )
    conflicting_path = Path(folders.outbox_folder, "Ann Lee_A1_M1.DAT")
    run.fulfil(store, forms(spark), folders, CONTEXT, with_files=True)
    outcomes = run.resume(store, forms(spark), folders, CONTEXT, with_files=True)
    assert collect_sorted_rows(outcomes, "req_id", "status_code", "failure") == [
        (2, 1, NAME_TAKEN)
    ]
    assert "CHRTY" in conflicting_path.read_text()

    conflicting_path.unlink()
    outcomes = run.resume(
        store, forms(spark), folders, RunContext("after collection"), with_files=True
    )
    assert collect_sorted_rows(outcomes, "req_id", "status_code", "mail_written") == [
        (2, 4, False)
    ]
    assert "CSUCF" in conflicting_path.read_text()


def test_missing_file_is_rebuilt_and_delivery_is_idempotent(
    spark, store, folders, stop_before_commit
):
    enqueue(store, request_row(1, stage_code=1), request_row(2, stage_code=1))
    Path(folders.mail_folder, "2").mkdir()
    Path(folders.mail_folder, "2/Ann Lee_A2_M1.DAT").write_text("as first written")
    stop_before_commit("fulfil")
    with pytest.raises(RuntimeError, match="stopped"):
        run.fulfil(store, forms(spark), folders, CONTEXT, with_files=True)

    outcomes = run.fulfil(store, forms(spark), folders, CONTEXT, with_files=True)
    assert collect_sorted_rows(outcomes, "req_id", "outcome") == [
        (1, "Pass"),
        (2, "Pass"),
    ]
    assert (
        Path(folders.outbox_folder, "Ann Lee_A1_M1.DAT")
        .read_text()
        .startswith('"10/02/2023","A1"')
    )
    assert (
        Path(folders.outbox_folder, "Ann Lee_A2_M1.DAT").read_text()
        == "as first written"
    )
    assert store.read(run.MAIL_RECORDS).isEmpty()


def test_storage_error_aborts_export_but_fails_only_one_request_in_fulfilment(
    spark, store, folders
):
    enqueue(store, request_row(1), request_row(2))
    Path(folders.mail_folder, "1").write_text(
        "a file where the request's folder belongs"
    )
    with pytest.raises(PythonException):
        mail.write_mail(
            routing.route_requests(store.read("requests"), forms(spark)), folders
        )
    outcomes = run.fulfil(store, forms(spark), folders, CONTEXT, with_files=True)
    assert collect_sorted_rows(outcomes, "req_id", "outcome", "stage_code") == [
        (1, "Fail", 0),
        (2, "Pass", 1),
    ]


def test_repair_restores_expected_files_and_is_idempotent(spark, tmp_path):
    def make_expected_file(req_id):
        line = f'"10/02/2023","A{req_id}","F1","CHRTY","Ann Lee","","","","","","Aid","2","First Class",""'
        return f"Ann Lee_A{req_id}_M1.DAT", line

    requests = [
        request_row(2, status_code=4),
        request_row(3),
        request_row(4, stage_code=1, facility_code="F9"),
    ]
    requests += [
        request_row(5, stage_code=1, mrn="é" * 130),
        *(request_row(n, stage_code=1) for n in range(6, 10)),
    ]
    files = [(req_id, "_old.DAT", at(), "old\n\n") for req_id in range(1, 5)]
    files += [
        (7, make_expected_file(7)[0].lower(), at(), make_expected_file(7)[1]),
        (8, make_expected_file(8)[0], at(), ""),
    ]
    files += [(9, make_expected_file(9)[0], at(), make_expected_file(9)[1] + "\n")]

    def run_repair(listing, folder):
        tables = (
            create_df(spark, "mail_files", listing),
            create_df(spark, "requests", requests),
            forms(spark).facility_map,
        )
        return collect_sorted_rows(
            repair.write_repaired_folder(
                repair.plan_repairs(*tables, "First Class"), str(folder)
            )
        )

    def read_listing(folder):
        paths = folder.glob("*/*")
        return sorted(
            (int(file.parent.name), file.name, at(), file.read_bytes().decode())
            for file in paths
        )

    assert run_repair(files, tmp_path / "first") == [
        (1, "orphan", "_old.DAT", "old\n"),
        (2, "removed", None, None),
        (3, "kept", "_old.DAT", "old\n"),
        (4, "blocked", "_old.DAT", "old\n"),
        (5, "blocked", None, None),
        (6, "rebuilt", *make_expected_file(6)),
        (7, "replaced", *make_expected_file(7)),
        (8, "replaced", *make_expected_file(8)),
        (9, "intact", *make_expected_file(9)),
    ]
    rerun_rows = run_repair(read_listing(tmp_path / "first"), tmp_path / "second")
    assert {row[1] for row in rerun_rows} == {"orphan", "kept", "blocked", "intact"}
    assert read_listing(tmp_path / "second") == read_listing(tmp_path / "first")
    assert files[-1] in read_listing(tmp_path / "second")


def test_mail_is_not_delivered_when_template_copy_fails(spark, store, folders):
    enqueue(store, request_row(1))
    settings_without_template = replace(folders, template_folder=folders.mail_folder)
    run.fulfil(store, forms(spark), settings_without_template, CONTEXT, with_files=True)
    assert collect_sorted_rows(store.read("requests"), *STATE_COLUMNS) == [(1, 1, 1, 1)]
    assert list_files(folders.outbox_folder) == []


def test_missing_settings_or_folders_fail_before_any_write(spark, store, folders):
    enqueue(store, request_row(1))
    with pytest.raises(MissingSettingError, match="shipping_method, outbox_folder"):
        replace(folders, shipping_method=" ", outbox_folder=None)
    settings_without_outbox = replace(folders, outbox_folder=f"{store.root}/nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run.fulfil(
            store, forms(spark), settings_without_outbox, CONTEXT, with_files=True
        )
    assert store.tables() == ["requests"]
    assert list_files(folders.mail_folder) == []


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_write_mail_handles_special_characters_and_overwrites_on_rerun(
    spark, folders, encoding
):
    settings = replace(folders, mail_encoding=encoding)
    names = {
        1: ' O\'Neil, "Bo"\n',
        2: None,
        3: "../a\\b: 100%",
        4: "ハ" * 81 + "xx",
        5: "ハ" * 82,
    }
    requests = create_df(
        spark,
        "requests",
        [request_row(req_id, patient_name=name) for req_id, name in names.items()],
    )
    for _ in range(2):
        write_results = mail.write_mail(
            routing.route_requests(requests, forms(spark)), settings
        )

    paths = [
        '1/ O\'Neil, "Bo"\n_A1_M1.DAT',
        "2/_A2_M1.DAT",
        "3/.._a_b: 100%_A3_M1.DAT",
        f"4/{names[4]}_A4_M1.DAT",
    ]
    line = '"10/02/2023","A1","F1","CHRTY"," O\'Neil, ""Bo""\n","","","","","","Aid","2","First Class",""'
    assert list_files(settings.mail_folder) == paths
    assert (
        Path(settings.mail_folder, paths[0]).read_bytes().decode(encoding)
        == line + "\r\n"
    )
    mail_rows = collect_sorted_rows(mail.read_mail(write_results, settings))
    assert [path for _, path, _ in mail_rows] == paths
    assert mail_rows[0][2] == line


def test_attempt_is_reported_once_after_completion(spark, store):
    enqueue(store, request_row(1, mrn=None))
    finished = {
        "attempt_id": 1,
        "req_id": 1,
        "host_name": "h1",
        "started_at": at(),
        "ended_at": at(),
    }
    running = finished | {
        "attempt_id": 2,
        "ended_at": None,
        "write_error": "",
        "status_error": "Later",
    }
    for run_id, attempts in (
        ("first", [finished, running]),
        ("second", [finished, running | {"ended_at": at()}]),
    ):
        reports.report_attempts(
            store,
            create_df(spark, "fulfil_attempts", attempts),
            RunContext(run_id),
            "logs",
        )

    stored_reports = [
        json.loads(text)
        for _, text in collect_sorted_rows(
            store.read(reports.REPORTS), "attempt_id", "report_json"
        )
    ]
    statuses = [
        (report["process_status"], report["status_description"])
        for report in stored_reports
    ]
    assert statuses == [("Pass", None), ("Fail", "")]
    assert {len(report) for report in stored_reports} == {11}


@pytest.mark.parametrize("stopped_in", ["checkout", "fulfil", "feed"])
def test_restarted_full_run_produces_same_feed(
    spark, store, stop_before_commit, stopped_in
):
    worklist_docs = create_df(
        spark,
        "worklist_documents",
        [worklist_document(1, task(), task(account="A2", account_type="BD"))],
    )
    account_docs = create_df(spark, "account_documents", [account_document(1)])

    def run_pipeline():
        return run_everything(
            Store(spark, store.root),
            worklist_docs,
            account_docs,
            forms(spark),
            INGESTION,
            FULFILMENT,
            CONTEXT,
        )

    stop_before_commit(stopped_in)
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline()
    for _ in range(2):
        assert collect_sorted_rows(run_pipeline(), "account_number", "status_code") == [
            ("A1", 4),
            ("A2", 3),
        ]
    reopened_store = Store(spark, store.root)
    row_counts = {"worklist": 2, "requests": 1, "charges": 1, run.MAIL_RECORDS: 1}
    assert {
        table: reopened_store.read(table).count() for table in row_counts
    } == row_counts
