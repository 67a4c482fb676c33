"""End-to-end CLI tests, from document ingestion to file delivery in the outbox."""

import json
import shlex
from pathlib import Path

import pytest

from tests.samples import (
    FACILITY_MAP,
    account_document,
    make_account_payload,
    request_row,
    task,
    worklist_document,
)
from tests.support import at, collect_sorted_rows, write_rows, write_tables
from wardpost.catalog import QUERIES
from wardpost.cli import main
from wardpost.session import register_pickle_by_value
from wardpost.sources.log_files import read_log_files
from wardpost.sources.store import Store

register_pickle_by_value(__name__)

ACCOUNT_RESPONSES = {"A1": make_account_payload()}
WORKLIST_RESPONSES = {"CHRTY": worklist_document(1, task("R1"), task("R2"))["payload"]}


def connect():
    """Return a stub account service client."""
    return lambda facility_code, body: ACCOUNT_RESPONSES[
        json.loads(body)["focus"]["identifier"]["value"]
    ]


def connect_to_worklists():
    """Return a stub worklist service client that supports a single request type."""
    return lambda request_type: WORKLIST_RESPONSES[request_type]


@pytest.fixture
def wardpost(spark, tmp_path):
    """Return a CLI runner that expands '~' to a temp directory containing tables, templates and a config file."""
    write_tables(
        tmp_path / "data",
        facility_map=FACILITY_MAP,
        requests=[request_row(1), request_row(2)],
        worklist_documents=[
            worklist_document(1, task(), task(account="A2", account_type="BD"))
        ],
        account_documents=[account_document(1)],
        fulfil_attempts=[
            {
                "attempt_id": 1,
                "req_id": 1,
                "host_name": "h1",
                "started_at": at(),
                "ended_at": at(),
            }
        ],
        request_updates=[
            {
                "update_id": 1,
                "issued_at": at(),
                "req_id": 2,
                "target_field": "status",
                "new_code": 3,
            }
        ],
    )
    for folder in ("templates", "outbox", "mail", "log"):
        (tmp_path / folder).mkdir()
    (tmp_path / "templates" / "aid.pdf").write_bytes(b"form")
    folder_options = [
        f"--{name}-folder {tmp_path}/{name}" for name in ("mail", "outbox", "log")
    ]
    config_lines = [
        "# Mailing",
        "--shipping-method 'First Class'",
        f"--template-folder {tmp_path}/templates",
        *folder_options,
    ]
    (tmp_path / "mailing.conf").write_text("\n".join(config_lines))
    return lambda command_line: main(
        shlex.split(command_line.replace("~", str(tmp_path)))
    )


def stored(spark, tmp_path: Path, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read(table), *columns
    )


def test_full_run_delivers_files_and_publishes_feed(spark, tmp_path, wardpost):
    wardpost("adopt --store ~/store --run-id setup --data ~/data --tables facility_map")
    wardpost(
        "run --store ~/store --run-id monday @~/mailing.conf --with-files --request-types CHRTY --output ~/feed "
        "--worklist-documents ~/data/worklist_documents.parquet --account-documents ~/data/account_documents.parquet"
    )
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    assert collect_sorted_rows(feed_df, "account_number", "status_code") == [
        ("A1", 4),
        ("A2", 3),
    ]
    assert sorted(file.name for file in (tmp_path / "outbox").iterdir()) == [
        "Aid.pdf",
        "Ann Lee_A1_M1.DAT",
    ]

    wardpost("sync --store ~/store --run-id monday")
    assert stored(spark, tmp_path, "worklist", "status_code") == [(3,), (4,)]
    for _ in range(2):
        wardpost("export-log --store ~/store --run-id monday --log-folder ~/log")
    messages = collect_sorted_rows(
        read_log_files(spark, str(tmp_path / "log")), "message"
    )
    assert messages.count(("Fulfilment done for request 1",)) == 1


def test_second_run_with_only_new_sends_no_duplicate_mail(spark, tmp_path, wardpost):
    wardpost("adopt --store ~/store --run-id setup --data ~/data --tables facility_map")
    for run_id in ("monday", "tuesday"):
        wardpost(
            f"run --store ~/store --run-id {run_id} @~/mailing.conf --only-new --until 2023-10-02 "
            "--request-types CHRTY --worklist-documents ~/data/worklist_documents.parquet "
            "--account-documents ~/data/account_documents.parquet"
        )
    assert stored(spark, tmp_path, "mail_records", "req_id") == [(1,)]
    assert stored(spark, tmp_path, "worklist", "status_code") == [(4,)]

    write_rows(
        tmp_path / "files.parquet",
        "mail_files",
        [(1, "settled.DAT", at(), ""), (7, "orphan.DAT", at(), "")],
    )
    wardpost(
        "repair-mail --store ~/store --mail-files ~/files.parquet --shipping-method Post --new-mail-folder ~/new"
    )
    assert [file.name for file in (tmp_path / "new").glob("*/*")] == ["orphan.DAT"]
    wardpost("archive --store ~/store --run-id tuesday --before 2024-01-01")
    assert stored(spark, tmp_path, "payments") == []
    assert stored(spark, tmp_path, "archived_payments", "req_id") == [(1,)]


def test_streamed_tasks_are_checked_out_from_a_live_service(spark, tmp_path, wardpost):
    write_rows(
        tmp_path / "landing/1.parquet",
        "worklist_documents",
        [worklist_document(1, task(), task(account="A9"))],
    )
    wardpost("stream-worklists --store ~/store --run-id monday --landing ~/landing")
    wardpost(
        f"check-out --store ~/store --run-id monday --client {__name__}:connect --performer U1"
    )
    assert stored(spark, tmp_path, "checkouts", "worklist_id", "outcome") == [
        (1, "loaded"),
        (2, "call_failed"),
    ]


def test_download_continues_after_failed_call_and_can_skip_existing_tasks(
    spark, tmp_path, wardpost
):
    options = f"--store ~/store --client {__name__}:connect_to_worklists --request-types 'EST|CHRTY' --only-new"
    for run_id in ("monday", "monday", "tuesday"):
        wardpost(f"download {options} --run-id {run_id}")
    assert stored(spark, tmp_path, "worklist", "worklist_id", "request_no") == [
        (1, "R1"),
        (2, "R2"),
    ]
    calls_df = Store(spark, str(tmp_path / "store")).read(
        "worklist_documents", annotated=True
    )
    assert collect_sorted_rows(calls_df, "doc_id", "call_error") == [
        (1, "'EST'"),
        (2, None),
        (3, "'EST'"),
        (4, None),
    ]


def test_json_files_are_loaded_validated_and_exported(spark, tmp_path, wardpost):
    # The last file is deliberately truncated.
    files = {
        "worklists/1.json": WORKLIST_RESPONSES["CHRTY"],
        "accounts/7.json": make_account_payload(),
        "accounts/8.json": "{",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    wardpost("load-worklists --store ~/store --run-id monday --json-folder ~/worklists")
    wardpost("load-accounts --store ~/store --run-id monday --json-folder ~/accounts")
    wardpost("revalidate --store ~/store --run-id monday")
    assert stored(spark, tmp_path, "worklist", "request_no") == [("R1",), ("R2",)]
    assert stored(spark, tmp_path, "requests", "account_number", "status_code") == [
        ("A1", 1)
    ]

    wardpost("check --store ~/store --output ~/violations")
    assert (
        spark.read.parquet(str(tmp_path / "violations"))
        .filter("column_name != 'user_name'")
        .isEmpty()
    )
    wardpost(
        "export --store ~/store --stored-table account_quarantine --output ~/rejected"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "doc_id", "reason"
    ) == [(8, "malformed")]


def test_claim_update_release_and_reset_commands(spark, tmp_path, wardpost):
    wardpost("adopt --store ~/store --run-id setup --data ~/data --tables requests")
    wardpost("claim --store ~/store --run-id monday --batch-size 10")
    wardpost(
        "update --store ~/store --run-id monday --updates ~/data/request_updates.parquet"
    )
    wardpost(
        "release --store ~/store --run-id monday --attempts ~/data/fulfil_attempts.parquet"
    )
    assert stored(
        spark, tmp_path, "requests", "req_id", "status_code", "lock_flag"
    ) == [(1, 1, 0), (2, 3, 1)]
    wardpost(
        "report --store ~/store --run-id monday --attempts ~/data/fulfil_attempts.parquet --log-folder logs"
    )
    assert stored(spark, tmp_path, "reports", "req_id", "process_status") == [
        (1, "Pass")
    ]
    wardpost("feed --store ~/store --run-id monday --only-changes")
    assert stored(
        spark, tmp_path, "status_feed_changes", "account_number", "copies"
    ) == [("A2", 1)]
    wardpost("reset --store ~/store --run-id monday")
    assert stored(spark, tmp_path, "requests") == []


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("", "--shipping-method"),
        ("@~/mailing.conf --shipping-method ' '", "lacks: shipping_method"),
        ("@~/mailing.conf --template-folder ~/nowhere", "not found"),
        ("@~/mailing.conf --mail-folder ~/nowhere", "not found"),
        ("@~/mailing.conf --outbox-folder ~/nowhere", "not found"),
        ("@~/mailing.conf --log-folder ~/nowhere", "not found"),
    ],
)
def test_missing_setting_or_folder_aborts_before_any_write(
    spark, tmp_path, wardpost, capsys, options, complaint
):
    wardpost(
        "adopt --store ~/store --run-id setup --data ~/data --tables facility_map requests"
    )
    with pytest.raises(SystemExit) as exc_info:
        wardpost(f"fulfil --store ~/store --run-id monday {options}")
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
    assert Store(spark, str(tmp_path / "store")).tables() == [
        "facility_map",
        "requests",
    ]


def test_listing_and_running_queries(wardpost, capsys):
    wardpost("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    wardpost("query --name pending_counts --data ~/data")
    assert "has_work" in capsys.readouterr().out
