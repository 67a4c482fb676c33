"""Lossless round-trip tests for landing directories, CSV logs and a database."""

from datetime import date

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from tests.support import at, create_df, collect_sorted_rows
from wardpost.plans.defaults import CONTEXT
from wardpost.sources import files
from wardpost.sources.files import write_files
from wardpost.sources.landing import (
    land_documents,
    land_templates,
    read_documents,
    read_templates,
)
from wardpost.sources.log_files import append_log_files, read_log_files


def test_landed_documents_round_trip_unchanged(spark, tmp_path):
    payloads = {
        -1: '\ufeff{\r\n "é": "😀"}\n',
        2: " ",
        3: "<html>\0",
        2**62: "<html>\0",
        5: "",
        6: None,
    }
    land_documents(
        create_df(spark, "doc_id long, payload string", list(payloads.items())),
        str(tmp_path / "in box"),
    )
    assert collect_sorted_rows(
        read_documents(spark, str(tmp_path / "in box")),
        "doc_id",
        "payload",
        "size_bytes",
    ) == [
        (doc_id, payload, len(payload.encode()))
        for doc_id, payload in payloads.items()
        if payload
    ]


def test_concurrent_remote_writes_report_errors_per_file(spark, tmp_path, monkeypatch):
    remote_folder = files._SharedFolder(
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "bucket"
    )
    monkeypatch.setattr(files, "_shared_folder", lambda spark, folder: remote_folder)
    paths = [f"{i}/a" if i % 3 else f"{i}/.." for i in range(100)]
    df = create_df(
        spark, "path string, content binary", [(path, path.encode()) for path in paths]
    )
    written = [
        path
        for path, error in collect_sorted_rows(
            write_files(df, str(tmp_path / "bucket"))
        )
        if error is None
    ]
    assert written == sorted(path for path in paths if path.endswith("a"))
    assert [(tmp_path / "bucket" / path).read_text() for path in written] == written


def test_invalid_document_file_name_raises(spark, tmp_path):
    (tmp_path / "response.json").write_text("{}")
    with pytest.raises(Exception, match="response.json"):
        read_documents(spark, str(tmp_path)).collect()


def test_template_round_trip_preserves_file_names(spark, tmp_path):
    templates = [("Aid Form 100%.pdf", b"\x00\xff"), ("É.PDF", b"x")]
    land_templates(
        create_df(spark, "file_name string, content binary", templates), str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            read_templates(spark, str(tmp_path)), "file_name", "content"
        )
        == templates
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    paths = ("../out", "/out", "a\0", "a/../../b")
    df = create_df(
        spark, "path string, content binary", [(path, b"x") for path in paths]
    )
    assert (
        collect_sorted_rows(write_files(df, str(tmp_path / "inner")), "error")
        == [("File name is not allowed",)] * 4
    )
    assert [path.name for path in tmp_path.rglob("*")] == ["inner"]


def test_log_append_writes_header_and_quarantines_invalid_events(spark, tmp_path):
    defaults = {"logged_at": at(), "host_name": "h1", "process_name": "fulfil"}
    entries = [
        (None, "message"),
        ("warn", '#"a",\r\n\\'),
        ("TRACE", "unknown level"),
        ("INFO", ""),
    ]
    rows = [
        defaults | {"event_id": n, "log_level": level, "message": text}
        for n, (level, text) in enumerate(entries)
    ]
    for _ in range(2):
        append_log_files(
            create_df(spark, "run_events", rows),
            str(tmp_path / "logs"),
            str(tmp_path / "invalid"),
        )

    csv_files = list(tmp_path.glob("logs/*10.02.2023/*h1/*fulfil/*.csv"))
    header = '"log_level","log_timestamp","current_task","message"'
    assert [file.read_text().splitlines()[0] for file in csv_files] == [header] * 2
    logs_df = read_log_files(spark, str(tmp_path / "logs"))
    assert (
        collect_sorted_rows(logs_df, "log_level", "message")
        == [("INFO", "message")] * 2 + [("WARN", entries[1][1])] * 2
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "invalid")), "event_id"
    ) == [(2,), (2,), (3,), (3,)]
