"""Tests that retrying a task after a partial failure leaves no duplicate or incomplete output."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from tests.samples import account_document, forms, request_row
from tests.support import create_df, collect_sorted_rows
from wardpost.plans.defaults import CONTEXT, FULFILMENT
from wardpost.plans.fulfilment.mail import read_mail, write_mail
from wardpost.plans.fulfilment.routing import route_requests
from wardpost.plans.intake.accounts import FINANCIAL_TABLES, load_accounts


@pytest.fixture
def dying_once(set_conf):
    """Return a DataFrame wrapper that fails each task's first attempt after it emits all its rows."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("died for the test")

    return lambda df: df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_task_retry_loads_each_row_exactly_once(spark, store, dying_once, at_any_size):
    documents_df = create_df(
        spark, "account_documents", [account_document(i) for i in range(1, 41)]
    )
    load_accounts(store, dying_once(documents_df), CONTEXT)
    for table in ("requests", *FINANCIAL_TABLES):
        assert collect_sorted_rows(store.read(table), "req_id") == [
            (req_id,) for req_id in range(1, 41)
        ]


def test_task_retry_writes_one_complete_mail_file_per_request(
    spark, tmp_path, dying_once
):
    settings = replace(FULFILMENT, mail_folder=str(tmp_path))
    routed_df = route_requests(
        create_df(spark, "requests", [request_row(i) for i in range(40)]), forms(spark)
    )
    lines = collect_sorted_rows(
        read_mail(write_mail(dying_once(routed_df), settings), settings), "line"
    )
    assert (
        len(lines)
        == len([path for path in tmp_path.rglob("*") if path.is_file()])
        == 40
    )
    assert all(line.endswith('"First Class",""') for (line,) in lines)
