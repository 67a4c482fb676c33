"""Store commits are atomic and idempotent, and never corrupt existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.samples import account_document, request_row
from tests.support import create_df, collect_sorted_rows, write_tables
from wardpost import schemas
from wardpost.plans.intake.accounts import load_accounts
from wardpost.plans.states import is_claimable
from wardpost.plans.workqueue.claims import lock
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import ConcurrentWriteError, Store, create_scratch_store
from wardpost.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_temp_path,
)


def test_commit_appends_replaces_and_skips_replayed_batches(spark, store):
    store.commit("first", append={"a": spark.range(2), "b": spark.range(1)})
    store.commit(
        "second", append={"a": spark.range(5, 6)}, replace={"b": spark.range(7, 8)}
    )
    reopened = Store(spark, store.root)
    reopened.commit("first", append={"a": spark.range(100)})
    assert collect_sorted_rows(reopened.read("a")) == [(0,), (1,), (5,)]
    assert collect_sorted_rows(reopened.read("b")) == [(7,)]
    assert collect_sorted_rows(reopened.read_batch("first", "b")) == [(0,)]


def test_commit_is_atomic_when_one_table_fails(spark, store):
    failing_df = spark.range(1).select(
        raise_error(lit("failed for the test")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="failed for the test"):
        store.commit("load", append={"a": spark.range(3), "b": failing_df})
    assert Store(spark, store.root).tables() == []
    store.commit("load", append={"a": spark.range(3), "b": spark.range(1)})
    assert store.read("a").count() == 3


def test_commit_rejects_stale_concurrent_writer(spark, store):
    stale_store = Store(spark, store.root)
    store.commit("mine", append={"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit("theirs", append={"a": spark.range(5)})
    assert Store(spark, store.root).read("a").count() == 1


def test_handles_missing_tables(store):
    assert store.read("requests").schema == schemas.REQUESTS
    assert store.read("requests").isEmpty()
    with pytest.raises(KeyError, match="typo"):
        store.read("typo")
    with pytest.raises(FileNotFoundError):
        store.adopt("start", {"requests": f"{store.root}/nowhere"})


def test_highest_id_tracks_appends_and_replacements(spark, store):
    max_ids = [store.highest_id("a", "id")]
    for batch, write_spec in enumerate(
        [{"append": 9}, {"append": 4}, {"append": 0}, {"append": 21}, {"replace": 3}]
    ):
        store.commit(
            str(batch),
            **{mode: {"a": spark.range(end)} for mode, end in write_spec.items()},
        )
        max_ids.append(store.highest_id("a", "id"))
    assert max_ids == [0, 8, 8, 8, 20, 2]


def test_update_preserves_unmatched_rows_and_source_files(spark, tmp_path):
    requests = [
        request_row(1),
        request_row(2, lock_flag=None),
        request_row(3, lock_flag=1),
    ]
    data_dir = write_tables(tmp_path, requests=requests)
    original_bytes = (tmp_path / "requests.parquet").read_bytes()
    store = create_scratch_store(spark, data_dir, "requests")
    is_unlocked = col("lock_flag") == 0
    updated_df = store.update(
        "rename", "requests", is_unlocked, lambda df: df.withColumn("mrn", lit("X"))
    )
    assert collect_sorted_rows(updated_df, "req_id") == [(1,)]
    assert collect_sorted_rows(store.read("requests"), "req_id", "mrn") == [
        (1, "X"),
        (2, "M1"),
        (3, "M1"),
    ]
    assert (tmp_path / "requests.parquet").read_bytes() == original_bytes
    assert store.unused_folders() == []


def test_update_rewrites_only_folders_with_matching_rows(spark, store):
    rows_by_batch = {
        "settled": [request_row(1, status_code=4)],
        "mixed": [request_row(2), request_row(3, status_code=None)],
    }
    for batch, requests in rows_by_batch.items():
        store.commit(batch, append={"requests": create_df(spark, "requests", requests)})
    for batch in ("first", "nothing left to do"):
        store.update(batch, "requests", is_claimable(), lock)

    requests = Store(spark, store.root).read("requests")
    assert collect_sorted_rows(requests, "req_id", "lock_flag") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert set(store.read_batch("settled", "requests").inputFiles()) < set(
        requests.inputFiles()
    )
    (unused_folder,) = store.unused_folders()
    assert collect_sorted_rows(
        spark.read.parquet(unused_folder), "req_id", "lock_flag"
    ) == [(2, 0), (3, 0)]


def test_merged_table_is_consistent_across_compaction(spark, store):
    table = MergedTable(
        "totals",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_after=2,
    )
    for batch_number in range(1, 6):
        for _ in range(2):
            table.merge(
                store,
                f"load {batch_number}",
                create_df(spark, "key int, n long", [(1, 1), (1, 1)]),
            )
        assert collect_sorted_rows(table.read(store)) == [(1, 2 * batch_number)]
        assert store.part_count("totals") <= 2


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_block(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_files = get_input_paths(materialize(spark.range(3), "kept"))
    with discarding_intermediates():
        temp_files = get_input_paths(materialize(spark.range(3), "passing"))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in retained_files + temp_files
    )
    assert {file.exists() for file in retained_files} == {True}
    assert {file.exists() for file in temp_files} == {False}


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
