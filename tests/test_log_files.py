"""Tests for partitioned CSV logs. All events and edge-case strings are synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import at, create_df, collect_sorted_rows
from wardpost.session import shuffle_partition_count
from wardpost.sources.log_files import append_log_files, read_log_files
from wardpost.sources.partitioned_csv import append_partitioned_csv

CSV_OPTIONS = {
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
HOSTS = [
    *("h1", "", " é ハ😀 ", "..", "%41", "%2541", "007", "a/process_name=b"),
    *("".join(map(chr, range(start, start + 43))) for start in (1, 44, 87)),
]


def write_logs_for_hosts(spark, base_dir: Path, hosts: list[str]) -> str:
    defaults = {"logged_at": at(), "process_name": "fulfil", "message": "Run started"}
    events = [
        defaults | {"event_id": event_id, "host_name": host}
        for event_id, host in enumerate(hosts)
    ]
    append_log_files(
        create_df(spark, "run_events", events),
        str(base_dir / "logs"),
        str(base_dir / "invalid"),
    )
    return str(base_dir / "logs")


def read_part_files(base_dir: Path) -> list[tuple[str, bytes]]:
    return sorted(
        (str(file.parent.relative_to(base_dir)), file.read_bytes())
        for file in base_dir.rglob("part-*.csv")
    )


def make_failing_df(spark, failures: int):
    """Return a single-partition DataFrame whose first `failures` task attempts fail after emitting every row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < failures:
            raise RuntimeError("died for the test")

    df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id div 10000) AS host", "id"
    )
    return df.mapInArrow(yield_then_fail, df.schema)


def test_small_logs_write_one_file_each_and_share_read_partitions(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    hosts = [f"h{i}" for i in range(5 * shuffle_partition_count(spark))]
    logs_df = read_log_files(spark, write_logs_for_hosts(spark, tmp_path, hosts))
    assert collect_sorted_rows(logs_df, "host_name") == [
        (host,) for host in sorted(hosts)
    ]
    assert logs_df.rdd.getNumPartitions() <= shuffle_partition_count(spark)
    assert sum(path.is_file() for path in (tmp_path / "logs").rglob("*")) == len(hosts)


def test_host_filter_prunes_partitions(spark, tmp_path):
    logs_df = read_log_files(
        spark, write_logs_for_hosts(spark, tmp_path, ["h1", "h2"])
    ).filter("host_name = 'h2'")
    (pruned_file,) = tmp_path.glob("logs/*/host_name=h1/*/*.csv")
    pruned_file.unlink()
    assert collect_sorted_rows(logs_df, "host_name") == [("h2",)]


def test_host_names_with_special_characters_round_trip(spark, tmp_path):
    logs_df = read_log_files(
        spark, write_logs_for_hosts(spark, tmp_path / "host_name=a b+%", HOSTS)
    )
    assert collect_sorted_rows(logs_df, "host_name", "log_date", "process_name") == [
        (host or None, "10.02.2023", "fulfil") for host in sorted(HOSTS)
    ]


def test_empty_input_produces_empty_log(spark, tmp_path):
    assert (
        collect_sorted_rows(
            read_log_files(spark, write_logs_for_hosts(spark, tmp_path, []))
        )
        == []
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_partition_layout_and_bytes_match_spark_csv_writer(
    spark, tmp_path, set_conf, mounted
):
    texts = [None, "", " a ", '#"a",\r\n\\', "\r", "é😀\0", '""']
    df = create_df(
        spark,
        "host string, task string, text string",
        [(h, text, text) for h in HOSTS for text in texts],
    )
    df = df.coalesce(1).sortWithinPartitions("host")
    writer = df.write.partitionBy("host").options(**CSV_OPTIONS, maxRecordsPerFile=3)
    writer.csv(str(tmp_path / "expected"), header=True, lineSep="\n")

    set_conf("fs.viewfs.mounttable.logs.link./share", tmp_path.as_uri())
    append_partitioned_csv(
        df,
        f"{tmp_path if mounted else 'viewfs://logs/share'}/my logs",
        ["host"],
        3,
        CSV_OPTIONS,
    )
    assert read_part_files(tmp_path / "my logs") == read_part_files(
        tmp_path / "expected"
    )
    assert len(read_part_files(tmp_path / "my logs")) == 3 * len(HOSTS)


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    append_partitioned_csv(
        make_failing_df(spark, failures=1), str(tmp_path), ["host"], 4_000, CSV_OPTIONS
    )
    result_df = spark.read.csv(str(tmp_path), header=True)
    assert result_df.count() == result_df.distinct().count() == 200_000


def test_failed_append_commits_no_part_files(spark, tmp_path):
    with pytest.raises(Exception, match="died for the test"):
        append_partitioned_csv(
            make_failing_df(spark, failures=2),
            str(tmp_path),
            ["host"],
            4_000,
            CSV_OPTIONS,
        )
    assert read_part_files(tmp_path) == []
