"""Read and write CSV datasets with a large number of small partitions.

On local or mounted filesystems, Hadoop without its native library forks a process to set permissions
on every new directory and file, which takes far longer than writing a small file. For those paths,
tasks write the Spark-serialized lines directly. All other filesystems use Spark's CSV writer.
"""

import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    replace,
    struct,
    substring_index,
    to_csv,
    url_decode,
)

from wardpost.operators.sizing import input_bytes
from wardpost.session import register_pickle_by_value, shuffle_partition_count
from wardpost.sources.folders import Folder
from wardpost.sources.workspace import discarding_intermediates, materialize

register_pickle_by_value(__name__)

Options = Mapping[str, str | bool]

# Hive-style encoding of partition values in directory names, as Spark's readers expect.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEMP_FILES_PER_BATCH = 1024
_BYTES_PER_READ_TASK = 64 << 20


@discarding_intermediates()
def append_partitioned_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    lines_per_file: int,
    options: Options,
) -> None:
    """Append CSV files with headers under `folder`, partitioned by the string columns `partition_by`.

    `rows` should be sorted by those columns within each Spark partition. No file becomes visible until
    all are written. A failed task may leave hidden temp files, which readers ignore.
    """
    target = Folder(rows.sparkSession, folder)
    if not target.location.startswith("file:"):
        writer = (
            rows.write.mode("append")
            .partitionBy(*partition_by)
            .option("maxRecordsPerFile", lines_per_file)
        )
        writer.options(**options).csv(folder, header=True, lineSep="\n")
        return

    target.create()
    data_columns = [column for column in rows.columns if column not in partition_by]
    header_expr, line_expr = (
        concat(
            to_csv(struct(*map(to_column, data_columns)), dict(options)), lit("\n")
        ).cast("binary")
        for to_column in (lit, col)
    )
    header_line = (
        rows.sparkSession.range(1, numPartitions=1).select(header_expr).first()[0]
    )
    write = partial(
        _write_temp_files,
        target.location.removeprefix("file:"),
        partition_by,
        header_line,
        lines_per_file,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        written_files = write(
            chain.from_iterable(zip(*arrays) for arrays in batch_columns)
        )
        while chunk := list(islice(written_files, _TEMP_FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    temp_files_df = rows.select(*partition_by, line_expr.alias("_line")).mapInArrow(
        write_partition, "draft string, path string"
    )
    # The materialized list has the temp files of only one attempt per task, so retries cannot duplicate lines.
    materialize(temp_files_df, "drafts").foreach(_publish)


def read_partitioned_csv(
    spark: SparkSession,
    folder: str,
    partition_by: Sequence[str],
    data_columns: Sequence[str],
    options: Options,
) -> DataFrame:
    """Read the partition columns and `data_columns` from the CSV files under `folder`, all as strings.

    Spark's partition discovery runs on the driver and is quadratic in the number of partitions, so
    partition values are parsed from file paths instead. Filters on them still prune files.
    """
    schema = ", ".join(f"{column} string" for column in data_columns)
    df = spark.read.options(**options).csv(
        folder, schema, header=True, multiLine=True, recursiveFileLookup=True
    )
    # Spark assigns each file an open cost of several megabytes, so small files would produce too many tasks.
    num_partitions = max(
        shuffle_partition_count(spark), input_bytes(df) // _BYTES_PER_READ_TASK
    )
    return df.select(
        *map(_parse_partition_value, partition_by), *data_columns
    ).coalesce(num_partitions)


def _write_temp_files(
    root: str,
    partition_by: Sequence[str],
    header: bytes,
    lines_per_file: int,
    rows: Iterator[tuple],
) -> Iterator[dict[str, str]]:
    """Stream `(*partition_values, line)` rows to hidden temp files, yielding each file's temp and final paths."""
    for partition_values, group in groupby(rows, key=itemgetter(slice(-1))):
        partition_dir = "/".join(
            [root, *map(_format_partition_dir, partition_by, partition_values)]
        )
        write_id = uuid.uuid4().hex
        os.makedirs(partition_dir, exist_ok=True)
        lines = map(itemgetter(-1), group)
        for file_index, first_line in enumerate(lines):
            file_name = f"part-{write_id}.c{file_index:03d}.csv"
            with open(temp_path := f"{partition_dir}/.{file_name}", "xb") as file:
                file.writelines(
                    chain((header, first_line), islice(lines, lines_per_file - 1))
                )
            yield {"draft": temp_path, "path": f"{partition_dir}/{file_name}"}


def _format_partition_dir(column: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
    )
    return f"{column}={escaped}"


def _parse_partition_value(column: str) -> Column:
    """Parse a partition value from the file path, where it is encoded twice: as a directory name and as a URL."""
    value = substring_index(
        substring_index("_metadata.file_path", f"/{column}=", -1), "/", 1
    )
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return nullif(value, lit(_HIVE_DEFAULT_PARTITION)).alias(column)


def _publish(file: Row) -> None:
    """Rename a temp file to its final path, unless a previous attempt already did."""
    try:
        os.rename(file.draft, file.path)
    except FileNotFoundError:
        if not os.path.exists(file.path):
            raise
