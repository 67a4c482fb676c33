"""Write, read and copy one file per row on shared storage from Spark tasks.

Spark's built-in writers generate their own file names, and its readers skip or reject names that start
with '_' or contain ':'. These helpers support consumers that require a specific file name per record.

Writes and copies are idempotent, so task retries are safe: the same path gets the same bytes.
"""

import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType

from wardpost.operators.sizing import repartition_if_small
from wardpost.session import register_pickle_by_value
from wardpost.sources.folders import Folder
from wardpost.sources.workspace import materialize

register_pickle_by_value(__name__)

MAX_NAME_BYTES = 255
NAME_TAKEN = "Another request delivers a file of the same name"

# Backoff in seconds before each retry of a failed storage operation.
_RETRY_WAITS = (0.1, 0.5)
_LASTING_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
# File I/O costs far more than reading the row, so even small inputs benefit from repartitioning.
_BYTES_WORTH_A_TASK = 32 << 10
# Concurrent operations per task on HDFS and object stores, where latency dominates.
_REMOTE_OPERATIONS_AT_ONCE = 16


def write_files(
    files: DataFrame, folder: str, overwrite: bool = True, tolerant: bool = False
) -> DataFrame:
    """Eagerly write each row's binary `content` to its relative `path` under `folder`.

    Returns the rows with `content` dropped and an `error` column added, which is null if the file was
    written or, with `overwrite=False`, already exists. Invalid file names are reported per row.
    Storage failures are also reported per row if `tolerant` is set; otherwise they fail the job.
    """
    Folder(files.sparkSession, folder).create()
    target = _shared_folder(files.sparkSession, folder)
    write = _capture_errors(
        target.write if overwrite else target.write_if_absent, tolerant
    )
    results = _apply_file_operation(
        files, target, ["path", "content"], write, "error", drop=["content"]
    )
    return materialize(results, "written-files")


def copy_files(
    copies: DataFrame, source_folder: str, target_folder: str, overwrite: bool = True
) -> DataFrame:
    """Eagerly copy each row's `path` in `source_folder` to `name` in `target_folder`, adding an `error` column.

    With `overwrite=False`, an existing target with different content is preserved and reported as `NAME_TAKEN`.
    """
    source, target = (
        _shared_folder(copies.sparkSession, folder)
        for folder in (source_folder, target_folder)
    )

    def copy_file(path: str, name: str) -> None:
        content = source.read(path)
        if overwrite or not target.has(name):
            target.write(name, content)
        elif target.read(name) != content:
            raise FileExistsError(NAME_TAKEN)

    results = _apply_file_operation(
        copies,
        target,
        ["path", "name"],
        _capture_errors(copy_file, tolerant=True),
        "error",
    )
    return materialize(results, "copied-files")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the file at each row's relative `path` into a binary `content` column."""
    source = _shared_folder(files.sparkSession, folder)
    return _apply_file_operation(
        files, source, ["path"], source.read, "content", binary=True
    )


@dataclass(frozen=True)
class _SharedFolder:
    """Executor-side handle to a folder on shared storage."""

    files: FileSystem
    root: str

    def has(self, path: str) -> bool:
        return self.files.get_file_info(self._resolve(path)).type != FileType.NotFound

    def read(self, path: str) -> bytes:
        with self.files.open_input_file(self._resolve(path)) as file:
            return file.read()

    def write(self, path: str, content: bytes) -> None:
        """Write to a hidden temporary file, then rename it so that readers never see a partial file."""
        target = self._resolve(path)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        self.files.create_dir(parent)
        with self.files.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        self.files.move(temp_path, target)

    def write_if_absent(self, path: str, content: bytes) -> None:
        if not self.has(path):
            self.write(path, content)

    def _resolve(self, path: str) -> str:
        segments = path.split("/")
        if any(len(segment.encode()) > MAX_NAME_BYTES for segment in segments):
            raise ValueError(f"File name is longer than {MAX_NAME_BYTES} bytes")
        if "\0" in path or {"", ".", ".."} & set(segments):
            raise ValueError("File name is not allowed")
        return f"{self.root}/{path}"


def _shared_folder(spark: SparkSession, folder: str) -> _SharedFolder:
    location = Folder(spark, folder).location
    if location.startswith("file:"):
        return _SharedFolder(LocalFileSystem(), location.removeprefix("file:"))
    return _SharedFolder(*FileSystem.from_uri(location.replace("s3a://", "s3://", 1)))


def _capture_errors(
    operation: Callable[..., None], tolerant: bool
) -> Callable[..., str | None]:
    handled_errors = (ValueError, OSError) if tolerant else ValueError

    def wrapper(*args) -> str | None:
        try:
            _with_retries(lambda: operation(*args))
        except handled_errors as exc:
            return "File not found" if isinstance(exc, FileNotFoundError) else str(exc)
        return None

    return wrapper


def _with_retries(operation: Callable[[], None]) -> None:
    for delay in _RETRY_WAITS:
        try:
            return operation()
        except _LASTING_ERRORS:
            raise
        except OSError:
            time.sleep(delay)
    return operation()


def _apply_file_operation(
    df: DataFrame,
    folder: _SharedFolder,
    input_cols: Sequence[str],
    operation: Callable,
    name: str,
    binary: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply `operation` to each row's `input_cols` and add the string or binary result as column `name`."""
    passthrough_cols = [column for column in df.columns if column not in drop]
    arrow_type, spark_type = (
        (pa.binary(), BinaryType()) if binary else (pa.string(), StringType())
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_REMOTE_OPERATIONS_AT_ONCE) as pool:
            map_fn = map if isinstance(folder.files, LocalFileSystem) else pool.map
            for batch in batches:
                results = map_fn(
                    operation, *(batch[column].to_pylist() for column in input_cols)
                )
                yield batch.select(passthrough_cols).append_column(
                    name, pa.array(results, arrow_type)
                )

    schema = StructType([df.schema[column] for column in passthrough_cols]).add(
        name, spark_type
    )
    return repartition_if_small(df, "path", _BYTES_WORTH_A_TASK).mapInArrow(
        process_batches, schema
    )
