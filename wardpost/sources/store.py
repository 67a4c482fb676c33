"""A Parquet table store with atomic, idempotent multi-table commits.

Each named batch writes its rows to new directories (parts), then publishes one small entry listing
them to the ledger, the store's transaction log. Readers resolve tables through the ledger, so they see
all of a batch or none of it. A committed batch is never reapplied, and no file is overwritten or deleted.

Updates are copy-on-write and rewrite only the parts that contain affected rows. Rows in a terminal state
therefore end up in parts that no queue job rewrites, so a run's cost scales with the rows it processes.

    <root>/_ledger/0000000007.json
    <root>/requests/0000000007-<token>/part-*.parquet
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from wardpost import schemas
from wardpost.functions.columns import holds
from wardpost.operators.sizing import estimated_bytes
from wardpost.session import run_concurrently
from wardpost.sources.folders import Folder, require_folders
from wardpost.sources.tables import empty_table, table_path
from wardpost.sources.workspace import NO_SUCCESS_FILE_OPTIONS, new_temp_path

# A DataFrame or a callable that builds one. The callable runs concurrently with the batch's other writes.
Rows = DataFrame | Callable[[], DataFrame]
Tables = Mapping[str, Rows]

_MAX_CONCURRENT_ENTRY_READS = 16


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this batch is visible; reopen the store and retry."""


@dataclass(frozen=True)
class _Part:
    """One data directory of a table, with the paths of the earlier parts it supersedes."""

    table: str
    path: str
    schema: dict
    supersedes: list[str]


class Store:
    """A snapshot of the tables under a root directory, taken when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._ledger = Folder(spark, f"{root}/_ledger")
        self.root = self._ledger.location.removesuffix("/_ledger")
        self._batches: dict[str, list[_Part]] = {}
        self._tables: dict[str, list[_Part]] = {}
        self._highest_ids: dict[tuple[str, str], tuple[list[_Part], int | None]] = {}
        file_names = map(_entry_file_name, range(self._ledger.count("*.json")))
        with ThreadPoolExecutor(_MAX_CONCURRENT_ENTRY_READS) as pool:
            for entry in map(json.loads, pool.map(self._ledger.read_text, file_names)):
                self._remember(
                    entry["batch"], [_Part(**part) for part in entry["parts"]]
                )

    def has_batch(self, batch: str) -> bool:
        return batch in self._batches

    def has_table(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the sorted names of all tables that have been written or registered with `adopt`."""
        return sorted(self._tables)

    def part_count(self, table: str) -> int:
        """Return the number of parts (data directories) in the table."""
        return len(self._parts(table))

    def unused_folders(self) -> list[str]:
        """Return directories written by batches that no table references any more. Only `read_batch` still needs them."""
        parts = (part for batch_parts in self._batches.values() for part in batch_parts)
        written_paths = {
            part.path
            for part in parts
            if part.path.startswith(f"{self.root}/{part.table}/")
        }
        return sorted(
            written_paths
            - {
                part.path
                for table_parts in self._tables.values()
                for part in table_parts
            }
        )

    def read(self, table: str, annotated: bool = False) -> DataFrame:
        """Read a table's committed rows. A declared table that was never written is empty.

        Batches may write extra columns beyond the declared schema, such as a row's source
        document. Set `annotated` to include the extra columns of the latest batch.
        """
        declared_schema = schemas.TABLES.get(table)
        if not self.has_table(table):
            if declared_schema is None:
                raise KeyError(f"the store at {self.root} has no table {table!r}")
            return empty_table(self.spark, declared_schema)
        return self._scan(self._tables[table], None if annotated else declared_schema)

    def read_batch(self, batch: str, table: str) -> DataFrame:
        """Read the rows a batch appended to a table, or its replacement rows if it had no append, with extra columns."""
        part_by_table = {part.table: part for part in self._batches[batch]}
        return self._scan([part_by_table[table]])

    def highest_id(self, table: str, column: str) -> int:
        """Return the maximum ID in a table and its archive, or 0 if there is none. Later calls scan only appended parts."""
        parts = [*self._parts(archive_table_name(table)), *self._parts(table)]
        scanned_parts, max_id = self._highest_ids.get((table, column), ([], None))
        if parts[: len(scanned_parts)] != scanned_parts:
            scanned_parts, max_id = [], None
        if new_parts := parts[len(scanned_parts) :]:
            ids_df = self._scan(new_parts, StructType().add(column, "long"))
            max_id = ids_df.agg(greatest(F.max(column), lit(max_id))).first()[0]
        self._highest_ids[table, column] = (parts, max_id)
        return max_id or 0

    def commit(
        self,
        batch: str,
        append: Tables | None = None,
        replace: Tables | None = None,
        remove: Mapping[str, Column] | None = None,
    ) -> None:
        """Replace some tables, delete rows matching a predicate from others, and append to any table.

        All changes are applied atomically. No-op if `batch` is already committed.
        """
        if self.has_batch(batch):
            return
        writes = [
            partial(self._write, table, rows, self._parts(table))
            for table, rows in (replace or {}).items()
        ]
        for table, predicate in (remove or {}).items():
            if affected_parts := self._parts_to_rewrite(table, predicate):
                remaining_df = self._scan(
                    affected_parts, schemas.TABLES.get(table)
                ).filter(~holds(predicate))
                writes.append(partial(self._write, table, remaining_df, affected_parts))
        writes += [
            partial(self._write, table, rows) for table, rows in (append or {}).items()
        ]
        self._publish(batch, run_concurrently(self.spark, writes))

    def update(
        self,
        batch: str,
        table: str,
        predicate: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform` to the rows matching `predicate`, commit, and return the updated rows.

        Other rows in the affected parts are copied directly, bypassing any joins in `transform`.
        """
        if not self.has_batch(batch):
            self.commit(
                batch,
                remove={table: predicate},
                append={table: transform(self.read(table).filter(predicate))},
            )
        return self.read_batch(batch, table)

    def adopt(self, batch: str, paths: Mapping[str, str]) -> None:
        """Initialize declared tables as shallow clones of existing Parquet data.

        The store never modifies files, so it references the source files instead of copying them.
        They must not be moved or modified.
        """
        if self.has_batch(batch):
            return
        require_folders(self.spark, *paths.values())
        parts = [
            _new_part(
                table,
                Folder(self.spark, path).location,
                schemas.TABLES[table],
                self._parts(table),
            )
            for table, path in paths.items()
        ]
        self._publish(batch, parts)

    def compact(
        self, batch: str, tables: Sequence[str], below_bytes: int, at_least: int = 2
    ) -> None:
        """Compact each table's parts smaller than `below_bytes`, if there are `at_least` or more of them."""
        if self.has_batch(batch):
            return
        writes = []
        for table in tables:
            small_parts = [
                part
                for part in self._parts(table)
                if estimated_bytes(self._scan([part])) < below_bytes
            ]
            if len(small_parts) >= at_least:
                writes.append(
                    partial(self._write, table, self._scan(small_parts), small_parts)
                )
        self._publish(batch, run_concurrently(self.spark, writes))

    def _parts(self, table: str) -> list[_Part]:
        return self._tables.get(table, [])

    def _parts_to_rewrite(self, table: str, predicate: Column) -> list[_Part]:
        """Return the parts with rows matching `predicate`. Parquet statistics let the scan skip most parts."""
        parts = self._parts(table)
        if len(parts) <= 1:
            return parts
        match_dfs = (
            self._scan([part]).filter(predicate).select(lit(index))
            for index, part in enumerate(parts)
        )
        return [
            parts[index]
            for (index,) in sorted(
                reduce(DataFrame.union, match_dfs).distinct().collect()
            )
        ]

    def _scan(self, parts: list[_Part], schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema or StructType.fromJson(parts[-1].schema))
        return reader.parquet(*(part.path for part in parts))

    def _write(self, table: str, rows: Rows, superseded: Sequence[_Part] = ()) -> _Part:
        rows = rows if isinstance(rows, DataFrame) else rows()
        # The random suffix prevents a retry from colliding with output from an interrupted attempt.
        path = f"{self.root}/{table}/{len(self._batches):010d}-{uuid.uuid4().hex[:12]}"
        rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
        return _new_part(table, path, rows.schema, superseded)

    def _publish(self, batch: str, parts: list[_Part]) -> None:
        entry = json.dumps({"batch": batch, "parts": [asdict(part) for part in parts]})
        try:
            self._ledger.publish_text(_entry_file_name(len(self._batches)), entry)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} changed while batch {batch!r} was written"
            ) from exc
        self._remember(batch, parts)

    def _remember(self, batch: str, parts: list[_Part]) -> None:
        self._batches[batch] = parts
        for part in parts:
            active_parts = [
                existing
                for existing in self._parts(part.table)
                if existing.path not in part.supersedes
            ]
            self._tables[part.table] = [*active_parts, part]


def archive_table_name(table: str) -> str:
    """Return the name of the archive table for `table`."""
    return f"archived_{table}"


def create_scratch_store(
    spark: SparkSession, data_dir: str | None = None, *tables: str
) -> Store:
    """Create a store in the shared workspace, seeded with shallow clones of `tables` from `data_dir`."""
    store = Store(spark, new_temp_path(spark, "store"))
    if tables:
        store.adopt(
            "initial tables", {table: table_path(data_dir, table) for table in tables}
        )
    return store


def _new_part(
    table: str, path: str, schema: StructType, superseded: Sequence[_Part]
) -> _Part:
    return _Part(table, path, schema.jsonValue(), [part.path for part in superseded])


def _entry_file_name(number: int) -> str:
    return f"{number:010d}.json"
