"""Merge-on-read tables that combine incremental loads into one row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardpost.sources.store import Store, Tables


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table whose write cost scales with batch size rather than table size.

    `combine` aggregates to one row per key and preserves the columns. It must be associative and
    commutative, like a sum, max or sketch union. Each batch is appended and then combined with
    earlier batches at read time; after `compact_after` batches the table is compacted into a single
    part. If `order` is set, files are sorted by that column so that filters on it can skip most
    Parquet pages.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 16
    order: str | None = None

    def merge(
        self, store: Store, batch: str, df: DataFrame, also_append: Tables | None = None
    ) -> None:
        """Merge `df` and append `also_append` to other tables in one commit. No-op if `batch` is already committed."""
        if store.part_count(self.name) < self.compact_after:
            store.commit(
                batch, append={self.name: self._to_store(df), **(also_append or {})}
            )
        else:
            compacted_df = self._to_store(store.read(self.name).unionByName(df))
            store.commit(batch, replace={self.name: compacted_df}, append=also_append)

    def read(self, store: Store) -> DataFrame:
        """Return the current merged row for each key."""
        return self.combine(store.read(self.name))

    def _to_store(self, df: DataFrame) -> DataFrame:
        combined_df = self.combine(df)
        return (
            combined_df.sortWithinPartitions(self.order) if self.order else combined_df
        )
