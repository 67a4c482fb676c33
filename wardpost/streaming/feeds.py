"""Read landing directories as streams and process all available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardpost import schemas
from wardpost.operators.ranges import compute_covering_ranges, in_ranges
from wardpost.sources.folders import Folder
from wardpost.sources.store import Store
from wardpost.sources.tables import empty_table, read_table, table_path
from wardpost.sources.workspace import (
    discarding_intermediates,
    materialize,
    write_intermediate,
)

# Moved files keep their modification time, and by default Spark skips files a week older than the newest.
_UNLIMITED_FILE_AGE = "36500d"
# Files are split across tasks by row group, so small row groups let a batch with few files use every core.
_LANDED_ROW_GROUP_BYTES = 2 << 20
# A stream compacts a table's small parts once its part count exceeds this threshold.
_MAX_PARTS = 16
_SMALL_FOLDER_BYTES = 1 << 30
_KEY_BUCKET_BITS = 12


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the declared schema of `table`."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a full table as a stream of roughly `num_batches` micro-batches, to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first split into a temporary copy.
    """
    folder = table_path(data_dir, table)
    if Folder(spark, folder).count("*.parquet") < num_batches:
        df = read_table(spark, data_dir, table)
        write_options = {
            "maxRecordsPerFile": math.ceil(df.count() / num_batches),
            "parquet.block.size": _LANDED_ROW_GROUP_BYTES,
        }
        folder = write_intermediate(df, f"landing-{table}", write_options)
    num_files = Folder(spark, folder).count("*.parquet")
    return read_folder_stream(
        spark, folder, table, files_per_batch=max(1, round(num_files / num_batches))
    )


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    commit_batch: Callable[[DataFrame, str], None],
    aggregated: bool = False,
) -> None:
    """Call `commit_batch(batch_df, batch)` for each available micro-batch that is not yet committed.

    For an `aggregated` stream, each micro-batch contains only the updated groups. If no data has
    ever arrived, an empty batch is committed so that the job's tables exist. The checkpoint is
    kept under the store's root so that neither can be moved or lost without the other.
    """
    checkpoint = Folder(store.spark, f"{store.root}/_streams/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        batch = f"stream {name}/{batch_id}"
        if not store.has_batch(batch):
            part_limits = {
                table: max(store.part_count(table), _MAX_PARTS)
                for table in store.tables()
            }
            with discarding_intermediates():
                commit_batch(batch_df, batch)
            if tables_to_compact := [
                table
                for table, limit in part_limits.items()
                if store.part_count(table) > limit
            ]:
                store.compact(
                    f"{batch} compaction",
                    tables_to_compact,
                    _SMALL_FOLDER_BYTES,
                    at_least=_MAX_PARTS,
                )
        elif aggregated:
            # Force evaluation: Spark only updates its state store when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(
        "update" if aggregated else "append"
    ).foreachBatch(process_batch)
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint.location)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not checkpoint.count("commits/*"):
        process_batch(empty_table(store.spark, stream.schema), "start")


def read_seen_keys(df: DataFrame, store: Store, seen_table: str, key: str) -> DataFrame:
    """Read the keys in `seen_table` that fall in the same key buckets as `df`.

    Keys increase with arrival time, so Parquet statistics let the scan skip most other keys.
    """
    if not store.has_table(seen_table):
        return df.select(key).limit(0)
    return (
        store.read(seen_table)
        .select(key)
        .filter(in_ranges(key, compute_covering_ranges(df, col(key), _KEY_BUCKET_BITS)))
    )


def first_deliveries(
    df: DataFrame, store: Store, seen_table: str, key: str, rare_repeats: bool = True
) -> DataFrame:
    """Deduplicate `df` by `key` and drop rows whose key is already in `seen_table`. The result is cheap to reread.

    With `rare_repeats`, the keys are checked for duplicates first, and full rows are shuffled only
    if there are any to remove.
    """
    seen_df = read_seen_keys(df, store, seen_table, key)
    if (
        rare_repeats
        and df.select(key)
        .union(seen_df)
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return df
    return materialize(
        df.dropDuplicates([key]).join(seen_df, key, "left_anti"), "first-deliveries"
    )
