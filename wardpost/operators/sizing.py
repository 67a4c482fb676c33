"""Broadcast and partitioning decisions based on Spark's size estimates, without triggering a job."""

from pyspark.sql import DataFrame

from wardpost.session import core_count

# Spark's minimum file split size (spark.sql.files.openCostInBytes).
_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df`. Unlike `estimated_bytes`, it is not inflated by joins."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within the session's spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_if_small(
    df: DataFrame, key: str, bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input across cores when Spark would read it in only one or two tasks.

    Useful before expensive per-row work such as parsing. Larger inputs already have enough
    partitions and are never shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    num_cores = core_count(df.sparkSession)
    num_partitions = min(size_bytes // bytes_per_task, num_cores)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_FILE_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, key)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table scan to the number of partitions it would have as a single file.

    Otherwise Spark runs one task per file, and every derived table inherits as many small files.
    """
    if not fits_broadcast(df):
        return df
    return df.coalesce(1 + input_bytes(df) // _MIN_FILE_SPLIT_BYTES)
