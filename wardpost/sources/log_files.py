"""Read and write worker events as CSV logs partitioned by date, host and process."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, upper

from wardpost.functions.columns import holds
from wardpost.functions.times import log_day, log_time, utc_date
from wardpost.operators.skew import plan_balanced_partitioning
from wardpost.session import shuffle_partition_count
from wardpost.sources.partitioned_csv import (
    append_partitioned_csv,
    read_partitioned_csv,
)

LOG_LEVELS = ("INFO", "WARN", "ERROR", "FATAL", "DEBUG", "EXECUTION")

_PARTITION_COLUMNS = ("log_date", "host_name", "process_name")
_LINE_COLUMNS = ("log_level", "log_timestamp", "current_task", "message")
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_VERBATIM_WRITE_OPTIONS = {
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_MAX_LINES_PER_FILE = 1_000_000


def is_loggable() -> Column:
    """Return a predicate for events with a non-empty message and a known log level (null defaults to INFO)."""
    return holds(_normalized_log_level().isin(*LOG_LEVELS) & (col("message") != ""))


def append_log_files(events: DataFrame, folder: str, invalid_folder: str) -> None:
    """Append valid `events` to the log directory, sorted by timestamp within each file.

    Each date/host/process partition gets one new file; skewed partitions get several.
    Invalid events are quarantined unchanged as Parquet in `invalid_folder`. Rows that match in
    every column are treated as redeliveries and deduplicated.
    """
    events.filter(~is_loggable()).distinct().write.mode("append").parquet(
        invalid_folder
    )
    valid_df = events.filter(is_loggable()).withColumn("day", utc_date("logged_at"))
    partition_exprs = plan_balanced_partitioning(
        valid_df, ["day", "host_name", "process_name"], spread_by=events.columns
    )
    lines_df = (
        valid_df.distinct()
        .repartition(shuffle_partition_count(events.sparkSession), *partition_exprs)
        .withColumns(
            {
                "log_date": log_day("logged_at"),
                "log_level": _normalized_log_level(),
                "log_timestamp": log_time("logged_at"),
            }
        )
        .sortWithinPartitions(*_PARTITION_COLUMNS, "logged_at")
        .select(*_PARTITION_COLUMNS, *_LINE_COLUMNS)
    )
    append_partitioned_csv(
        lines_df,
        folder,
        _PARTITION_COLUMNS,
        _MAX_LINES_PER_FILE,
        _CSV_OPTIONS | _VERBATIM_WRITE_OPTIONS,
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a log directory with all columns as strings. Filters on date, host or process prune partitions."""
    return read_partitioned_csv(
        spark, folder, _PARTITION_COLUMNS, _LINE_COLUMNS, _CSV_OPTIONS
    )


def _normalized_log_level() -> Column:
    return coalesce(upper("log_level"), lit("INFO"))
