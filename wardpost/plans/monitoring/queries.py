"""Monitoring jobs that read their input tables from a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.monitoring import attempts, events, patterns
from wardpost.sources.log_files import append_log_files, read_log_files
from wardpost.sources.tables import read_table, read_tables
from wardpost.sources.workspace import new_temp_path


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid worker events as CSV logs partitioned by day, host and process, and read them back."""
    log_folder = new_temp_path(spark, "logs")
    raw_events = read_table(spark, data_dir, "run_events")
    append_log_files(
        raw_events, log_folder, invalid_folder=new_temp_path(spark, "invalid-events")
    )
    return read_log_files(spark, log_folder)


def worker_runs(
    spark: SparkSession, data_dir: str, longest_pause_minutes: int = 30
) -> DataFrame:
    """Sessionize the log into worker runs and flag those that ended cleanly."""
    return events.runs(read_table(spark, data_dir, "run_events"), longest_pause_minutes)


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged failures by step and by the cause given in the next log event."""
    return events.count_failure_causes(read_table(spark, data_dir, "run_events"))


def checkout_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account service latency and reliability per facility."""
    return events.compute_service_latency(read_table(spark, data_dir, "run_events"))


def log_message_patterns(
    spark: SparkSession, data_dir: str, new_for: timedelta = timedelta(days=7)
) -> DataFrame:
    """Mine patterns from log messages and step errors, flagging those first seen within `new_for`."""
    messages = patterns.extract_free_text_messages(
        *read_tables(spark, data_dir, "run_events", "fulfil_attempts")
    )
    return patterns.mine_message_patterns(
        messages, new_since=defaults.CONTEXT.clock - new_for
    )


def attempt_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fulfilment attempt failures by step, with a rolling 7-day failure rate."""
    return attempts.compute_failure_rates(
        read_table(spark, data_dir, "fulfil_attempts")
    )


def overlapping_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts that violate the rule that only one worker processes a request at a time."""
    return attempts.find_overlapping_attempts(
        read_table(spark, data_dir, "fulfil_attempts")
    )


def request_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose stored status is inconsistent with their recorded deliveries."""
    return attempts.find_state_conflicts(
        *read_tables(spark, data_dir, "fulfil_attempts", "requests")
    )
