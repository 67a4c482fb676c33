"""Reporting queries that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.reporting import backlog, volumes
from wardpost.sources.tables import read_table, read_tables


def facility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks, exceptions and request outcomes per facility, request type and month."""
    return volumes.compute_funnel(
        *read_tables(spark, data_dir, "worklist", "requests", "exception_list")
    )


def dismissal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissed tasks and requests by the reasons in their validation messages."""
    return volumes.count_dismissal_reasons(
        {name: read_table(spark, data_dir, name) for name in ("worklist", "requests")}
    )


def backlog_ageing(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the age distribution of open requests per facility."""
    return backlog.compute_backlog_ageing(
        *read_tables(spark, data_dir, "requests", "facility_map"), today
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.PERIOD_START,
    last_day: date = defaults.PERIOD_END,
) -> DataFrame:
    """Count pending requests opened, closed by update commands and still open, per facility and day."""
    return backlog.compute_daily_backlog(
        *read_tables(spark, data_dir, "requests", "request_updates"),
        first_day,
        last_day
    )


def completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-to-completion time percentiles for pending requests, per facility and request type."""
    return backlog.compute_completion_times(
        *read_tables(spark, data_dir, "requests", "request_updates")
    )
