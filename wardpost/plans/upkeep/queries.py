"""Maintenance jobs that read tables from a data directory. They write only to the workspace, never to the input."""

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.upkeep.archive import archive_settled
from wardpost.plans.upkeep.constraints import (
    CONSTRAINTS,
    count_violations,
    find_violations,
)
from wardpost.sources.store import create_scratch_store
from wardpost.sources.tables import read_table
from wardpost.sources.workspace import new_temp_path, write_and_read


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of rows that violate a unique, not-null or width constraint, and return counts per check."""
    violations = find_violations(
        {table: read_table(spark, data_dir, table) for table in CONSTRAINTS}
    )
    return count_violations(
        write_and_read(violations, new_temp_path(spark, "constraint-violations"))
    )


def archive_settled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old settled requests and their related rows, and return archived row counts per request."""
    store = create_scratch_store(
        spark,
        data_dir,
        "requests",
        "worklist",
        "charges",
        "request_updates",
        "fulfil_attempts",
    )
    return archive_settled(store, defaults.ARCHIVE_BEFORE, defaults.CONTEXT)
