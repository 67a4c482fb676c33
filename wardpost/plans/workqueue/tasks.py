"""Worklist filters and queue backlog counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from wardpost.functions.text import canonical, text_in
from wardpost.plans.states import is_claimable


def filter_pending_tasks(worklist: DataFrame) -> DataFrame:
    """Return tasks awaiting checkout."""
    return worklist.filter(is_claimable()).drop(
        "stage_code", "user_name", "exception_msg"
    )


def filter_by_request_types(df: DataFrame, request_types: list[str]) -> DataFrame:
    """Filter tasks, requests or documents to the given request types."""
    return df.filter(text_in("request_type", request_types))


def filter_flagged_tasks(worklist: DataFrame, request_types: list[str]) -> DataFrame:
    """Return tasks of the given types with a non-null validation message, including empty strings."""
    return filter_by_request_types(worklist, request_types).filter(
        isnotnull("validation_msg")
    )


def get_distinct_request_types(worklist: DataFrame) -> DataFrame:
    """Return the distinct request types in canonical form."""
    return worklist.select(canonical("request_type").alias("request_type")).distinct()


def count_claimable_rows(queues: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per queue with its count of claimable rows."""
    counts = (
        df.filter(is_claimable()).agg(
            lit(name).alias("queue_name"), count("*").alias("pending")
        )
        for name, df in queues.items()
    )
    return reduce(DataFrame.unionByName, counts).withColumn(
        "has_work", col("pending") > 0
    )
