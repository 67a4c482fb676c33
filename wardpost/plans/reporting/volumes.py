"""Volume and outcome reports for tasks and requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    explode_outer,
    lit,
    lower,
    size,
    transform,
    trim,
    when,
)

from wardpost import schemas
from wardpost.functions.columns import holds
from wardpost.functions.text import canonical, split_list
from wardpost.functions.times import month_start
from wardpost.plans.rules import is_bad_debt
from wardpost.plans.workqueue.exceptions import flag_exceptions

NO_REASON = "(none)"

_STATUS_COLUMNS = {
    "pending": schemas.PENDING,
    "in_review": schemas.IN_REVIEW,
    "dismissed": schemas.DISMISSED,
    "completed": schemas.COMPLETED,
}


def compute_funnel(
    worklist: DataFrame, requests: DataFrame, exception_list: DataFrame
) -> DataFrame:
    """Return task counts and request counts by status, per facility, request type and load month."""
    dimensions = [
        canonical("facility_code").alias("facility_code"),
        canonical("request_type").alias("request_type"),
        month_start("req_date").alias("req_month"),
    ]
    tasks = flag_exceptions(worklist, exception_list).select(
        *dimensions,
        lit(True).alias("is_task"),
        is_bad_debt().alias("is_bad_debt"),
        "is_exception",
    )
    combined = tasks.unionByName(
        requests.select(*dimensions, lit(False).alias("is_task"), "status_code"),
        allowMissingColumns=True,
    )
    is_request = ~col("is_task")
    status = col("status_code")
    return combined.groupBy("facility_code", "request_type", "req_month").agg(
        count_if("is_task").alias("tasks"),
        count_if("is_bad_debt").alias("bad_debt_tasks"),
        count_if("is_exception").alias("exception_tasks"),
        count_if(is_request).alias("request_count"),
        *(
            count_if(status == code).alias(name)
            for name, code in _STATUS_COLUMNS.items()
        ),
        count_if(is_request & ~holds(status.isin(*_STATUS_COLUMNS.values()))).alias(
            "other_status"
        ),
    )


def count_dismissal_reasons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count dismissed rows per table and reason, with the sole-reason count and share of the table's dismissals.

    A row's reasons are the distinct, lowercased tokens of its semicolon-delimited validation message.
    """
    dismissed = reduce(
        DataFrame.unionByName,
        (
            df.filter(col("status_code") == schemas.DISMISSED).select(
                lit(name).alias("source_table"), "validation_msg"
            )
            for name, df in tables.items()
        ),
    )
    tokens = transform(
        split_list(lower("validation_msg"), ";"), lambda token: trim(token)
    )
    reasons = array_distinct(array_remove(tokens, ""))
    reason_counts = (
        dismissed.groupBy("source_table", "validation_msg")
        .count()
        .withColumn("reasons", reasons)
        .withColumn("reason", explode_outer("reasons"))
        .groupBy("source_table", coalesce("reason", lit(NO_REASON)).alias("reason"))
        .agg(
            F.sum("count").alias("dismissed"),
            F.sum(when(size("reasons") > 1, 0).otherwise(col("count"))).alias(
                "sole_reason"
            ),
        )
    )
    table_totals = broadcast(dismissed.groupBy("source_table").count())
    return (
        reason_counts.join(table_totals, "source_table")
        .withColumn("share", col("dismissed") / col("count"))
        .drop("count")
    )
