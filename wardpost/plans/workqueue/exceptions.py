"""Match tasks against the exception list of request types that each facility handles manually.

A match does not dismiss the task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, posexplode

from wardpost.functions.text import canonical, split_list, trim_token
from wardpost.operators.joins import lookup_join


def explode_exception_types(exception_list: DataFrame) -> DataFrame:
    """Explode comma-separated `request_types` into raw and trimmed tokens, keeping empty and duplicate tokens."""
    tokens = exception_list.select(
        "*", posexplode(split_list("request_types", ",")).alias("index", "raw_token")
    )
    return tokens.select(
        "exception_id",
        (col("index") + 1).alias("token_no"),
        "facility_code",
        "facility_name",
        "raw_token",
        trim_token("raw_token").alias("request_type"),
    )


def join_exception_entries(worklist: DataFrame, exception_list: DataFrame) -> DataFrame:
    """Inner join tasks to exception list entries on facility code, regardless of request type."""
    join_key = canonical("facility_code").alias("facility_key")
    entries = exception_list.select("*", join_key).withColumnRenamed(
        "facility_code", "exception_facility_code"
    )
    return lookup_join(
        worklist.select("*", join_key),
        entries,
        ["facility_key"],
        "inner",
        ["worklist_id"],
    ).drop("facility_key")


def flag_exceptions(worklist: DataFrame, exception_list: DataFrame) -> DataFrame:
    """Add an `is_exception` flag, true when the task's request type is on its facility's exception list."""
    join_keys = {
        "facility_key": canonical("facility_code"),
        "type_key": canonical("request_type"),
    }
    exception_keys = (
        explode_exception_types(exception_list)
        .withColumns(join_keys)
        .select(*join_keys)
        .distinct()
    )
    joined = lookup_join(
        worklist.withColumns(join_keys),
        exception_keys.withColumn("is_exception", lit(True)),
        list(join_keys),
        "left",
        ["worklist_id"],
    )
    return joined.select(
        *worklist.columns, isnotnull("is_exception").alias("is_exception")
    )


def exception_tasks(worklist: DataFrame, exception_list: DataFrame) -> DataFrame:
    """Return tasks that match the exception list. Each task appears once, even if several entries match."""
    return (
        flag_exceptions(worklist, exception_list)
        .filter("is_exception")
        .drop("is_exception")
    )
