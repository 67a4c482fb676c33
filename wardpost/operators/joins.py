"""Lookup joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
does not handle the common case where one side has just been aggregated by the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from wardpost.operators.sizing import fits_broadcast
from wardpost.operators.skew import estimate_salt_count
from wardpost.sources.workspace import materialize

_SALT_COLUMN = "_salt"
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per join key.

    Broadcasts `lookup_df` if it is within the session's broadcast threshold, and otherwise falls back to
    `salted_join`. Size estimates do not count exploded rows, so materialize a table that has many.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, spread_by)


def materialized_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run `lookup_join`, eagerly materializing the result for reuse if the join requires a shuffle."""
    joined = lookup_join(df, lookup_df, on, how, spread_by)
    return joined if fits_broadcast(lookup_df) else materialize(joined, "joined")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` to distribute it across several tasks.

    Only the `lookup_df` rows with hot keys are replicated. `spread_by` names columns that distinguish
    rows with the same key. The salt is their hash rather than a random number, so a retried task sends
    every row to the same partition. The `on` columns must have the same types on both sides.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(
            f"a salted join must be one of {_ONE_SIDED_JOINS}, not {how!r}"
        )
    salt_count = estimate_salt_count(df, on)
    if salt_count is None:
        return df.join(lookup_df, list(on), how)
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(
            f"the join columns {list(on)} differ in type and would hash differently"
        )
    salted = df.withColumn(_SALT_COLUMN, pmod(xxhash64(*spread_by), salt_count))
    replicated = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0).cast("long"), salt_count - 1))
    )
    return salted.join(replicated, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)
