"""Detect skewed groups that are too large for one task and split them into slices.

A slice is the largest part of a group that a single task processes. Slices are planned from a
sample whose size depends on cluster parallelism, not on data volume. The sample only affects
how work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from wardpost.functions.columns import nested_literal
from wardpost.operators.sizing import estimated_bytes, input_bytes
from wardpost.session import shuffle_partition_count

MIN_SLICE_ROWS_SETTING = "spark.wardpost.minSliceRows"
SAMPLES_PER_SLICE = 16

_DEFAULT_MIN_SLICE_ROWS = 25_000
_SLICES_PER_TASK = 4
_TYPICAL_ROW_BYTES = 64
_SEED = 17

Point = tuple[int, ...]


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def sample_points(
    df: DataFrame, columns: Sequence[Column], rows_per_slice: int
) -> tuple[list[Point], int]:
    """Sample the non-null integer `columns` in one pass over `df`.

    Returns the sorted sample and the number of sample points per slice. A slice has about
    `rows_per_slice` rows, or more if there would otherwise be over four slices per shuffle task.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    if min(estimated_bytes(df), input_bytes(df)) < rows_per_slice * _TYPICAL_ROW_BYTES:
        return [], samples_per_slice
    target_count = (
        samples_per_slice * _SLICES_PER_TASK * shuffle_partition_count(df.sparkSession)
    )
    sampled_df = (
        df.sample(samples_per_slice / rows_per_slice, _SEED).select(*columns).persist()
    )
    try:
        sampled_count = sampled_df.count()
        if sampled_count < 2 * samples_per_slice:
            return [], samples_per_slice
        sample = sampled_df.sample(
            min(1.0, target_count / sampled_count), _SEED + 1
        ).collect()
    finally:
        sampled_df.unpersist()
    return sorted(map(tuple, sample)), samples_per_slice


def slice_number(columns: Sequence[Column], boundaries: Sequence[Point]) -> Column:
    """Count the sorted `boundaries` less than or equal to a row's `columns`, using binary search."""
    boundary_array = nested_literal(list(boundaries), "array<array<bigint>>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    sort_key = array(*columns)

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(boundary_array, next_index) <= sort_key, next_index
        ).otherwise(index)

    return aggregate(nested_literal(strides, "array<int>"), lit(0), search_step)


def estimate_salt_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression over `keys` for the number of salt buckets each key of `df` needs.

    Returns None if no key needs more than one.
    """
    key_hash = xxhash64(*keys)
    sample, samples_per_slice = sample_points(
        df, [key_hash], min_slice_rows(df.sparkSession)
    )
    salt_counts = {
        key: count // samples_per_slice
        for (key,), count in Counter(sample).most_common()
        if count >= 2 * samples_per_slice
    }
    if not salt_counts:
        return None
    salt_count_map = map_from_arrays(
        nested_literal(list(salt_counts), "array<bigint>"),
        nested_literal(list(salt_counts.values()), "array<bigint>"),
    )
    return when(key_hash.isin(list(salt_counts)), salt_count_map[key_hash]).otherwise(1)


def plan_balanced_partitioning(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> list[Column]:
    """Return partitioning expressions that keep each key in one task but salt hot keys across several.

    They are valid for any DataFrame with these columns, so they can be planned from a cheap scan.
    """
    salt_count = estimate_salt_count(df, keys)
    salt_cols = [] if salt_count is None else [pmod(xxhash64(*spread_by), salt_count)]
    return [*map(col, keys), *salt_cols]
