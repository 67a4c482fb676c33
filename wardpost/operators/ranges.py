"""Build integer range predicates for data skipping."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright

from wardpost.functions.columns import any_of

_MAX_BUCKETS = 10_000
_MAX_RANGES = 32
_MAX_LONG = 2**63 - 1


def compute_covering_ranges(
    df: DataFrame, value: Column, bucket_bits: int = 0
) -> list[tuple[int, int]]:
    """Return a few inclusive ranges covering every non-null `value`, aligned to buckets of 2 ** `bucket_bits`.

    Unlike a single min/max range, they exclude the widest gaps, so an outlier adds only its own
    bucket. If the bucket count reaches `_MAX_BUCKETS`, the last range is open-ended.
    """
    buckets_df = (
        df.select(shiftright(value.cast("long"), bucket_bits).alias("bucket"))
        .dropna()
        .distinct()
    )
    buckets = [bucket for (bucket,) in buckets_df.orderBy("bucket").take(_MAX_BUCKETS)]
    if not buckets:
        return []
    gaps = sorted(
        ((upper - lower, lower, upper) for lower, upper in pairwise(buckets)),
        reverse=True,
    )
    boundaries = sorted(
        bound
        for width, *gap_bounds in gaps[: _MAX_RANGES - 1]
        if width > 1
        for bound in gap_bounds
    )
    starts = [bucket << bucket_bits for bucket in (buckets[0], *boundaries[1::2])]
    ends = [
        (bucket + 1 << bucket_bits) - 1 for bucket in (*boundaries[::2], buckets[-1])
    ]
    return list(
        zip(starts, ends if len(buckets) < _MAX_BUCKETS else [*ends[:-1], _MAX_LONG])
    )


def in_ranges(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Test whether `column` is in any of the ranges, using a predicate that can be pushed down to Parquet."""
    return any_of(
        [lit(False), *(col(column).between(low, high) for low, high in ranges)]
    )
