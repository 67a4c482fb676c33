"""Compute exact percentiles per group without collecting a group's values in one place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from wardpost.operators.ordered import group_sum, plan_ordered_groups, running_sum


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    **percentiles: int
) -> DataFrame:
    """Return one row per group with a column for each named percentile, using the nearest-rank method.

    `histogram_df` has one row per group and integer `value_col`, and should be cheap to rescan. The
    median (50) of an even number of values is the lower middle one, and 100 is the maximum. Null
    values count towards `total` but not towards `known` or the percentiles.
    """
    is_not_null = col(value_col).isNotNull()
    counts_df = histogram_df.withColumns(
        {
            "_known": when(is_not_null, col(frequency_col)).otherwise(0),
            "_is_known": is_not_null.cast("int"),
            "_value": zeroifnull(value_col),
        }
    )
    groups = plan_ordered_groups(counts_df, keys, ["_is_known", "_value"])
    cumulative_df = groups.scan(
        counts_df, _covered=running_sum("_known"), _all=group_sum("_known")
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency_col).alias("total"),
        F.sum("_known").alias("known"),
        *(
            F.min(
                when(col("_covered") * 100 >= col("_all") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
