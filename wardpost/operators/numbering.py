"""Assign consecutive IDs in key order without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, zeroifnull

from wardpost.functions.columns import nested_literal
from wardpost.operators.joins import materialized_lookup_join
from wardpost.operators.skew import min_slice_rows, sample_points, slice_number
from wardpost.sources.workspace import materialize

_RANGE_COLUMN = "_key_range"
# Rows are often whole documents, so range partitioning pays off well below the usual slice size.
_MIN_RANGE_ROWS = 5_000


def assign_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    after: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add sequential IDs as `id_col`, starting at `after` + 1 and ordered by the unique integer key `key_cols`.

    If `size` is given, each row reserves that many IDs and receives the first one, so its child
    records can be numbered without shuffling them individually.

    Keys are split into ranges of similar row count. Each range is numbered independently, offset
    by the total of the preceding ranges. IDs depend only on the keys, not on partitioning,
    sampling or retries. `df` is read up to three times and should be a plain scan.
    """
    ids_per_row = (lit(1) if size is None else size).cast("long")
    sort_key = [col(column).cast("long") for column in key_cols]
    sample, samples_per_range = sample_points(
        df, sort_key, min(min_slice_rows(df.sparkSession), _MIN_RANGE_ROWS)
    )
    boundaries = sample[samples_per_range::samples_per_range]
    ranged_df = df.withColumn(_RANGE_COLUMN, slice_number(sort_key, boundaries))

    range_totals = (
        dict(ranged_df.groupBy(_RANGE_COLUMN).agg(F.sum(ids_per_row)).collect())
        if boundaries
        else {}
    )
    start_ids = list(
        accumulate(
            (range_totals.get(index, 0) for index in range(len(boundaries))),
            initial=after + 1,
        )
    )

    preceding_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*key_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = get(nested_literal(start_ids, "array<bigint>"), _RANGE_COLUMN)
    return ranged_df.withColumn(
        id_col, range_start + zeroifnull(F.sum(ids_per_row).over(preceding_window))
    ).drop(_RANGE_COLUMN)


def assign_ids_materialized(
    df: DataFrame, key_col: str, id_col: str, after: int
) -> DataFrame:
    """Assign IDs to wide rows that feed several outputs. Only the keys are sorted, and only once."""
    ids_df = materialize(
        assign_ids(df.select(key_col), [key_col], id_col, after), "ids"
    )
    return materialized_lookup_join(df, ids_df, [key_col], "inner", spread_by=[key_col])
