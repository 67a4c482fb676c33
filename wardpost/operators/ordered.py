"""Skew-tolerant window functions over ordered groups.

A plain window sorts each group in a single task. This module splits a hot group into consecutive
slices, evaluates the window within each slice, and uses one summary row per slice to propagate
state across slice boundaries. Without hot groups, it falls back to a plain window.

    groups = plan_ordered_groups(events, keys=["host"], order=["logged_at", "event_id"])
    groups.scan(events, row_num=row_number(), last_message=previous("message"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from wardpost.functions.columns import ColumnOrName, all_of, as_column
from wardpost.operators.skew import Point, min_slice_rows, sample_points, slice_number

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged."""

    value: Column
    # The window function, applied to the rows of each slice and again to the slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice into the single value that other slices need, given the rows' sort key.
    summarize: Callable[[Column, Column], Column]
    # Merges the slice-local result with the state carried over from other slices.
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value (lag), or null for the first row of a group."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value (lead), or null for the last row of a group."""
    return _offset_measure(value, lead, min_by)


def preceding_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over all preceding rows, or 0 if they have no non-null values."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carried: zeroifnull(local) + zeroifnull(carried),
        finish=zeroifnull,
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum including the current row, treating nulls as 0."""
    return replace(
        preceding_sum(value),
        finish=lambda preceding: zeroifnull(preceding) + zeroifnull(value),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1).cast("long"))


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the whole group."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carried: coalesce(carried, local),
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value over all preceding rows."""
    return _preceding_extremum(value, F.max, greatest)


def preceding_min(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum non-null value over all preceding rows."""
    return _preceding_extremum(value, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """A window's partition keys and sort order, with the slice boundaries of its hot groups."""

    keys: Sequence[str]
    order: Sequence[str]
    # Each slice boundary is the hash of a group's keys followed by values of the order columns.
    cuts: Sequence[Point] = ()

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. The order columns must uniquely identify a row within its group."""
        if self.cuts:
            return self._scan_in_slices(df, measures)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {name: m.finish(m.over(m.value, window)) for name, m in measures.items()}
        )

    def _scan_in_slices(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = _encode_sort_key(df, self.keys, self.order)
        is_hot = sort_key[0].isin(sorted({boundary[0] for boundary in self.cuts}))
        sliced_df = df.withColumn(
            _SLICE_COLUMN, when(is_hot, slice_number(sort_key, self.cuts)).otherwise(-1)
        )
        slice_keys = [*self.keys, _SLICE_COLUMN]

        # Safe to broadcast: one row per hot slice, at most eight per shuffle task regardless of the data.
        carried_df = broadcast(self._carry(sliced_df.filter(is_hot), measures))
        join_condition = all_of(
            col(key).eqNullSafe(col(f"_carried_key.{key}")) for key in slice_keys
        )
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        local_results = struct(
            *(m.over(m.value, window).alias(name) for name, m in measures.items())
        )
        results = {
            name: m.finish(m.combine(col(f"_local.{name}"), col(f"_carried.{name}")))
            for name, m in measures.items()
        }
        return (
            sliced_df.withColumn("_local", local_results)
            .join(carried_df, join_condition, "left")
            .withColumns(results)
            .drop(_SLICE_COLUMN, "_local", "_carried", "_carried_key")
        )

    def _carry(
        self, hot_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute, per slice and measure, the state carried over from the group's other slices."""
        sort_key = struct(*self.order)
        summary = struct(
            *(
                m.summarize(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        summary_df = hot_df.groupBy(*self.keys, _SLICE_COLUMN).agg(
            summary.alias("_summary")
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carried = struct(
            *(
                m.over(col(f"_summary.{name}"), window).alias(name)
                for name, m in measures.items()
            )
        )
        return summary_df.select(
            struct(*self.keys, _SLICE_COLUMN).alias("_carried_key"),
            carried.alias("_carried"),
        )


def plan_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Choose slice boundaries for hot groups from a sample of `df`.

    The order columns must be non-null integers, dates or timestamps. The plan is valid for any
    DataFrame with these columns, so it can be built from a cheap scan and applied to DataFrames
    derived from it.
    """
    sample, samples_per_slice = sample_points(
        df, _encode_sort_key(df, keys, order), min_slice_rows(df.sparkSession)
    )
    boundaries: set[Point] = set()
    for _, points in groupby(sample, itemgetter(0)):
        group_sample = list(points)
        if len(group_sample) >= 2 * samples_per_slice:
            boundaries.update(group_sample[samples_per_slice::samples_per_slice])
    return OrderedGroups(keys, order, sorted(boundaries))


def _encode_sort_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Encode the group key hash and the order columns as 64-bit integers."""
    dtypes = dict(df.dtypes)
    converters = {"timestamp": unix_micros, "date": unix_date}
    return [
        xxhash64(*keys),
        *(converters.get(dtypes[name], col)(name).cast("long") for name in order),
    ]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_measure(
    value: ColumnOrName, offset_fn: Callable, summarize_fn: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    return WindowMeasure(
        struct(as_column(value).alias("value")),
        over=lambda column, window: offset_fn(column).over(window),
        summarize=summarize_fn,
        combine=coalesce,
        finish=lambda result: result["value"],
    )


def _preceding_extremum(
    value: ColumnOrName, agg_fn: Callable, combine_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: agg_fn(column).over(_preceding_frame(window)),
        summarize=lambda column, _: agg_fn(column),
        combine=combine_fn,
    )
