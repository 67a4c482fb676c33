"""Forecast daily request volume per facility."""

from datetime import date, timedelta

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, inline, lit

from wardpost.functions.columns import nested_literal
from wardpost.functions.text import normalize_code_or_null
from wardpost.sources.workspace import materialize

# Half-life of the exponential decay used to weight each facility's share of requests.
_SHARE_HALF_LIFE_DAYS = 60


def forecast_volume(
    requests: DataFrame, first_day: date, last_day: date, horizon_days: int
) -> DataFrame:
    """Forecast daily `expected_requests` per facility after `last_day`, using history up to that date.

    Most facilities have too little volume to estimate their own trend or weekly seasonality, so
    both are fitted to the daily total, which is then allocated by each facility's recent share.
    """
    history = requests.filter(col("req_date").between(first_day, last_day)).select(
        normalize_code_or_null("facility_code").alias("facility_code"),
        datediff("req_date", lit(first_day)).alias("day"),
    )
    daily_counts = materialize(
        history.dropna().groupBy("facility_code", "day").count(), "daily-requests"
    )

    totals = np.zeros((last_day - first_day).days + 1)
    for day, count in daily_counts.groupBy("day").agg(F.sum("count")).collect():
        totals[day] = count
    decay_weights = 0.5 ** (np.arange(len(totals))[::-1] / _SHARE_HALF_LIFE_DAYS)
    forecast_totals = [
        {
            "forecast_date": str(last_day + timedelta(days=days_ahead)),
            "total": float(total),
        }
        for days_ahead, total in enumerate(
            _extrapolate_series(totals, horizon_days), start=1
        )
    ]

    weight = get(nested_literal(decay_weights.tolist(), "array<double>"), "day")
    share = F.sum(col("count") * weight) / float(totals @ decay_weights)
    return (
        daily_counts.groupBy("facility_code")
        .agg(F.sum("count").alias("history_requests"), share.alias("share"))
        .select(
            "*",
            inline(
                nested_literal(
                    forecast_totals, "array<struct<forecast_date: date, total: double>>"
                )
            ),
        )
        .withColumn("expected_requests", F.round(col("share") * col("total"), 6))
        .select(
            "facility_code", "forecast_date", "history_requests", "expected_requests"
        )
    )


def _extrapolate_series(totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Extrapolate a daily series using a linear trend with multiplicative day-of-week seasonality."""
    past_days, future_days = np.split(
        np.arange(len(totals) + horizon_days), [len(totals)]
    )
    trend = Polynomial([totals.mean()])
    if len(past_days) >= 14:
        # Fit to a 7-day moving average so that the weekday the series ends on does not bias the slope.
        trend = Polynomial.fit(
            past_days[3:-3], np.convolve(totals, np.ones(7) / 7, "valid"), deg=1
        )
    baseline = np.bincount(past_days % 7, trend(past_days), minlength=7)
    seasonality = np.divide(
        np.bincount(past_days % 7, totals, minlength=7),
        baseline,
        out=np.ones(7),
        where=baseline > 0,
    )
    return np.maximum(trend(future_days), 0) * seasonality[future_days % 7]
