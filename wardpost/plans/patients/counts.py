"""Approximate distinct patient counts from sketches that can be merged across incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from wardpost.functions.text import normalize_code_or_null
from wardpost.functions.times import month_start
from wardpost.sources.merged import MergedTable

_SKETCH_KEY_COLUMNS = ("facility_code", "req_month")
# 2**14 registers: a standard error of 0.8% in at most 16 KB per facility and month.
_HLL_PRECISION = 14


def patient_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog `sketch` of patients per facility and month."""
    valid_requests = requests.select(
        normalize_code_or_null("facility_code").alias("facility_code"),
        normalize_code_or_null("mrn").alias("mrn"),
        month_start("req_date").alias("req_month"),
    ).dropna()
    return valid_requests.groupBy(*_SKETCH_KEY_COLUMNS).agg(
        count("*").alias("request_count"),
        hll_sketch_agg(xxhash64("facility_code", "mrn"), _HLL_PRECISION).alias(
            "sketch"
        ),
    )


def unite_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple loads into one per facility and month."""
    return sketches.groupBy(*_SKETCH_KEY_COLUMNS).agg(
        F.sum("request_count").alias("request_count"),
        hll_union_agg("sketch").alias("sketch"),
    )


PATIENT_SKETCHES = MergedTable("patient_sketches", unite_sketches)


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `patients` per facility and month, per facility, per month and overall.

    Rolled-up dimensions are null. A patient seen in several months is counted once.
    """
    return sketches.cube(*_SKETCH_KEY_COLUMNS).agg(
        F.sum("request_count").alias("request_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )
