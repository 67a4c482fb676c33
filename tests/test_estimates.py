"""Tests for sketches, models and message patterns: holdout accuracy and absence of data leakage."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.samples import request_row
from tests.support import at, connect_duckdb, create_df, collect_sorted_rows
from wardpost.catalog import QUERIES
from wardpost.plans.models.dismissal import predict_dismissal_risk
from wardpost.plans.models.ledger_codes import suggest_codes
from wardpost.plans.models.volume import forecast_volume
from wardpost.plans.monitoring.patterns import (
    extract_free_text_messages,
    mine_message_patterns,
)
from wardpost.plans.patients.counts import (
    PATIENT_SKETCHES,
    estimate_patient_counts,
    patient_sketches,
)
from wardpost.sources.tables import read_tables


def query_result_metrics(spark, query_name: str, data_dir: str, sql: str) -> tuple:
    """Run DuckDB SQL over the source tables and the query's output (`result`) and return its single row."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", QUERIES[query_name](spark, data_dir).toArrow())
        [row] = connection.sql(sql).fetchall()
    return row


def test_approx_distinct_patient_counts_are_within_five_percent(spark, large_data_dir):
    sql = """
        WITH known AS (
            SELECT upper(rtrim(facility_code)) AS facility, date_trunc('month', req_date)::DATE AS first_day,
                upper(rtrim(mrn)) AS patient
            FROM requests WHERE rtrim(facility_code) <> '' AND rtrim(mrn) <> '' AND req_date IS NOT NULL
        ),
        truth AS (
            SELECT facility, first_day, count(*) AS n, count(DISTINCT (facility, patient)) AS exact
            FROM known GROUP BY CUBE (facility, first_day)
        )
        SELECT bool_and(coalesce(n = request_count AND abs(patients - exact) <= greatest(2, 0.05 * exact), false))
        FROM truth FULL JOIN result
            ON facility IS NOT DISTINCT FROM facility_code AND first_day IS NOT DISTINCT FROM req_month"""
    assert query_result_metrics(
        spark, "approx_distinct_patients", large_data_dir, sql
    ) == (True,)


def test_patient_is_counted_once_across_batches_and_months(spark, store):
    next_month_request = request_row(3, req_date=date(2023, 11, 5))
    batches = {
        "first": [request_row(1)],
        "second": [request_row(2, mrn="m1 "), next_month_request],
    }
    for batch, rows in batches.items():
        PATIENT_SKETCHES.merge(
            store, batch, patient_sketches(create_df(spark, "requests", rows))
        )
    assert collect_sorted_rows(estimate_patient_counts(PATIENT_SKETCHES.read(store)))[
        0
    ] == (None, None, 3, 1)


def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, large_data_dir
):
    sql = """
        WITH estimates AS (
            SELECT *, unnest([p50_amt, p90_amt, p99_amt]) AS estimate, unnest([0.5, 0.9, 0.99]) AS p FROM result
        ),
        checked AS (
            SELECT count(*) AS n, count(*) = line_count AND min(charge_amt) = min_amt AND max(charge_amt) = max_amt
                AND bool_or(charge_amt = estimate) AND avg((charge_amt <= estimate)::INT) >= p - 0.01
                AND avg((charge_amt < estimate)::INT) <= p + 0.01 AS is_right
            FROM estimates e JOIN charges c ON upper(rtrim(c.charge_code)) IS NOT DISTINCT FROM e.charge_code
            WHERE charge_amt IS NOT NULL GROUP BY e.charge_code, p, line_count, min_amt, max_amt
        )
        SELECT bool_and(is_right), sum(n) = 3 * (SELECT count(charge_amt) FROM charges) FROM checked"""
    assert query_result_metrics(
        spark, "approx_charge_percentiles", large_data_dir, sql
    ) == (True, True)


@pytest.mark.parametrize(
    ("folder", "floor"), [("data_dir", 0.70), ("large_data_dir", 0.78)]
)
def test_dismissal_risk_meets_min_auc_on_holdout(spark, request, folder, floor):
    sql = """
        WITH scored AS (FROM result JOIN requests USING (req_id))
        SELECT avg(sign(a.dismissal_risk - b.dismissal_risk)) / 2 + 0.5,
            (SELECT count(*) FROM result WHERE dismissal_risk BETWEEN 0 AND 1)
                = (SELECT count(*) FROM requests WHERE req_date >= DATE '2023-11-01')
        FROM scored a, scored b WHERE a.status_code = 3 AND b.status_code = 4"""
    auc, is_complete = query_result_metrics(
        spark, "predict_dismissal", request.getfixturevalue(folder), sql
    )
    assert is_complete
    assert auc >= floor


def test_dismissal_risk_has_no_target_leakage(spark, data_dir):
    requests, charges = read_tables(spark, data_dir, "requests", "charges")
    cutoff = date(2023, 11, 1)
    masked_requests = requests.drop(
        "stage_code", "lock_flag", "validation_msg", "exception_msg"
    ).withColumn("status_code", when(col("req_date") < cutoff, col("status_code")))
    expected = collect_sorted_rows(predict_dismissal_risk(requests, charges, cutoff))
    assert (
        collect_sorted_rows(
            predict_dismissal_risk(masked_requests.repartition(5), charges, cutoff)
        )
        == expected
    )


@pytest.mark.parametrize(
    "statuses", [[], [3], [3, 4, 4]], ids=["no history", "one class", "two classes"]
)
def test_dismissal_risk_handles_minimal_training_data_and_nulls(spark, statuses):
    history = [request_row(i, status_code=status) for i, status in enumerate(statuses)]
    requests = create_df(
        spark,
        "requests",
        [*history, {"req_id": 50, "req_date": date(2024, 1, 1)}, {"req_id": 51}],
    )
    [(req_id, risk)] = collect_sorted_rows(
        predict_dismissal_risk(
            requests, create_df(spark, "charges", []), date(2023, 11, 1)
        )
    )
    assert req_id == 50
    assert 0 < risk < 1


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_ledger_code_suggestions_meet_min_accuracy_on_holdout(spark, request, folder):
    sql = """
        SELECT avg((upper(rtrim(gl_code)) IS NOT DISTINCT FROM suggested_gl_code)::INT),
            (SELECT sum(line_count) FROM result) = (SELECT count(charge_desc) FROM charges)
        FROM charges LEFT JOIN result USING (charge_desc)
        WHERE posted_date >= DATE '2023-09-01' AND rtrim(gl_code) <> '' AND charge_desc IS NOT NULL"""
    accuracy, is_complete = query_result_metrics(
        spark, "suggest_ledger_codes", request.getfixturevalue(folder), sql
    )
    assert is_complete
    assert accuracy >= 0.85


def test_ledger_code_suggestions_handle_misspelt_unknown_and_empty_descriptions(
    spark, at_any_size
):
    train_date = date(2023, 8, 31)
    cutoff = date(2023, 9, 1)
    lines = [
        ("Chest imaging", "g1 ", train_date),
        *[("Blood assay", "G2", train_date)] * 2,
    ]
    lines += [
        (text, "LATER", cutoff)
        for text in ("CHEST IMAGING", "x " * 900 + "imagnig imagin", "Unheard of", "")
    ]
    charges = create_df(
        spark, "charge_desc string, gl_code string, posted_date date", lines
    )
    suggestions = dict(
        collect_sorted_rows(
            suggest_codes(charges, cutoff), "charge_desc", "suggested_gl_code"
        )
    )
    assert [suggestions[text] for text, _, _ in lines] == [
        "G1",
        "G2",
        "G2",
        "G1",
        "G1",
        "G2",
        "G2",
    ]
    assert set(
        collect_sorted_rows(suggest_codes(charges, train_date), "suggested_gl_code")
    ) == {(None,)}


def test_forecast_outperforms_facility_mean_baseline(spark, large_data_dir):
    sql = """
        WITH truth AS (
            SELECT upper(rtrim(facility_code)) AS facility_code, req_date AS forecast_date, count(*) AS n
            FROM requests GROUP BY 1, 2
        )
        SELECT sum((coalesce(n, 0) - expected_requests) ** 2) / sum((coalesce(n, 0) - history_requests / 170) ** 2),
            count(*) / count(DISTINCT facility_code)
        FROM result LEFT JOIN truth USING (facility_code, forecast_date)"""
    error_ratio, horizon_days = query_result_metrics(
        spark, "forecast_request_volume", large_data_dir, sql
    )
    assert horizon_days == 14
    assert error_ratio <= 0.9


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    monday = date(2023, 7, 3)
    weekdays = [
        monday + timedelta(days=offset) for offset in range(70) if offset % 7 < 5
    ]
    excluded_dates = [
        monday - timedelta(days=1),
        monday + timedelta(days=75),
        None,
    ] * 50
    requests = create_df(
        spark,
        "requests",
        [
            request_row(n, req_date=day)
            for n, day in enumerate(weekdays + excluded_dates)
        ],
    )
    forecast = collect_sorted_rows(
        forecast_volume(requests, monday, monday + timedelta(days=69), 7)
    )
    assert {history_count for _, _, history_count, _ in forecast} == {50}
    assert [predicted for *_, predicted in forecast] == pytest.approx(
        [1, 1, 1, 1, 1, 0, 0], abs=0.01
    )


def test_pattern_mining_masks_variables_and_separates_new_errors(spark, at_any_size):
    # The messages and names are synthetic test data.
    old_messages = [f'Target "out {n}" is held by process {n}' for n in range(9)]
    old_messages += [
        f"Held by clerk {name}" for name in ("Ann", "Bo", "Cy", "Di", "Ed")
    ]
    old_messages += [
        "Run started",
        "Run ended",
        "Held by clerk Flo\n  at step 1, line 2\n  at step 3, line 4",
        " ",
        None,
    ]
    events = [
        {"event_id": n, "logged_at": at(), "log_level": "INFO", "message": text}
        for n, text in enumerate(old_messages)
    ]
    new_message = "Held for audit\nby X:\\b"
    events.append(
        {
            "event_id": 99,
            "logged_at": at(days=9),
            "log_level": "error",
            "message": new_message,
        }
    )
    attempts = create_df(
        spark,
        "fulfil_attempts",
        [{"started_at": at(), "write_error": "Volume scratch7 is full"}],
    )
    patterns = mine_message_patterns(
        extract_free_text_messages(
            create_df(spark, "run_events", events * 2), attempts
        ),
        at(days=5),
    )
    assert collect_sorted_rows(
        patterns,
        "source",
        "pattern",
        "occurrences",
        "error_count",
        "with_trace",
        "is_new",
    ) == [
        ("log", "Held by clerk <*>", 6, 0, 1, False),
        ("log", "Held for audit by <*>", 1, 1, 0, True),
        ("log", "Run ended", 1, 0, 0, False),
        ("log", "Run started", 1, 0, 0, False),
        ("log", "Target <*> is held by process <*>", 9, 0, 0, False),
        ("write_error", "Volume <*> is full", 1, 1, 0, False),
    ]
