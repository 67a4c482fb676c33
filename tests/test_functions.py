"""Edge-case tests for column expressions."""

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, concat, lit, size

from tests.support import create_df
from wardpost.functions import amounts, records, text, times
from wardpost.functions.json_values import (
    AMOUNT,
    DATE,
    SMALLINT,
    try_cast_text,
    document_root,
    is_well_formed,
    needs_type_validation,
    parse_document,
)


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    """Assert that `expression`, evaluated on column `x`, maps each key of `cases` to its value."""
    rows = (
        create_df(spark, f"x {data_type}", [(input_value,) for input_value in cases])
        .select(expression)
        .toArrow()
    )
    assert dict(zip(cases, rows.column(0).to_pylist())) == cases


def test_code_matching_ignores_only_case_and_trailing_spaces(spark):
    assert_expression_results(
        spark,
        text.canonical("x"),
        {"é1 ": "É1", " a": " A", "a\t": "A\t", "  ": "", None: None},
    )
    assert_expression_results(
        spark, text.text_equals("x", lit("bd ")), {"BD": True, " BD": False, None: None}
    )
    assert_expression_results(
        spark, text.text_in("x", ["est "]), {"Est  ": True, " EST": False, None: None}
    )


def test_blank_values(spark):
    assert_expression_results(
        spark, text.blank_to_null("x"), {"": None, "  ": None, " a ": " a ", "\t": "\t"}
    )
    assert_expression_results(
        spark, text.has_text("x"), {None: False, " ": False, "\n": True}
    )


def test_width_is_measured_in_characters(spark):
    assert_expression_results(
        spark, text.truncate_to_width("x", 2), {"😀éa": "😀é", "a": "a", None: None}
    )
    assert_expression_results(
        spark, text.exceeds_width("x", 2), {"😀é   ": False, " ab": True, None: None}
    )


def test_name_message_and_list_helpers(spark):
    assert_expression_results(
        spark,
        text.full_name("x", lit("Lee")),
        {"Ann": "Ann Lee", "": " Lee", None: None},
    )
    assert_expression_results(
        spark, text.append_message("x", "b"), {None: "b", "": "; b", "a": "a; b"}
    )
    assert_expression_results(
        spark,
        text.strip_account_type("x"),
        {"ACCOUNT-account-BD ": "BD ", "xAccount-y": "xy"},
    )
    assert_expression_results(
        spark,
        text.split_list("x", "|"),
        {"a| b||": ["a", " b", "", ""], "": [""], None: None},
    )
    assert_expression_results(spark, text.trim_token("x"), {" \ta ": "\ta"})


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2023, 3, 12, 2, 30, 0, 999_999, timezone.utc),
        datetime(2023, 12, 31, 23, 59, 59, 7_000, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    ],
    ids=["clock time that the session's zone skips", "end of year", "before the epoch"],
)
def test_timestamp_functions_use_utc_and_truncate(spark, moment):
    expected = {
        times.utc_date: moment.date(),
        times.utc_hour: moment.replace(minute=0, second=0, microsecond=0),
        times.log_day: f"{moment:%m.%d.%Y}",
        times.log_time: f"{moment:%Y/%m/%d %H:%M:%S}",
        times.report_time: f"{moment:%Y-%m-%d %H:%M:%S:%f}"[:-3],
    }
    for function, value in expected.items():
        assert_expression_results(spark, function("x"), {moment: value}, "timestamp")


def test_records_round_trip_through_csv_and_json(spark):
    values = (' a,"b"\\ ', "line\r\nbreak\x01", None, 7)
    df = create_df(spark, "a string, b string, c string, d int", [values])
    as_csv, as_json = df.select(
        records.record_to_csv(*"abcd"), records.record_to_json(*"abcd")
    ).first()
    assert next(csv.reader(io.StringIO(as_csv, newline=""))) == [*values[:2], "", "7"]
    assert json.loads(as_json) == dict(zip("abcd", values))


def test_is_well_formed_requires_single_complete_json_value(spark):
    valid = ["{}", ' \r\n{"a": [1]}\t', "7"]
    malformed = [
        "{} x",
        "{}{}",
        "{}]",
        "{}, 1",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "',
        "\n",
        None,
    ]
    assert_expression_results(
        spark,
        is_well_formed(parse_document("x")),
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_text_extracts_only_json_scalars(spark):
    cases = {
        '"x "': "x ",
        "12": "12",
        "true": "true",
        '"[1]"': "[1]",
        "[1]": None,
        "{}": None,
        "null": None,
    }
    value = document_root(
        parse_document(concat(lit('{"A": 0, "a": ['), "x", lit("]}")))
    ).child("a[0]")
    assert_expression_results(spark, value.text(), cases)


def test_entries_accepts_array_or_single_object(spark):
    count = size(document_root(parse_document("x")).entries())
    assert_expression_results(
        spark, count, {"[{}, null, 3]": 3, "{}": 1, "[]": 0, '"[{}]"': 0, "null": 0}
    )


def test_casts_are_strict_and_exact(spark):
    day = date(2023, 6, 14)
    date_cases = {"2023-06-14": day, "2023-06-14T23:30:00-05:00": day}
    assert_expression_results(
        spark,
        try_cast_text(col("x"), DATE),
        date_cases | dict.fromkeys(["2023-02-30", "2023-6-14", "2023", ""]),
    )
    smallint_cases = {
        "-32768": -32768,
        "32768": None,
        "1.5": None,
        "two": None,
        "1e2": None,
        "2.": None,
    }
    assert_expression_results(spark, try_cast_text(col("x"), SMALLINT), smallint_cases)
    rounding_cases = {"1.005": "1.01", "-2.675": "-2.68", "99999999.994": "99999999.99"}
    invalid_cases = dict.fromkeys(
        ["99999999.995", "1e3", "1,204.50", "NaN", "1.2.3", ".", "1 2", "1-", "+-1"]
    )
    assert_expression_results(
        spark,
        try_cast_text(col("x"), AMOUNT),
        {key: Decimal(value) for key, value in rounding_cases.items()} | invalid_cases,
    )


def test_only_unambiguously_valid_documents_skip_type_validation(spark):
    fast_path_payloads = [
        "{}",
        '{"amount":{"value":-12.345}}',
        '[{"amount" :\r\n {"value": "7" }}]',
        '{"other": "n/a"}',
    ]
    slow_path_payloads = [
        '{"amount":{"value":12345678}}',
        '{"amount":{"value":1e30}}',
        '{"amount":{"value":"1}"}}',
        '{"amount":{"unit":{"value":1},"value":"n/a"}}',
        '[{"amount":{"value":1}},{"amount":{"value":true}}]',
        '{"\\u0061mount":{"value":"n/a"}}',
    ]
    cases = dict.fromkeys(fast_path_payloads, False) | dict.fromkeys(
        slow_path_payloads, True
    )
    assert_expression_results(
        spark, needs_type_validation("x", [("plan.amount.value", AMOUNT)]), cases
    )
    assert_expression_results(
        spark,
        needs_type_validation("x", [("days[0]", DATE)]),
        {'{"days": ["never"]}': True},
    )


def test_invalid_dates_always_need_type_validation(spark):
    valid_dates = {
        str(date(2023, 1, 1) + timedelta(days=offset)) for offset in range(365)
    }
    candidates = [
        f"2023-{month:02}-{day:02}" for month in range(20) for day in range(40)
    ]
    assert_expression_results(
        spark,
        needs_type_validation("x", [("date", DATE)]),
        {json.dumps({"date": d}): d not in valid_dates for d in candidates},
    )


def test_array_cumulative_sum_handles_any_length(spark):
    pattern = [Decimal("99999999.99"), None, Decimal("-0.01")]
    arrays = [
        (pattern * 1000)[:length]
        for length in (0, 1, 2, 3, 4, 5, 8, 9, 1023, 1024, 1025)
    ]
    df = create_df(spark, "x array<decimal(10,2)>", [(values,) for values in arrays])
    for values, totals in df.select(
        "x", amounts.array_cumulative_sum(col("x"))
    ).collect():
        assert totals == list(accumulate(value or 0 for value in values))
