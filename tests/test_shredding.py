"""Tests for JSON shredding against a pure-Python reference parser, using synthetic edge-case values."""

import json
import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import create_df
from wardpost.functions.json_values import AMOUNT, DATE, SMALLINT, TEXT
from wardpost.operators.shredding import RepeatedField, Field, shred

NUMBERS = "0 -7 9999 32767 32768 -32769 1.5 -0.005 2.675 0.0000001 9999999.999999 99999999.994 99999999.995".split()
NUMBERS += [
    "1.004" + "9" * 50,
    "1234567890" * 4,
    "100.10",
    "2.0",
    "-0",
    "1e3",
    "1E+7",
    "1e999",
]
TEXTS = [
    "",
    "  ",
    " 12 ",
    "+3",
    "007",
    ".5",
    "5.",
    ".",
    "-",
    "1e3",
    "1,5",
    "1}",
    "1e-999999999",
    "NaN",
    "{}",
    "[é",
]
DATE_STRINGS = [
    "2023-06-14",
    "2024-02-29",
    "2023-02-29",
    "2023-04-31",
    "2023-6-14",
    "2023",
    "2023-06-14T",
    "2023-06-14 10:00",
]
DATE_STRINGS += [
    "2023-12-31T23:59:59+14:00",
    "1000-01-01",
    "9999-12-31",
    "2023-06-14T08:15",
    "2023-06-14T08:15:00.25Z",
]
DATE_STRINGS += [
    "1980-02-03TBD",
    "2023-06-14T1junk",
    "2023-06-14T10:00junk",
    "2023-06-14T25:00",
    "2023-06-14T10:61",
]
VALUES = [
    *NUMBERS,
    *map(json.dumps, NUMBERS + TEXTS + DATE_STRINGS),
    "null",
    "true",
    "[]",
    "[1]",
    "{}",
    '{"value": 1}',
]

# JSON variants of a single-entry node; "?" is the placeholder for its value.
NODES = [
    '[{"price":{"value":?}}]',
    '{"price":{"value":?}}',
    '[ {\r\n "price" : {\n "value" : ? \t}\n} ]',
    '[{"price":{"unit":{"value":1},"value":?}}]',
    '[{"price":{"value":?,"unit":1},"other":{"price":{"value":1}}}]',
    '[{"pric\\u0065":{"\\u0076alue":?}}]',
]
FAILED = "failed"


def parse_reference_value(value: str, data_type: str) -> object:
    text = json.loads(value.replace("true", '"true"'), parse_int=str, parse_float=str)
    if not isinstance(text, str) or (data_type != TEXT and not text.strip(" ")):
        return None
    if data_type == TEXT:
        return text
    if data_type == DATE and re.fullmatch(r"\d{4}-\d\d-\d\d(T.+)?", text):
        with suppress(ValueError):
            return datetime.fromisoformat(text).date()
    if (
        data_type == SMALLINT
        and re.fullmatch(r" *[+-]?\d+ *", text)
        and -(2**15) <= int(text) < 2**15
    ):
        return int(text)
    if data_type == AMOUNT and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
        if abs(Decimal(text)) < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return FAILED


@pytest.mark.parametrize(
    "unread",
    ["0", "[" * 1200 + "]" * 1200],
    ids=["ordinary", "too deep for Spark's parser"],
)
@pytest.mark.parametrize("data_type", [TEXT, DATE, SMALLINT, AMOUNT])
def test_shred_matches_reference_for_all_values_and_node_variants(
    spark, data_type, unread
):
    expected = {
        f'{{"unread":{unread},"lines":{node.replace("?", value)}}}': parse_reference_value(
            value, data_type
        )
        for node in NODES
        for value in VALUES
    }
    fields = [
        RepeatedField("lines", "lines", (Field("price", "price.value", data_type),))
    ]
    shredded_df = shred(
        create_df(spark, "payload string", [(payload,) for payload in expected]),
        "payload",
        fields,
    )
    assert {
        row.payload: FAILED if any(row.failed) else row.lines[0].price
        for row in shredded_df.collect()
    } == expected


def test_detects_single_invalid_value_in_large_validation_only_node(spark):
    lines = [{"units": 1}] * 5_000
    payloads = [
        (json.dumps({"lines": entries}),)
        for entries in (lines, [*lines, {"units": "many"}])
    ]
    validation_fields = [
        RepeatedField("lines", "lines", (Field("units", "units", SMALLINT),))
    ]
    shredded_df = shred(
        create_df(spark, "payload string", payloads),
        "payload",
        [],
        also_check=validation_fields,
    )
    assert shredded_df.columns == ["payload", "well_formed", "failed"]
    assert [row.failed.lines for row in shredded_df.collect()] == [False, True]


@pytest.mark.parametrize("depth", [1, 997, 998, 999, 1000, 12_000])
def test_well_formed_requires_fully_valid_json_at_any_depth(spark, depth):
    valid = [
        '"a \\" 1, \\\\"',
        "[1, -2.5e+3, [], {}, true, null]",
        '{"": {"1": 1}}',
        "0" + " \t\r\n",
    ]
    # Intentionally malformed.
    invalid = [
        "01",
        "1.",
        "+1",
        "-",
        "1 2",
        "{1: 2}",
        "[1,]",
        "[,1]",
        '{"a"}',
        '{"a":1,}',
        "[}",
        "NaN",
        "tru",
        '"\n"',
    ]
    invalid += ['"\\x"', "", "1},{", '1},0] <html> {"a":1', '1},"0"]', '{"a":1,"a":2}']
    prefix = '{"deep":' + "[" * depth + "]" * depth + ',"value":'
    payloads_df = create_df(
        spark, "payload string", [(prefix + value + "}",) for value in valid + invalid]
    )
    rows = shred(payloads_df, "payload", [Field("day", "day", DATE)]).collect()
    assert {row.payload[len(prefix) : -1] for row in rows if row.well_formed} == set(
        valid
    )
    assert len(rows) == len(valid + invalid)
