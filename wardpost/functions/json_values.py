"""Lenient JSON parsing and field extraction using Spark's variant type.

Variant lets one node be an object in one document and an array in the next, which a fixed
`from_json` schema cannot. Numbers keep their source text. Nothing here raises on bad data: a
value that is missing, has the wrong shape or cannot be cast is read as null.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    schema_of_variant,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from wardpost.functions.columns import ColumnOrName, any_of, as_column, holds

TEXT = "string"
DATE = "date"
SMALLINT = "smallint"
AMOUNT = "decimal(10,2)"

_TIME_PATTERN = r"(?:[01]\d|2[0-4]):[0-5]\d(?::(?:[0-5]\d|60)(?:[.,]\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
# Spark's casts alone would also accept '2023-1' as a date and '1e3' as an amount.
_FORMAT_PATTERNS = {
    DATE: rf"\A\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN})?\z",
    AMOUNT: r"\A[\d. +-]++\z",
}

# JSON formats that cover nearly all values. Any match is guaranteed to cast successfully.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_NUMBER_OR_QUOTED = r'{0}[\s,}}]|"{0}"'
_SAFE_VALUE_PATTERNS = {
    DATE: rf'"[12]\d\d\d-(?:{_MONTH_DAY_PATTERN})(?:T{_TIME_PATTERN})?"',
    SMALLINT: _NUMBER_OR_QUOTED.format(r"-?\d{1,4}"),
    AMOUNT: _NUMBER_OR_QUOTED.format(r"-?\d{1,7}(?:\.\d{1,6})?"),
}
_ESCAPED_LETTER = r"\\u00[3-7]"

# Java matches a greedy character class in an atomic group faster than a possessive one.
_UNESCAPED = r'(?>[^"\\]*)'
_BETWEEN_VALUES = r'(?>[^"\d-]*)'
_STRING = rf'"{_UNESCAPED}(?:\\.{_UNESCAPED})*+"?+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_NUMBER = (
    rf"\G({_BETWEEN_VALUES}(?:{_STRING}{_BETWEEN_VALUES})*+)({_NUMBER})(?=\s*+[,\]}}])"
)

# Spark's parser rejects nesting deeper than 1,000 levels and keys longer than 50,000 characters.
# Documents under _SAFE_BYTES also stay within its string length and variant size limits.
MAX_DEPTH = 998
_MAX_KEY_LENGTH = 50_000
_SAFE_BYTES = 16_000_000
_TYPICAL_NESTING_DEPTH = 12


@dataclass(frozen=True)
class Node:
    """A JSON path into a variant column. Accessing a child only extends the path and copies no data.

    A document too large for one variant stores its entries separately in `lists`, referenced by index.
    """

    variant: Column
    path: str = "$"
    lists: Column | None = None

    def child(self, path: str) -> "Node":
        """Return the node at a case-sensitive relative path such as 'name[0].family', or this node for ''."""
        return Node(self.variant, f"{self.path}.{path}", self.lists) if path else self

    def entry(self, variant: Column) -> "Node":
        """Wrap an element of `entries` in a node."""
        return Node(variant, lists=self.lists)

    def read(self, data_type: str) -> Column:
        """Extract the value as the given Spark type, or null if it is incompatible."""
        return try_variant_get(self.variant, self.path, data_type)

    def is_object(self) -> Column:
        return self.read("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.read("array<struct<>>").isNotNull()

    def text(self) -> Column:
        """Extract a scalar as a string. Returns null for objects and arrays.

        Only a JSON string can be read as binary, so the common case takes one lookup. Anything else
        is read as a string, where objects and arrays appear as JSON and are excluded by their leading bracket.
        """
        scalar_text = regexp_substr(self.read("string"), lit(r"\A[^{\[].*"))
        return coalesce(self.read("binary").cast("string"), scalar_text)

    def entries(self) -> Column:
        """Return an array's elements (including nulls), a single object wrapped in an array, or an empty array."""
        if self.lists is not None:
            return coalesce(get(self.lists, self.read("int")), array())
        wrapped_object = when(self.is_object(), array(self.read("variant")))
        return coalesce(self.read("array<variant>"), wrapped_object, array())


def parse_document(payload: ColumnOrName) -> Column:
    """Parse JSON text into a variant for `document_root` and `is_well_formed`.

    Numbers are quoted first because a variant stores only their value and rounds long ones.
    Spark's parser ignores trailing content after the first complete value, so the payload is wrapped
    in an array ending in a sentinel 0. With its numbers quoted, the payload cannot supply that sentinel.
    """
    quoted = regexp_replace(concat(payload, lit(",")), _UP_TO_NEXT_NUMBER, '$1"$2"')
    return try_parse_json(concat(lit("["), quoted, lit("0]")))


def is_well_formed(parsed: Column) -> Column:
    """Check whether the input to `parse_document` was exactly one JSON value."""
    return holds(schema_of_variant(Node(parsed, "$[1]").read("variant")) == "BIGINT")


def may_exceed_parser_limits(payload: ColumnOrName) -> Column:
    """Check whether `parse_document` might reject a payload even if it is valid JSON. Never null.

    An upper bound on depth comes from the brackets left after stripping the innermost pairs a fixed
    number of times. The expensive checks only run on payloads with enough brackets or characters.
    """
    size = octet_length(payload)
    num_open_brackets = sum(
        size - octet_length(replace(payload, lit(bracket))) for bracket in "{["
    )
    brackets = translate(
        regexp_replace(payload, rf'(?:[^"\[\]{{}}]++|{_STRING})++', ""), "{}", "[]"
    )
    for _ in range(_TYPICAL_NESTING_DEPTH):
        brackets = replace(brackets, lit("[]"))
    may_exceed_depth = (
        (size > 2 * MAX_DEPTH)
        & (num_open_brackets > MAX_DEPTH)
        & (length(brackets) > 2 * (MAX_DEPTH - _TYPICAL_NESTING_DEPTH))
    )
    strings = regexp_extract_all(payload, lit(_STRING), 0)
    may_exceed_key_length = (size > _MAX_KEY_LENGTH) & exists(
        strings, lambda string: octet_length(string) > _MAX_KEY_LENGTH
    )
    return holds((size > _SAFE_BYTES) | may_exceed_depth | may_exceed_key_length)


def document_root(parsed: Column) -> Node:
    """Return the root node of a document parsed by `parse_document`."""
    return Node(parsed, "$[0]")


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to DATE, SMALLINT or AMOUNT, returning null if it is invalid.

    Dates ignore any time and time zone suffix. Amounts are rounded to cents, half away from zero,
    without an intermediate float conversion.
    """
    value = text.try_cast(data_type)
    return (
        when(text.rlike(_FORMAT_PATTERNS[data_type]), value)
        if data_type in _FORMAT_PATTERNS
        else value
    )


def needs_type_validation(
    payload: ColumnOrName, typed_paths: Iterable[tuple[str, str]]
) -> Column:
    """Check whether a JSON payload might have a type mismatch at any of the given paths.

    This regex prefilter is much cheaper than extracting each value and has no false negatives. It
    matches a path's trailing keys at any depth unless a known-valid value follows them, as well as
    any Unicode escape that could encode part of such a key.
    """
    # Keep the patterns separate so each starts with a literal, which lets the regex engine skip ahead.
    patterns = dict.fromkeys(
        [
            _ESCAPED_LETTER,
            *(
                _build_suspect_value_pattern(path, data_type)
                for path, data_type in typed_paths
            ),
        ]
    )
    return any_of(as_column(payload).rlike(pattern) for pattern in patterns)


def _build_suspect_value_pattern(path: str, data_type: str) -> str:
    """Build a regex for a path's last two keys without a known-valid value after them.

    Returns a match-all pattern unless those keys contain only ASCII word characters.
    """
    first_key, *nested_keys = keys = path.split(".")[-2:]
    if not all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return ""
    nested_pattern = "".join(rf'\{{\s*+"{key}"\s*+:\s*+' for key in nested_keys)
    return rf'"{first_key}"(?!\s*+:\s*+{nested_pattern}(?:{_SAFE_VALUE_PATTERNS[data_type]}))'
