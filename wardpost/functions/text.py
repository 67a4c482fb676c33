"""String column helpers. Comparisons ignore case and trailing spaces, but leading spaces are significant."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    rtrim,
    split,
    substring,
    trim,
    upper,
    when,
)

from wardpost.functions.columns import ColumnOrName, as_column, holds


def canonical(text: ColumnOrName) -> Column:
    """Normalize a code for comparison and grouping by uppercasing it and trimming trailing spaces."""
    return upper(rtrim(text))


def normalize_code_or_null(text: ColumnOrName) -> Column:
    """Normalize a code, returning null if it is blank and therefore not a valid identifier."""
    return when(rtrim(text) != "", canonical(text))


def text_equals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two strings, ignoring case and trailing spaces. Nulls never match."""
    return canonical(left) == canonical(right)


def text_in(text: ColumnOrName, choices: list[str]) -> Column:
    """Check whether a value is in `choices`, ignoring case and trailing spaces."""
    return canonical(text).isin([choice.rstrip(" ").upper() for choice in choices])


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the value is null, empty or all spaces. Never null."""
    return holds(rtrim(text) != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty and all-space values with null. Other values are not trimmed."""
    return when(rtrim(text) != "", as_column(text))


def truncate_to_width(text: ColumnOrName, width: int) -> Column:
    """Truncate a value to `width` characters."""
    return substring(text, 1, width)


def exceeds_width(text: ColumnOrName, width: int) -> Column:
    """Check whether a value is longer than `width`, ignoring trailing spaces. Returns null for null input."""
    return length(rtrim(text)) > width


def full_name(given_name: ColumnOrName, family_name: ColumnOrName) -> Column:
    """Join the given and family names with a space. Returns null if either is null or the result is blank."""
    return blank_to_null(concat(given_name, lit(" "), family_name))


def append_message(messages: ColumnOrName, message: str) -> Column:
    """Append a message to any existing messages, separated by '; '."""
    return concat_ws("; ", messages, lit(message))


def strip_account_type(text: ColumnOrName) -> Column:
    """Remove every occurrence of 'Account-', ignoring case, e.g. 'Account-AR' becomes 'AR'."""
    return regexp_replace(text, "(?i)Account-", "")


def split_list(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, keeping empty tokens."""
    return split(text, re.escape(separator))


def trim_token(text: ColumnOrName) -> Column:
    """Trim spaces, but not tabs, from both ends of a token."""
    return trim(text)
