"""SQL expression helpers shared by the DuckDB queries in all packages."""


def code(column: str) -> str:
    """Return SQL that normalizes a code for comparison: uppercase, with trailing spaces removed."""
    return f"upper(rtrim({column}, ' '))"


def code_or_null(column: str) -> str:
    """Return SQL that normalizes a code and converts blank values to null."""
    return f"nullif({code(column)}, '')"


def same(left: str, right: str) -> str:
    """Return a SQL equality predicate for two codes, ignoring case and trailing spaces."""
    return f"{code(left)} = {code(right)}"
