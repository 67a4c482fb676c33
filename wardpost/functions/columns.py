"""Common helpers for building column expressions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that the result and its negation cover every row."""
    return condition.eqNullSafe(True)


def state_code(value: int) -> Column:
    """Return a smallint literal for a status, stage or lock column."""
    return lit(value).cast("smallint")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a constant array or struct, sent to Spark as a single JSON literal regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
