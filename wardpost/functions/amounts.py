"""Exact arithmetic on monetary amounts. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)

from wardpost import schemas
from wardpost.functions.columns import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount. The caller should cast it to the target column type."""
    return as_column(cents).cast("decimal(20,0)") * lit("0.01").cast("decimal(2,2)")


def total(amount: ColumnOrName) -> Column:
    """Sum a column, ignoring nulls. Return 0 if there are no non-null amounts."""
    return zeroifnull(F.sum(amount)).cast(schemas.TOTAL)


def array_sum(amounts: Column) -> Column:
    """Sum an array, ignoring null elements. Return 0 if it is empty or contains only nulls."""
    zero = lit(0).cast(schemas.TOTAL)
    return aggregate(
        array_compact(amounts),
        zero,
        lambda acc, amount: (acc + amount).cast(schemas.TOTAL),
    )


def array_cumulative_sum(amounts: Column) -> Column:
    """Return the inclusive prefix sums of an array, treating null elements as 0.

    Appending one element at a time would copy the result on every step. Instead, use a
    Hillis-Steele scan with strides 1, 2, 4, ..., which takes O(n log n) operations.
    """
    exponents = sequence(lit(0), log2(greatest(size(amounts), lit(1))).cast("int"))

    def apply_scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums,
            lambda partial_sum, index: partial_sum
            + coalesce(get(sums, index - stride), lit(0)),
        )

    cents = transform(amounts, lambda amount: coalesce(to_cents(amount), lit(0)))
    return transform(
        aggregate(exponents, cents, apply_scan_step),
        lambda prefix_sum: from_cents(prefix_sum).cast(schemas.TOTAL),
    )
