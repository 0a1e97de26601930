"""Exact, null-safe arithmetic for dirty numeric data and the full range of 64-bit ids."""

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    shiftrightunsigned,
    unix_micros,
    when,
    xxhash64,
)

ColumnOrName = Column | str

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_finite(column: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(column) < math.inf


def finite_or_zero(column: ColumnOrName) -> Column:
    return when(is_finite(column), as_column(column)).otherwise(0.0)


def or_zero(column: ColumnOrName) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(column, lit(0))


def sum_where(condition: Column, column: ColumnOrName) -> Column:
    """Sum the column over rows matching the condition, returning 0 if none match."""
    return or_zero(F.sum(when(condition, as_column(column))))


def iteration_constant(value: float) -> Column:
    """Return a per-iteration constant that avoids recompilation. Requires an ``id`` column.

    Spark inlines literals in generated code, so each new value would compile a new class that runs
    slowly until the JIT warms up. An array element selected at runtime is passed as data instead.
    """
    return expr(_step_constant_sql(value))


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the columns, passing each weight as an ``iteration_constant``."""
    pairs = zip(columns, weights, strict=True)
    return expr(
        " + ".join(f"{column} * {_step_constant_sql(w)}" for column, w in pairs)
    )


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards -infinity. ``floor(a / b)`` loses precision above 2**53."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def order_key(major: ColumnOrName, minor: ColumnOrName) -> Column:
    """Pack two bigints into one decimal sort key. ``major`` must be within 2**62 of 0.

    Unlike a struct, the key is fixed-width, so aggregating it needs no sort.
    """
    return as_column(major).cast("decimal(19)") * lit(Decimal(2**64)) + as_column(minor)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), stable across retries and row order."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )


def _step_constant_sql(value: float) -> str:
    return f"array(double('{float(value)!r}'))[int(id * 0)]"
