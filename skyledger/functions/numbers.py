"""Numeric expressions for handling invalid measurements and doing exact integer arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

_BIGINT_RANGE = range(-(2**63), 2**63)


def is_finite(column: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite. Null input returns null.

    Spark sorts NaN above infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    """
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(column), as_column(column))


def is_valid_amount(column: ColumnOrName) -> Column:
    """Check whether the value is finite and non-negative. Sensors report missing amounts as a negative sentinel."""
    value = as_column(column)
    return (value >= 0) & (value < math.inf)


def amount_or_null(column: ColumnOrName) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return F.when(is_valid_amount(column), as_column(column))


def floor_to(column: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``. Return null on bigint overflow."""
    return F.try_subtract(column, F.pmod(column, F.lit(step)))


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Floor-divide an integer without floating-point conversion or overflow."""
    value = as_column(column)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def saturating_add(column: ColumnOrName, amount: int) -> Column:
    """Add a constant to a bigint, clamping to the bigint range instead of overflowing."""
    return (
        clamp(
            column,
            _BIGINT_RANGE.start - min(amount, 0),
            _BIGINT_RANGE[-1] - max(amount, 0),
        )
        + amount
    )


def saturating_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract two bigints, clamping to the bigint range instead of overflowing."""
    left, right = as_column(left), as_column(right)
    bound = F.when(left > right, _BIGINT_RANGE[-1]).when(
        left < right, _BIGINT_RANGE.start
    )
    return F.coalesce(F.try_subtract(left, right), bound)


def clamp(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
