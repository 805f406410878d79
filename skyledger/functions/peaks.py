"""Expressions for finding a group's maximum value and the earliest time it occurs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column


def peak_candidate(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Build a struct whose ``max`` is the highest value, ties broken by earliest time. Partial maxima can be merged."""
    return F.struct(
        as_column(value).alias("value"), F.bitwise_not(time).alias("earliness")
    )


def peak_value(peak: ColumnOrName) -> Column:
    """Extract the value from a ``peak_candidate``."""
    return as_column(peak)["value"]


def peak_time(peak: ColumnOrName) -> Column:
    """Extract the time from a ``peak_candidate``."""
    return F.bitwise_not(as_column(peak)["earliness"])
