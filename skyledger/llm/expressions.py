"""Native Spark expressions for words and ranges. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words_of(text: ColumnOrName) -> Column:
    """Split text into words, returning an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.size(words_of(text)).cast("bigint")


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def range_of(first: Column, stop: Column) -> Column:
    """Build a struct for the half-open range [``first``, ``stop``)."""
    return F.struct(first.alias("first"), stop.alias("stop"))
