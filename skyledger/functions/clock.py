"""Epoch, date and time zone expressions. All results are independent of the session time zone."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, quoted
from skyledger.functions.numbers import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# Spark timestamps overflow about 290,000 years from 1970. Leave a one-day margin for time zone offsets.
_MAX_EPOCH = 2**63 // MICROS - DAY

# IANA names that Spark accepts but Java omits from its list of region IDs.
_FIXED_OFFSET_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def in_period(epoch: ColumnOrName, start: int, end: int) -> Column:
    """Check whether an epoch is in ``[start, end)``. Compares the raw column so the scan can skip files."""
    return (as_column(epoch) >= start) & (as_column(epoch) < end)


def instant_between(
    timestamp_col: str, start: int | None = None, end: int | None = None
) -> Column:
    """Check whether a timestamp is in the epoch range ``[start, end)``. Either bound may be omitted."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(timestamp_col) >= F.timestamp_seconds(F.lit(start))
    if end is not None:
        condition &= F.col(timestamp_col) < F.timestamp_seconds(F.lit(end))
    return condition


def _valid_epoch_or_null(epoch: ColumnOrName) -> Column:
    return F.when(in_period(epoch, -_MAX_EPOCH, _MAX_EPOCH), as_column(epoch))


def epoch_date(epoch: ColumnOrName) -> Column:
    """Return the UTC date of an epoch in seconds, or the local date of a ``local_epoch``.

    The result is null outside the range of the date type, about five million years from 1970.
    """
    return F.date_from_unix_date(floor_div(epoch, DAY).try_cast("int"))


def epoch_hour(epoch: ColumnOrName) -> Column:
    """Return the UTC hour (0-23) of an epoch in seconds, or the local hour of a ``local_epoch``."""
    return floor_div(F.pmod(epoch, F.lit(DAY)), HOUR).cast("int")


def format_epoch(epoch: ColumnOrName, seconds: bool = True) -> Column:
    """Format an epoch as UTC ``yyyy-MM-dd HH:mm:ss``, or a ``local_epoch`` as local time, with optional seconds.

    Avoids ``date_format``, which shifts times that fall in a DST gap in the session time zone.
    """
    formatted = F.timestamp_add(
        "SECOND",
        _valid_epoch_or_null(epoch),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    ).cast("string")
    return formatted if seconds else F.substring_index(formatted, ":", 2)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string with second precision."""
    return format_epoch(F.unix_seconds(timestamp))


@cache
def _iana_zones() -> tuple[str, ...]:
    """Return the zone names from the JVM's time zone database, which Spark uses for conversions."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return (
        *sorted(name for name in zone_ids if not name.startswith("SystemV/")),
        *_FIXED_OFFSET_ZONES,
    )


def is_iana_zone(zone_col: str) -> Column:
    """Check whether the column holds an IANA zone name. Offsets and abbreviations like PST do not count."""
    zone_literals = ", ".join(f"'{name}'" for name in _iana_zones())
    return F.expr(f"{quoted(zone_col)} IN ({zone_literals})")


def iana_zone_or_null(zone_col: str) -> Column:
    """Return the column value if it is an IANA zone name, otherwise null."""
    return F.when(is_iana_zone(zone_col), F.col(quoted(zone_col)))


def local_epoch(epoch: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert an epoch to wall-clock time in each row's time zone, as seconds since 1970.

    An unknown zone fails the job, so filter with ``is_iana_zone`` first or wrap the zone in ``iana_zone_or_null``.
    """
    return F.unix_seconds(
        F.from_utc_timestamp(
            F.timestamp_seconds(_valid_epoch_or_null(epoch)), as_column(zone)
        )
    )
