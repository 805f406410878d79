"""Common first steps of most jobs: parse messages into rows and deduplicate rows into observations.

The service updates an observation periodically, and every poll between updates stores a duplicate. An
*observation* is therefore keyed by place and epoch, and may correspond to any number of stored rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import epoch_date, instant_between
from skyledger.functions.columns import ColumnOrName
from skyledger.functions.numbers import is_finite
from skyledger.functions.text import decode_utf8
from skyledger.operators.parsing import parse_json
from skyledger.schema import (
    EPOCH,
    NAME,
    OBSERVATION_KEY,
    PLACE_KEY,
    POSITION_KEY,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
)

# Default reference time for the built-in reports: 2024-03-12 00:00 UTC. Pass ``as_of`` to override it.
DEFAULT_AS_OF = 1710201600

# Cutover from the stored table to the topic in the built-in jobs: 2024-03-12 02:00 UTC.
ARCHIVE_END = 1710208800

OBS_DATE = "obs_date"

# Ordering for duplicate messages: the latest record time wins, with ties broken by the highest log position.
MESSAGE_ORDER = ("record_time", *POSITION_KEY)


def parse_messages(
    messages: DataFrame, schema: StructType = WEATHER_SCHEMA
) -> DataFrame:
    """Parse each JSON payload and add the fields of ``schema`` as columns. Malformed payloads produce nulls."""
    return parse_json(messages, decode_utf8("msg_value"), schema)


def recorded_between(start: int | None = None, end: int | None = None) -> Column:
    """Check whether ``record_time`` is in the epoch range [``start``, ``end``). Both bounds are optional."""
    return instant_between("record_time", start, end)


def is_identified() -> Column:
    """Check whether a row has a non-null place name and epoch. Rows from failed polls do not."""
    return F.col(NAME).isNotNull() & F.col(EPOCH).isNotNull()


def identified_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, keep those with a place name and epoch, and select the weather and ordering columns."""
    return (
        parse_messages(messages)
        .filter(is_identified())
        .select(*WEATHER_COLUMNS, *MESSAGE_ORDER)
    )


def obs_date() -> Column:
    """Return the UTC date of the observation."""
    return epoch_date(EPOCH).alias(OBS_DATE)


def with_obs_date(df: DataFrame) -> DataFrame:
    """Add the ``obs_date`` partition column."""
    return df.withColumn(OBS_DATE, obs_date())


def observations(
    weather: DataFrame, *extra_keys: ColumnOrName, **values: ColumnOrName
) -> DataFrame:
    """Deduplicate to one row per place, epoch and ``extra_keys``, taking the maximum of each of ``values``.

    Partial aggregation removes duplicates within each task before the shuffle, so heavily polled places do
    not skew downstream stages.
    """
    max_exprs = [F.max(value).alias(name) for name, value in values.items()]
    aggregated = (
        weather.filter(is_identified())
        .groupBy(*OBSERVATION_KEY, *extra_keys)
        .agg(*max_exprs)
    )
    return aggregated.select(
        *PLACE_KEY, *[name for name in aggregated.columns if name not in PLACE_KEY]
    )


def measurement_series(
    weather: DataFrame, measurement: str, output_col: str
) -> DataFrame:
    """Return the maximum finite ``measurement`` as ``output_col`` for each observation that has one."""
    return observations(
        weather.filter(is_finite(measurement)), **{output_col: measurement}
    )
