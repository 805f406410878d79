"""Freshness, completeness and duplicate checks for the weather table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skyledger.functions.clock import HOUR
from skyledger.functions.numbers import finite
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF, is_identified, parse_messages
from skyledger.operators.joins import lookup_join, union_all
from skyledger.schema import (
    DOUBLE,
    EPOCH,
    OBSERVATION_KEY,
    PLACE_KEY,
    TIMESTAMP_COLUMN,
    STRING,
    TEMP,
    WEATHER_COLUMNS,
    weather_fields,
)
from skyledger.sources.datasets import (
    read_with_small_splits,
    read_messages,
    read_table,
    read_weather,
)


def assess_freshness(
    locations: DataFrame, weather: DataFrame, as_of: int, stale_after: int = 2 * HOUR
) -> DataFrame:
    """Return the age and freshness status of each poll location's latest observation before ``as_of``."""
    place_stats = (
        weather.filter(is_identified() & (F.col(EPOCH) < as_of))
        .groupBy(*PLACE_KEY)
        .agg(
            F.count_distinct(EPOCH).alias("observations"),
            F.max(EPOCH).alias("last_epoch"),
        )
    )
    age = as_of - F.col("last_epoch")
    return lookup_join(
        locations.select("location_id", *PLACE_KEY),
        place_stats,
        PLACE_KEY,
        ["location_id"],
        "left",
    ).select(
        "location_id",
        F.coalesce("observations", F.lit(0)).alias("observation_count"),
        "last_epoch",
        age.alias("age_seconds"),
        F.when(age.isNull(), "never")
        .when(age > stale_after, "stale")
        .otherwise("fresh")
        .alias("status"),
    )


def measure_repeats(weather: DataFrame) -> DataFrame:
    """Return each place's duplicate rate, exact duplicate count and number of revised observations.

    Columns needed only to distinguish an observation's rows are shuffled and compared as one SHA-256 digest.
    """
    group_columns = (*OBSERVATION_KEY, TEMP)
    payload_hash = _row_hash(
        [name for name in WEATHER_COLUMNS if name not in group_columns]
    )
    versions = (
        weather.filter(is_identified())
        .groupBy(*group_columns, payload_hash.alias("rest"))
        .agg(F.count("*").alias("rows"))
    )
    per_observation = versions.groupBy(*PLACE_KEY, EPOCH).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.min(finite(TEMP)) < F.max(finite(TEMP))).alias("revised"),
    )
    row_count = F.sum("rows")
    observation_count = F.count("*")
    return per_observation.groupBy(*PLACE_KEY).agg(
        row_count.alias("row_count"),
        observation_count.alias("observation_count"),
        ((row_count - observation_count) / row_count).alias("repeat_share"),
        (row_count - F.sum("distinct_rows")).alias("identical_rows"),
        F.count_if("revised").alias("revised_count"),
    )


def _row_hash(names: Sequence[str]) -> Column:
    """Return the SHA-256 of these columns, serialized so that two rows match if and only if they are null-safe equal."""

    def canonicalize(field: StructField) -> Column:
        value = F.col(field.name)
        # Adding zero normalizes -0.0 to 0.0. Strings are cast to binary because JSON is lossy for invalid UTF-8.
        return {DOUBLE: value + 0.0, STRING: value.cast("binary")}.get(
            field.dataType, value
        )

    canonical_columns = [
        canonicalize(field).alias(str(index))
        for index, field in enumerate(weather_fields(*names))
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*canonical_columns)), 256))


def reconcile(
    messages: DataFrame, weather: DataFrame, stamped_from: str, stamped_until: str
) -> DataFrame:
    """Count matched, topic-only and table-only rows per place over a time range, including duplicates.

    Both sources are counted in one aggregation, avoiding the fan-out that duplicates would cause in a join.
    """
    sources = {"in_topic": parse_messages(messages), "in_table": weather}
    combined = union_all(
        df.select(*WEATHER_COLUMNS, F.lit(True).alias(name))
        for name, df in sources.items()
    )
    row_counts = (
        combined.filter(
            (F.col(TIMESTAMP_COLUMN) >= stamped_from)
            & (F.col(TIMESTAMP_COLUMN) < stamped_until)
        )
        .groupBy(*WEATHER_COLUMNS)
        .agg(*[F.count(name).alias(name) for name in sources])
    )
    matched_count = F.sum(F.least(*sources))
    return row_counts.groupBy(*PLACE_KEY).agg(
        matched_count.alias("matched_rows"),
        (F.sum("in_topic") - matched_count).alias("topic_only_rows"),
        (F.sum("in_table") - matched_count).alias("table_only_rows"),
    )


@job
def location_freshness(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each poll location's data is fresh, stale or missing."""
    return assess_freshness(
        read_table(spark, data_dir, "poll_locations"),
        read_weather(spark, data_dir),
        as_of,
    )


@job
def repeat_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate polls and revised observations per place."""
    return measure_repeats(read_with_small_splits(read_weather, spark, data_dir))


@job
def reconcile_topic_with_table(
    spark: SparkSession,
    data_dir: str,
    stamped_from: str = "2024-03-11 22:00:00",
    stamped_until: str = "2024-03-12 02:00:00",
) -> DataFrame:
    """Reconcile the topic and the table over their overlapping time range to find missing and extra rows."""
    messages, weather = (
        read_with_small_splits(reader, spark, data_dir)
        for reader in (read_messages, read_weather)
    )
    return reconcile(messages, weather, stamped_from, stamped_until)
