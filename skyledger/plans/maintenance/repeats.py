"""Deduplicate observations, either by dropping duplicate rows or by inserting only missing keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import job
from skyledger.observations import (
    MESSAGE_ORDER,
    OBS_DATE,
    with_obs_date,
    identified_messages,
    is_identified,
)
from skyledger.operators.joins import join_on, select_affected_rows
from skyledger.operators.ranking import first_row_per_key
from skyledger.schema import COUNTRY, EPOCH, NAME, OBSERVATION_KEY, POLL_EPOCH, REGION
from skyledger.sources.datasets import (
    read_with_small_splits,
    read_messages,
    read_weather,
)
from skyledger.sources.tables import LoadId, VersionedTable, seed_table, store
from skyledger.workspace import materialize, resolve_output_folder


def latest_revisions(weather: DataFrame) -> DataFrame:
    """Return the most recently polled row per observation, with the observation's row count in ``copies``.

    Ties are broken by all columns in descending order, so the result is independent of input order.
    """
    # Struct equality is null-safe on its fields, so a plain equi-join can reuse both sides' partitioning.
    join_key = [EPOCH, NAME, "_area"]
    keyed = weather.filter(is_identified()).withColumn(
        "_area", F.struct(REGION, COUNTRY)
    )
    latest = first_row_per_key(
        keyed, join_key, map(F.desc, [POLL_EPOCH, *weather.columns])
    )
    return latest.join(
        keyed.groupBy(*join_key).agg(F.count("*").alias("copies")), join_key
    ).select(*weather.columns, "copies")


def insert_missing(
    table: VersionedTable, rows: DataFrame, load: LoadId | None = None
) -> None:
    """Append the latest message for each observation that is not already in the table.

    ``rows`` is the output of ``identified_messages``. Only the table's key columns are read, and only for the
    affected dates. If there are no new rows, the commit is skipped unless a ``load`` must be recorded.
    """
    incoming = materialize(
        with_obs_date(
            first_row_per_key(rows, OBSERVATION_KEY, map(F.desc, MESSAGE_ORDER))
        )
    )
    existing = (
        table.read()
        if OBS_DATE in table.marker().schema.names
        else with_obs_date(table.read())
    )
    existing_keys = select_affected_rows(
        existing.select(*OBSERVATION_KEY, OBS_DATE), incoming, OBSERVATION_KEY, OBS_DATE
    )
    staged = table.stage(
        join_on(
            incoming,
            existing_keys.select(*OBSERVATION_KEY).distinct(),
            OBSERVATION_KEY,
            "anti",
        )
    )
    if load or not table.read_staged(staged).isEmpty():
        table.publish(staged, load)


@job
def dedupe_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table deduplicated by place and observation time, keeping the latest revision."""
    weather = read_with_small_splits(read_weather, spark, data_dir)
    return store(
        latest_revisions(weather), f"{resolve_output_folder(spark, output_dir)}/table"
    )


@job
def backfill_missing_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic into a copy of the table and return the backfilled observations."""
    table = seed_table(
        with_obs_date(read_weather(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/table",
        OBS_DATE,
    )
    base_version = table.newest_version()
    insert_missing(
        table,
        identified_messages(read_with_small_splits(read_messages, spark, data_dir)),
    )
    return table.read(after=base_version).drop(OBS_DATE)
