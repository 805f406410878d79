"""Streams that deduplicate repeated poll results to one row per place or per observation.

State never expires, so duplicates and out-of-order observations are detected however late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs import job
from skyledger.observations import (
    MESSAGE_ORDER,
    OBS_DATE,
    with_obs_date,
    identified_messages,
)
from skyledger.plans.maintenance.repeats import insert_missing
from skyledger.schema import EPOCH, PLACE_KEY, POSITION_KEY, TEMP, WEATHER_COLUMNS
from skyledger.sources.datasets import stream_messages
from skyledger.sources.tables import VersionedTable
from skyledger.streaming.runner import (
    StreamRun,
    get_latest_revisions,
    drain_into_table,
    start_batches,
    start_upserts,
)


def start_current_conditions(
    messages: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each place's latest observation; see ``get_latest_revisions``. Late data never replaces newer data."""
    latest_observation = F.max_by(
        F.struct(*WEATHER_COLUMNS), F.struct(EPOCH, *MESSAGE_ORDER)
    )
    latest_df = (
        identified_messages(messages)
        .groupBy(*PLACE_KEY)
        .agg(latest_observation.alias("newest"))
    )
    return start_upserts(latest_df.select("newest.*"), PLACE_KEY, table, run)


def start_deduplicated_ingest(
    messages: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Append each observation once, from the first batch that contains it. The target table is the only state."""
    observations_df = identified_messages(messages)
    table.create_if_absent(with_obs_date(observations_df).schema, OBS_DATE)
    return start_batches(observations_df, [table], partial(insert_missing, table), run)


@job
def upsert_current_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each place's latest observation from the topic into a table."""
    start_query = partial(start_current_conditions, stream_messages(spark, data_dir))
    return get_latest_revisions(
        drain_into_table(spark, output_dir, start_query), PLACE_KEY
    )


@job
def stream_dedupe_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic with deduplication and return each observation with its source message's position."""
    start_query = partial(start_deduplicated_ingest, stream_messages(spark, data_dir))
    return drain_into_table(spark, output_dir, start_query).select(
        *PLACE_KEY, EPOCH, *POSITION_KEY, TEMP
    )
