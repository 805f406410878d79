"""Streaming detection of locations that stop sending messages, including ongoing gaps and resume times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import HOUR, MICROS
from skyledger.functions.numbers import floor_div
from skyledger.jobs import job
from skyledger.observations import parse_messages
from skyledger.operators.runs import merge_overlapping
from skyledger.schema import NAME, PLACE_KEY, weather_fields
from skyledger.sources.datasets import stream_messages
from skyledger.sources.tables import LoadId, VersionedTable
from skyledger.streaming.runner import StreamRun, drain_into_table, start_batches

INACTIVITY_TIMEOUT_SECONDS = 2 * HOUR


def start_silence_watch(
    messages: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    timeout_seconds: int = INACTIVITY_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Start a query that records each location's activity sessions; see ``find_inactivity_gaps``.

    Consecutive messages in a session are at most ``timeout_seconds`` apart. Sessions can only extend or merge, so
    each batch appends its own without reading the table, even for late data. Periodic compaction merges overlaps.
    """
    timeout_micros = timeout_seconds * MICROS
    events = parse_messages(messages, weather_fields(*PLACE_KEY)).select(
        *PLACE_KEY, F.unix_micros("record_time").alias("at")
    )
    table.create_if_absent(
        weather_fields(*PLACE_KEY).add("start", "long").add("end", "long")
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # A bucket one timeout wide cannot contain an inactivity gap, so its min and max timestamps are sufficient.
        time_buckets = batch_df.groupBy(
            *PLACE_KEY, floor_div("at", timeout_micros).alias("stretch")
        )
        table.append(
            time_buckets.agg(F.min("at").alias("start"), F.max("at").alias("end")),
            load_id,
        )
        if run.folds_after(load_id):
            table.replace(
                lambda sessions: merge_overlapping(sessions, PLACE_KEY, timeout_micros)
            )

    return start_batches(events, [table], write_batch, run)


def find_inactivity_gaps(
    sessions: DataFrame, timeout_seconds: int = INACTIVITY_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the gaps between sessions written by ``start_silence_watch``. Ongoing gaps have a null ``resumed_at``.

    The latest timestamp across all messages is used as the current time, so a location can time out without
    sending another message.
    """
    timeout_micros = timeout_seconds * MICROS
    max_event_time = sessions.agg(F.max("end")).first()[0]
    merged = merge_overlapping(
        sessions.filter(F.col(NAME).isNotNull()), PLACE_KEY, timeout_micros
    )
    return merged.filter(
        F.coalesce("next_start", F.lit(max_event_time)) - F.col("end") > timeout_micros
    ).select(
        *PLACE_KEY,
        F.timestamp_micros("end").alias("last_heard_at"),
        F.timestamp_micros("next_start").alias("resumed_at")
    )


@job
def stream_silent_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect locations that are inactive for over two hours and report when they resume."""
    return find_inactivity_gaps(
        drain_into_table(
            spark,
            output_dir,
            partial(start_silence_watch, stream_messages(spark, data_dir)),
        )
    )
