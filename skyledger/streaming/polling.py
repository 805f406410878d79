"""Poll the location list repeatedly as a stream that tracks progress by poll round.

The stream contains only the round numbers of pending polls. Each batch fetches all locations on the
executors and writes the raw responses in a single commit, so a restart resumes after the last
completed poll.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.files import Folder
from skyledger.functions.clock import instant_between
from skyledger.jobs import job
from skyledger.plans.feed.producer import (
    RECEIPT_SCHEMA,
    to_receipts,
    response_messages,
    with_payloads,
)
from skyledger.schema import POSITION_KEY
from skyledger.sources.datasets import SCHEMAS, read_table
from skyledger.sources.service import RecordedService, WeatherService
from skyledger.sources.tables import LoadId, VersionedTable
from skyledger.sources.topics import FolderTopic, SimulatedOutage, Sender
from skyledger.streaming.runner import StreamRun, drain_into_table, start_batches
from skyledger.workspace import resolve_output_folder

LIVE_PAUSE_SECONDS = 10

# Simulated broker outage: 2024-03-12 from 10:25 to 10:35 UTC.
SIMULATED_OUTAGE_WINDOW = (1710239100, 1710239700)


def stream_unbounded_polls(spark: SparkSession) -> DataFrame:
    """Stream one incrementing ``poll_round`` per batch. The run's trigger interval controls the polling rate."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_df.select(F.col("value").cast("int").alias("poll_round"))


def stream_scheduled_polls(
    spark: SparkSession,
    poll_rounds: Iterable[int],
    schedule_dir: str,
    polls_per_batch: int = 1,
) -> DataFrame:
    """Stream the given poll rounds in order. Each round is written once as a file in ``schedule_dir``."""
    schedule = Folder(spark, schedule_dir)
    schedule.create()
    for poll_round in poll_rounds:
        filename = f"{poll_round:010d}.csv"
        if not schedule.exists(filename):
            schedule.add_text(filename, str(poll_round))
    return (
        spark.readStream.schema("poll_round int")
        .option("maxFilesPerTrigger", polls_per_batch)
        .csv(schedule.path)
    )


def start_polling(
    polls: DataFrame,
    locations: DataFrame,
    service: WeatherService,
    table: VersionedTable,
    run: StreamRun,
    topic: Sender | None = None,
) -> StreamingQuery:
    """Fetch all locations from ``service`` on each poll and append the raw responses, including failures.

    If ``topic`` is set, responses are also published and delivery receipts are stored; see ``get_receipts_table``.
    Delivery failures do not stop the stream. Stopping between polls causes no data loss or duplicates; after a
    crash mid-poll, that poll's stored responses are republished.
    """
    table.create_if_absent(SCHEMAS["api_responses"])
    receipt_tables = (
        [get_receipts_table(table).create_if_absent(RECEIPT_SCHEMA)] if topic else []
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        poll_rounds = [row.poll_round for row in batch_df.collect()]
        table.append(
            service.fetch(locations, poll_rounds) if poll_rounds else table.read(0),
            load_id,
        )
        for receipt_table in receipt_tables:
            responses_df = table.read(after=table.newest_version() - 1).filter(
                F.col("poll_round").isin(poll_rounds)
            )
            receipt_table.append(
                to_receipts(topic.publish(response_messages(responses_df))), load_id
            )

    return start_batches(polls, [table, *receipt_tables], process_batch, run)


def get_receipts_table(responses_table: VersionedTable) -> VersionedTable:
    """Return the delivery receipts table stored alongside ``responses_table``."""
    return VersionedTable(responses_table.spark, f"{responses_table.path}_receipts")


def _replay_polls(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    polls_per_batch: int,
    topic: Sender | None = None,
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "api_responses")
    poll_rounds = (
        row.poll_round
        for row in responses_df.select("poll_round")
        .distinct()
        .sort("poll_round")
        .toLocalIterator()
    )
    polls = stream_scheduled_polls(
        spark, poll_rounds, f"{folder}/schedule", polls_per_batch
    )
    start_query = partial(
        start_polling,
        polls,
        read_table(spark, data_dir, "poll_locations"),
        RecordedService(responses_df),
    )
    return drain_into_table(spark, folder, partial(start_query, topic=topic))


@job
def poll_locations_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    polls_per_batch: int = 4,
) -> DataFrame:
    """Replay every recorded poll of the location list as a stream and return the stored responses.

    Replays need no delay between polls, so a batch can process several at once.
    """
    responses_df = _replay_polls(
        spark, data_dir, resolve_output_folder(spark, output_dir), polls_per_batch
    )
    return responses_df.select(
        "poll_round", "location_id", "request_id", "fetched_at", "http_status", "body"
    )


@job
def poll_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    polls_per_batch: int = 4,
    outage: Sequence[int] = SIMULATED_OUTAGE_WINDOW,
) -> DataFrame:
    """Replay every recorded poll, publish each response, and return the receipts with their published payloads.

    A ``FolderTopic`` replaces the broker. Delivery fails for responses fetched between the two epochs of ``outage``.
    """
    folder = resolve_output_folder(spark, output_dir)
    topic = FolderTopic(f"{folder}/topic")
    _replay_polls(
        spark,
        data_dir,
        folder,
        polls_per_batch,
        SimulatedOutage(topic, instant_between("fetched_at", *outage)),
    )
    receipts_df = with_payloads(
        get_receipts_table(VersionedTable(spark, f"{folder}/table")).read(), topic
    )
    receipt_columns = (
        "poll_round",
        "location_id",
        "request_id",
        "field_count",
        "stamp",
    )
    return receipts_df.select(*receipt_columns, *POSITION_KEY, "payload", "failure")
