"""End-to-end pipeline: publish responses to a topic, ingest them into a table, and compute a report."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import HOUR
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF
from skyledger.plans.feed.producer import publish_new_responses
from skyledger.plans.reports.headline import average_temperature_by_country
from skyledger.sources.datasets import read_responses
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.ingest import Table, start_ingest
from skyledger.streaming.runner import StreamRun
from skyledger.workspace import resolve_output_folder


def publish_and_ingest(
    responses: DataFrame, topic: Topic, table: Table, checkpoint: str
) -> DataFrame:
    """Publish responses that are new to this checkpoint, ingest new topic messages, and return the table contents."""
    publish_new_responses(
        responses,
        topic,
        VersionedTable(responses.sparkSession, f"{checkpoint}/receipts"),
    )
    messages = topic.read_stream(responses.sparkSession, checkpoint)
    start_ingest(messages, table, StreamRun(checkpoint)).awaitTermination()
    return table.read()


@job
def responses_to_country_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF + 12 * HOUR,
) -> DataFrame:
    """Take the recorded replies through topic and table to the last day's average temperature by country."""
    folder = resolve_output_folder(spark, output_dir)
    ingested = publish_and_ingest(
        read_responses(spark, data_dir),
        FolderTopic(f"{folder}/topic"),
        VersionedTable(spark, f"{folder}/table"),
        f"{folder}/checkpoint",
    )
    return average_temperature_by_country(ingested, as_of)
