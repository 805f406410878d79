"""Batch transfers that bypass the stream: load responses into a table, and replay a table to a topic."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.jobs import job
from skyledger.operators.records import encode_json, stamp
from skyledger.plans.feed.producer import flatten_responses
from skyledger.schema import WEATHER_SCHEMA
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.datasets import read_responses, read_weather
from skyledger.sources.topics import FolderTopic, Topic, ensure_delivered
from skyledger.workspace import resolve_output_folder


def append_new_responses(responses: DataFrame, table: CatalogTable) -> None:
    """Append a flattened row with the fetch timestamp for each response whose ``request_id`` is not in the table.

    The table is created if it does not exist. An existing table must have a ``request_id`` column.
    """
    existing = table.create_if_absent(
        StructType([*WEATHER_SCHEMA, responses.schema["request_id"]])
    ).read()
    new_responses = responses.join(existing.select("request_id"), "request_id", "anti")
    table.append(stamp(flatten_responses(new_responses), F.col("fetched_at")))


def republish(df: DataFrame, topic: Topic) -> DataFrame:
    """Publish each row as a JSON message and return the published count and offset range per partition."""
    return (
        ensure_delivered(topic.publish(encode_json(df)))
        .groupBy("topic", "msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


@job
def load_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: CatalogTable | None = None,
) -> DataFrame:
    """Load the recorded replies into a catalog table without a broker, and return the stored rows."""
    location = f"{resolve_output_folder(spark, output_dir)}/table"
    table = table or CatalogTable(spark, f"weather_{uuid4().hex}", "parquet", location)
    append_new_responses(read_responses(spark, data_dir), table)
    return table.read().drop("request_id")


@job
def republish_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored rows to a topic to backfill a new consumer beyond the broker's retention period."""
    return republish(
        read_weather(spark, data_dir),
        FolderTopic(f"{resolve_output_folder(spark, output_dir)}/topic"),
    )
