"""Flatten nested API responses and publish them to a topic as timestamped messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import format_utc_timestamp
from skyledger.functions.documents import flatten_json
from skyledger.jobs import job
from skyledger.operators.flatten import flatten_structs
from skyledger.operators.joins import union_all
from skyledger.operators.parsing import parse_json
from skyledger.operators.records import conform_to_schema
from skyledger.schema import (
    BIGINT,
    DOCUMENT_SCHEMA,
    INT,
    POSITION_KEY,
    TIMESTAMP_COLUMN,
    STRING,
    struct_of,
)
from skyledger.sources.datasets import SCHEMAS, read_responses, read_table
from skyledger.sources.service import RecordedService, WeatherService
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import FolderTopic, Sender, Topic, ensure_delivered
from skyledger.workspace import resolve_output_folder

# Message metadata stored on every receipt, whether or not the send succeeded.
_SEND_METADATA_SCHEMA = struct_of(
    poll_round=INT, location_id=BIGINT, request_id=BIGINT, field_count=INT, stamp=STRING
)
RECEIPT_SCHEMA = StructType([*SCHEMAS["delivery_receipts"], *_SEND_METADATA_SCHEMA])


def response_messages(responses: DataFrame) -> DataFrame:
    """Build one message per response, regardless of status, from the flattened body and the fetch timestamp.

    No schema is assumed for the body, so new API fields pass through to the topic. A body that is not a single
    JSON object becomes the JSON literal ``null``, which lets consumers count failed fetches.
    """
    flat_body = flatten_json(
        "body", overrides={TIMESTAMP_COLUMN: format_utc_timestamp("fetched_at")}
    )
    flattened = conform_to_schema(responses, SCHEMAS["api_responses"]).withColumn(
        "flat", flat_body
    )
    return flattened.select(
        "poll_round",
        "location_id",
        "request_id",
        "fetched_at",
        "flat.field_count",
        F.when(F.col("flat.field_count") > 0, format_utc_timestamp("fetched_at")).alias(
            "stamp"
        ),
        F.col("flat.text").cast("binary").alias("msg_value"),
    )


def to_receipts(send_results: DataFrame) -> DataFrame:
    """Convert send results to receipts keyed by request ID, falling back to a hash of poll round and location."""
    receipt_id = F.coalesce("request_id", F.xxhash64("poll_round", "location_id"))
    return send_results.withColumns(
        {"receipt_id": receipt_id, "reported_at": F.current_timestamp()}
    )


def publish_responses(
    responses: DataFrame, topic: Sender, receipts: VersionedTable | None = None
) -> DataFrame:
    """Publish the responses and return each message's envelope with its ``request_id``.

    If given, ``receipts`` gets one row per response with its topic position or send error. Send failures are
    raised after the receipts have been written.
    """
    send_results = topic.publish(response_messages(responses))
    if receipts:
        receipts.create_if_absent(RECEIPT_SCHEMA).append(to_receipts(send_results))
    return ensure_delivered(send_results)


def publish_new_responses(
    responses: DataFrame, topic: Sender, receipts: VersionedTable
) -> DataFrame:
    """Call ``publish_responses`` on the responses that have no successful delivery in ``receipts``."""
    if receipts.exists():
        responses = responses.join(
            receipts.read().filter(F.col("failure").isNull()), "request_id", "anti"
        )
    return publish_responses(responses, topic, receipts)


def with_payloads(receipts: DataFrame, topic: Topic) -> DataFrame:
    """Join each receipt to the ``payload`` at its topic position. Failed sends get a null payload."""
    payloads = topic.read(receipts.sparkSession).select(
        *POSITION_KEY, F.col("msg_value").cast("string").alias("payload")
    )
    is_failed = F.col("failure").isNotNull()
    return union_all(
        [
            receipts.filter(~is_failed).join(payloads, list(POSITION_KEY), "left"),
            receipts.filter(is_failed),
        ]
    )


def flatten_responses(
    responses: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Replace each response's ``body`` with one typed column per leaf field of ``schema``."""
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return flatten_structs(
        parse_json(responses, "body", schema).drop("body"), keep=passthrough_columns
    )


@job
def fetch_locations(
    spark: SparkSession, data_dir: str, service: WeatherService | None = None
) -> DataFrame:
    """Fetch the current weather for every listed location, returning failures as rows.

    If no ``service`` is given, recorded responses are replayed.
    """
    service = service or RecordedService(read_table(spark, data_dir, "api_responses"))
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "failed")
        .when(status == 200, "ok")
        .otherwise("http_error")
    )
    responses = service.fetch(read_table(spark, data_dir, "poll_locations"))
    return responses.select(
        "location_id", "url", outcome.alias("outcome"), "http_status", "body", "failure"
    )


@job
def produce_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each recorded response as a flattened, timestamped message and return the delivered messages."""
    output_path = resolve_output_folder(spark, output_dir)
    topic = FolderTopic(f"{output_path}/topic")
    receipts = VersionedTable(spark, f"{output_path}/receipts")
    publish_new_responses(read_responses(spark, data_dir), topic, receipts)
    delivered = with_payloads(receipts.read().filter(F.col("failure").isNull()), topic)
    return delivered.select("request_id", "topic", "payload", "field_count", "stamp")


@job
def flatten_known_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the recorded replies into typed columns named by their paths."""
    return flatten_responses(
        read_responses(spark, data_dir).select("request_id", "body")
    )
