"""Main ingestion job: parse the topic's messages and append them to a table.

The stream is a stateless projection with no shuffle or Python UDFs, so it scales with the number of
input partitions.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from skyledger.functions.clock import epoch_date
from skyledger.functions.text import decode_utf8
from skyledger.jobs import job
from skyledger.observations import OBS_DATE, with_obs_date, parse_messages
from skyledger.operators.json_keys import normalize_keys
from skyledger.operators.parsing import parse_json
from skyledger.operators.records import conform_to_schema
from skyledger.schema import (
    ENVELOPE_SCHEMA,
    EPOCH,
    INT,
    NAME,
    POSITION_KEY,
    WEATHER_SCHEMA,
    struct_of,
)
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.datasets import stream_messages
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import (
    CheckpointMismatchError,
    StreamRun,
    drain_into_table,
    start_batches,
)
from skyledger.workspace import resolve_output_folder

Table = VersionedTable | CatalogTable

# The weather schema plus lineage columns: the source message's position and producer timestamp.
TRACED_SCHEMA = StructType(
    [
        *(ENVELOPE_SCHEMA[name] for name in POSITION_KEY),
        *struct_of(event_time=TimestampType()),
        *WEATHER_SCHEMA,
    ]
)

# Formats that Spark writes with its built-in streaming file sink.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


def start_ingest(
    messages: DataFrame,
    table: Table,
    run: StreamRun,
    payload_schema: StructType = WEATHER_SCHEMA,
    table_schema: StructType | None = None,
) -> StreamingQuery:
    """Append one row per message, including malformed, late and duplicate ones, creating the table if needed.

    A new table uses ``table_schema``, which defaults to ``payload_schema``. Columns are populated by name from
    the payload, the columns of ``messages``, ``event_time`` and ``obs_date``; any others are null.
    """
    parsed_df = parse_messages(messages, payload_schema).withColumn(
        "event_time", F.col("record_time")
    )
    return _start_date_partitioned_append(
        parsed_df, table, run, table_schema or payload_schema
    )


def _start_date_partitioned_append(
    df: DataFrame, table: Table, run: StreamRun, schema: StructType
) -> StreamingQuery:
    """Create the table if needed and start appending, adding ``obs_date`` when the epoch column is present.

    A new ``VersionedTable`` is then partitioned by ``obs_date``; a catalog table follows its ``partitioned_by``.
    """
    if EPOCH not in df.columns:
        return start_append(df, table.create_if_absent(schema), run)
    schema_with_date = StructType([*schema, with_obs_date(df).schema[OBS_DATE]])
    if isinstance(table, VersionedTable):
        table.create_if_absent(schema_with_date, OBS_DATE)
    else:
        table.create_if_absent(
            schema_with_date if OBS_DATE in table.partitioned_by else schema
        )
    return start_append(with_obs_date(df), table, run)


def start_append(df: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Append a stream to an existing table, committing each batch atomically."""
    if isinstance(table, VersionedTable):
        return start_batches(
            conform_to_schema(df, table.marker().schema), [table], table.append, run
        )
    existing_df = table.read()
    _validate_catalog_checkpoint(table, not existing_df.isEmpty(), run)
    writer = run.writer(conform_to_schema(df, existing_df.schema)).format(
        table.provider
    )
    if table.provider in FILE_FORMATS:
        writer = writer.partitionBy(*table.partitioned_by)
    return writer.toTable(table.name)


def _validate_catalog_checkpoint(
    table: CatalogTable, has_rows: bool, run: StreamRun
) -> None:
    if run.take_over:
        return
    # The first Kafka batch is empty when the stream starts from the latest offsets.
    expects_rows = run.last_finished_batch(table.spark) >= (
        0 if table.provider in FILE_FORMATS else 1
    )
    if expects_rows and not has_rows:
        raise CheckpointMismatchError(
            f"{run.checkpoint} has finished batches, but {table.name} is empty."
        )
    # The file sink would skip a new checkpoint's batches as already committed, or hide rows it did not write.
    if (
        has_rows
        and table.provider in FILE_FORMATS
        and run.stream_id(table.spark) is None
    ):
        raise CheckpointMismatchError(
            f"{table.name} holds rows that did not come from {run.checkpoint}."
        )


def start_normalized_ingest(
    messages: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Ingest messages after normalizing hyphens and case in payload keys so they match the schema."""
    normalized_df = normalize_keys(
        messages,
        decode_utf8("msg_value"),
        into="payload",
        usual_keys=WEATHER_SCHEMA.names,
    )
    parsed_df = parse_json(normalized_df, "payload", WEATHER_SCHEMA).withColumn(
        "event_time", F.col("record_time")
    )
    return _start_date_partitioned_append(
        parsed_df,
        table,
        run,
        StructType([*TRACED_SCHEMA, *struct_of(renamed_keys=INT)]),
    )


@job
def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into a table and return the stored rows."""
    return drain_into_table(
        spark, output_dir, partial(start_ingest, stream_messages(spark, data_dir))
    ).drop(OBS_DATE)


@job
def archive_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw messages for replay, partitioned by date, and return their timestamps and decoded payloads."""

    def start_query(table: VersionedTable, run: StreamRun) -> StreamingQuery:
        raw_df = stream_messages(spark, data_dir).withColumn(
            "record_date", epoch_date(F.unix_seconds("record_time"))
        )
        return start_append(
            raw_df, table.create_if_absent(raw_df.schema, "record_date"), run
        )

    return drain_into_table(spark, output_dir, start_query).select(
        *POSITION_KEY,
        F.col("record_time").alias("event_time"),
        decode_utf8("msg_value").alias("payload"),
    )


@job
def ingest_normalized_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic with normalized payload keys and return the recovered fields."""
    stored_df = drain_into_table(
        spark,
        output_dir,
        partial(start_normalized_ingest, stream_messages(spark, data_dir)),
    )
    recovered_columns = (
        "current_uv",
        "current_air_quality_us_epa_index",
        "current_air_quality_gb_defra_index",
    )
    return stored_df.select(
        *POSITION_KEY, "renamed_keys", NAME, EPOCH, *recovered_columns
    )


@job
def ingest_broker_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    table: CatalogTable | None = None,
) -> DataFrame:
    """Ingest a topic into a catalog table and return the stored rows.

    In production, pass a ``KafkaTopic`` and a table from a ``BranchCatalog``. By default, the job reads
    archived messages and writes to a Parquet table in the session catalog.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = StreamRun(f"{folder}/checkpoint")
    messages = (
        topic.read_stream(spark, run.checkpoint)
        if topic
        else stream_messages(spark, data_dir)
    )
    table = table or CatalogTable(
        spark, f"weather_{uuid4().hex}", "parquet", f"{folder}/table"
    )
    start_ingest(messages, table, run).awaitTermination()
    return table.read()
