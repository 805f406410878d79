"""Readers for a feed archive: a directory storing each table as ``NAME.parquet`` or the versioned table ``NAME``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType, TimestampType

from skyledger.files import Folder
from skyledger.operators.records import conform_to_schema
from skyledger.operators.sizing import max_partition_bytes
from skyledger.schema import (
    BIGINT,
    DOUBLE,
    ENVELOPE_SCHEMA,
    INT,
    STRING,
    WEATHER_SCHEMA,
    struct_of,
)
from skyledger.session import rebind_to_session, fork_session
from skyledger.sources.tables import VersionedTable

_TIMESTAMP_TYPE = TimestampType()
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_SMALL_SPLIT_BYTES = 16 * 1024 * 1024

# Explicit schemas avoid a schema inference job on each read, and streaming reads require them.
SCHEMAS = {
    "weather": WEATHER_SCHEMA,
    "weather_messages": ENVELOPE_SCHEMA,
    "delivery_receipts": struct_of(
        receipt_id=BIGINT,
        reported_at=_TIMESTAMP_TYPE,
        topic=STRING,
        msg_partition=INT,
        msg_offset=BIGINT,
        failure=STRING,
    ),
    "poll_locations": struct_of(
        location_id=BIGINT,
        search_text=STRING,
        location_name=STRING,
        location_region=STRING,
        location_country=STRING,
        location_lat=DOUBLE,
        location_lon=DOUBLE,
        location_tz_id=STRING,
    ),
    "api_responses": struct_of(
        request_id=BIGINT,
        location_id=BIGINT,
        poll_round=INT,
        fetched_at=_TIMESTAMP_TYPE,
        elapsed_ms=INT,
        http_status=INT,
        body=STRING,
        failure=STRING,
    ),
    "questions": struct_of(
        question_id=BIGINT, asked_at=_TIMESTAMP_TYPE, question=STRING
    ),
    "model_replies": struct_of(
        call_id=BIGINT,
        replied_at=_TIMESTAMP_TYPE,
        question=STRING,
        http_status=INT,
        stop_reason=STRING,
        blocks=ArrayType(struct_of(block_type=STRING, text=STRING)),
    ),
}

# A file-backed topic stores each message batch in a subdirectory.
_READ_OPTIONS = {"weather_messages": {"recursiveFileLookup": True}}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    table = VersionedTable(spark, f"{data_dir}/{name}")
    if table.exists():
        return conform_to_schema(table.read(), SCHEMAS[name])
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**_READ_OPTIONS.get(name, {}))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return a table's stored schema, which may differ from the declared one."""
    return _read_with_stored_schema(spark, data_dir, name).schema


def _read_with_stored_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    table = VersionedTable(spark, f"{data_dir}/{name}")
    return (
        table.read()
        if table.exists()
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations, one row per poll, with the declared columns followed by any extra columns."""
    df = _read_with_stored_schema(spark, data_dir, "weather")
    extra_fields = [
        field for field in df.schema if field.name.lower() not in WEATHER_SCHEMA.names
    ]
    return conform_to_schema(df, StructType([*WEATHER_SCHEMA, *extra_fields]))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages retained in the topic."""
    return read_table(spark, data_dir, "weather_messages")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's recorded replies."""
    return read_table(spark, data_dir, "api_responses")


def read_with_small_splits(
    read_fn: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Call ``read_fn`` with smaller input splits, for stages that sort or group full rows before a shuffle.

    Each such task holds its split in memory, at roughly 15 times its Parquet size. Spark cannot split a row group,
    so an oversized row group still goes to a single task.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": str(
            min(max_partition_bytes(spark), _SMALL_SPLIT_BYTES)
        )
    }
    return rebind_to_session(spark, read_fn(fork_session(spark, settings), data_dir))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plain Parquet archive table as a stream."""
    return stream_parquet(
        spark,
        f"{data_dir}/{name}.parquet",
        SCHEMAS[name],
        **_READ_OPTIONS.get(name, {}),
    )


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages retained in the topic as a stream."""
    return stream_table(spark, data_dir, "weather_messages")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    A large backlog is split into micro-batches sized to the cluster, which limits reprocessing after a restart.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There are no Parquet files to follow at {path}.")
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    parent, _, name = str(path).rstrip("/").rpartition("/")
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{parent}/{{{name}}}" if parent else path
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
