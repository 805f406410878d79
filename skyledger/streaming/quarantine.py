"""Ingestion that quarantines failed fetches, error responses and malformed payloads for later replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from skyledger.functions.text import decode_utf8
from skyledger.jobs import job
from skyledger.observations import OBS_DATE, with_obs_date
from skyledger.operators.joins import union_all
from skyledger.operators.parsing import parse_json, parse_json_leniently
from skyledger.operators.records import conform_to_schema
from skyledger.schema import (
    CLOUD,
    DOUBLE,
    ENVELOPE_SCHEMA,
    EPOCH,
    HUMIDITY,
    NAME,
    POSITION_KEY,
    TIMESTAMP_COLUMN,
    STRING,
    TEMP,
    WEATHER_SCHEMA,
    struct_of,
)
from skyledger.sources.datasets import stream_messages
from skyledger.sources.tables import LoadId, VersionedTable
from skyledger.streaming.runner import StreamRun, start_batches
from skyledger.workspace import cached, materialize, resolve_output_folder

USABLE_STATUSES = ("ok", "partial")

# The service sends fractional humidity values, which the declared schema rejects.
REPAIRED_SCHEMA = StructType(
    [StructField(HUMIDITY, DOUBLE) if f.name == HUMIDITY else f for f in WEATHER_SCHEMA]
)

_QUARANTINE_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, *struct_of(status=STRING, first_status=STRING)]
)


def classify_messages(
    messages: DataFrame,
    schema: StructType = WEATHER_SCHEMA,
    parse: Callable[..., DataFrame] = parse_json,
) -> DataFrame:
    """Parse messages with ``parse`` and add a ``status`` column.

    Failed fetches are published as JSON null, so they are ``empty``. Error responses match no schema field
    except the timestamp, so they are ``unmatched``. Payloads that are not valid UTF-8 are ``malformed``.
    """
    parsed_df = parse(
        messages,
        decode_utf8("msg_value"),
        schema,
        "status",
        incidental=[TIMESTAMP_COLUMN],
    )
    status = F.col("status")
    is_invalid_utf8 = (status == "empty") & ~F.is_valid_utf8("msg_value")
    return parsed_df.withColumn(
        "status", F.when(is_invalid_utf8, "malformed").otherwise(status)
    )


def start_ingest_with_quarantine(
    messages: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Append usable messages to ``table`` and the rest to ``quarantine``. Non-``ok`` rows retain their raw bytes."""
    classified_df = _prepare_for_storage(
        classify_messages(messages).withColumn("first_status", F.col("status"))
    )
    table.create_if_absent(classified_df.schema, OBS_DATE)
    quarantine.create_if_absent(_QUARANTINE_SCHEMA)
    is_usable = F.col("status").isin(*USABLE_STATUSES)

    def route_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            table.append(batch_df.filter(is_usable), load_id)
            quarantine.append(batch_df.filter(~is_usable), load_id)

    return start_batches(classified_df, [table, quarantine], route_batch, run)


def replay(
    table: VersionedTable, quarantine: VersionedTable, schema: StructType
) -> None:
    """Reparse all non-``ok`` messages leniently with ``schema`` and migrate the table to that schema.

    Recovered messages move to the table, and partial rows are replaced. The table is committed first. After an
    interruption, the next replay skips quarantined messages already in the table, so none are lost or duplicated.
    """
    table_version = table.newest_version()
    quarantine_version = quarantine.newest_version()
    stored_df = table.read(table_version)
    quarantined_df = quarantine.read(quarantine_version)
    is_ok = F.col("status") == "ok"
    is_usable = F.col("status").isin(*USABLE_STATUSES)
    recovered_df = stored_df.filter(~F.col("first_status").isin(*USABLE_STATUSES))
    retry_df = conform_to_schema(
        stored_df.filter(~is_ok), quarantined_df.schema
    ).unionByName(quarantined_df.join(recovered_df, list(POSITION_KEY), "anti"))
    reparsed_df = materialize(
        _prepare_for_storage(
            classify_messages(retry_df.drop("status"), schema, parse_json_leniently)
        )
    )
    repaired_df = conform_to_schema(stored_df.filter(is_ok), reparsed_df.schema).union(
        reparsed_df.filter(is_usable)
    )
    table.publish(table.stage(repaired_df, table_version, reparsed_df.schema))
    quarantine.publish(
        quarantine.stage(reparsed_df.filter(~is_usable), quarantine_version)
    )


def _prepare_for_storage(classified_df: DataFrame) -> DataFrame:
    return with_obs_date(classified_df).withColumn(
        "msg_value", F.when(F.col("status") != "ok", F.col("msg_value"))
    )


def _run_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, VersionedTable]:
    folder = resolve_output_folder(spark, output_dir)
    outputs = {
        name: VersionedTable(spark, f"{folder}/{name}")
        for name in ("table", "quarantine")
    }
    run = StreamRun(f"{folder}/checkpoint")
    start_ingest_with_quarantine(
        stream_messages(spark, data_dir), **outputs, run=run
    ).awaitTermination()
    return outputs


def _union_with_destination(outputs: dict[str, VersionedTable]) -> DataFrame:
    return union_all(
        table.read().withColumn("destination", F.lit(name))
        for name, table in outputs.items()
    )


@job
def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic with a quarantine and return each message's parse status and destination table."""
    stored_df = _union_with_destination(_run_ingest(spark, data_dir, output_dir))
    return stored_df.select(*POSITION_KEY, "status", "destination", NAME, EPOCH)


@job
def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: StructType = REPAIRED_SCHEMA,
) -> DataFrame:
    """Ingest the topic, replay the quarantine with ``schema``, and return each message's initial and final status."""
    outputs = _run_ingest(spark, data_dir, output_dir)
    replay(**outputs, schema=schema)
    fields = (NAME, EPOCH, TEMP, HUMIDITY, CLOUD)
    return _union_with_destination(outputs).select(
        *POSITION_KEY, "first_status", "status", "destination", *fields
    )
