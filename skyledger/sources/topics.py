"""Kafka topics and a Parquet-backed substitute. Both expose the same envelope schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Literal, Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.errors import SPARK_ERRORS, error_summary
from skyledger.files import Folder
from skyledger.functions.numbers import floor_div
from skyledger.operators.joins import union_all
from skyledger.operators.ranking import first_row_per_key
from skyledger.schema import ENVELOPE_SCHEMA
from skyledger.sources.datasets import stream_parquet
from skyledger.sources.tables import LoadId, VersionedTable
from skyledger.workspace import materialize, scratch_folder

DEFAULT_TOPIC = "weather"

Start = Literal["earliest", "latest"] | Mapping[int, int]
"""Starting position for a stream's first run: earliest, latest, or an explicit offset per partition."""

# Producer settings: wait for all replicas, retry, and send small batches promptly.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.request.timeout.ms": "60000",
    "kafka.linger.ms": "100",
    "kafka.batch.size": "16384",
}

# Maps Spark's Kafka source column names to envelope column names.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "record_time",
    "timestampType": "record_time_type",
}

# Limits the micro-batch size when catching up on a backlog.
_MESSAGES_PER_CORE = 1_000_000

# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33

# Broadcast threshold for the starting offsets table, which has one row per partition.
_MAX_BROADCAST_PARTITIONS = 100_000


class Sender(Protocol):
    """Interface for publishing messages."""

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish each ``msg_value`` without a key and return every message with its envelope or ``failure``."""


class Topic(Sender, Protocol):
    """A log of messages with the columns of ``ENVELOPE_SCHEMA``."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch."""

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only to the first run with this ``checkpoint``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def source_options(self, start: Start | str = "earliest") -> dict[str, str]:
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offsets,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_envelopes(self._load(spark, spark.read))

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        batch_size = _MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return _to_envelopes(
            self._load(spark, spark.readStream, start, maxOffsetsPerTrigger=batch_size)
        )

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish messages, then read them back to confirm delivery.

        Spark's Kafka sink reports neither offsets nor per-message failures, so each message is matched by a
        correlation header. The read starts at the end offsets captured just before the write.
        """
        spark = messages.sparkSession
        header_key = f"sent-{uuid4().hex}"
        indexed_df = materialize(
            messages.withColumn("_send", F.monotonically_increasing_id().cast("string"))
        )
        header = F.struct(
            F.lit(header_key).alias("key"), F.col("_send").cast("binary").alias("value")
        )
        records = indexed_df.select(
            F.col("msg_value").alias("value"), F.array(header).alias("headers")
        )
        try:
            start_offsets = self._end_offsets(spark)
        except SPARK_ERRORS as error:
            return _mark_undelivered(indexed_df.drop("_send"), error_summary(error))
        failure = "not found on the topic after sending"
        try:
            records.write.format(self.connector).options(**self.sink_options()).mode(
                "append"
            ).save()
        except SPARK_ERRORS as error:
            failure = error_summary(error)
        recent_df = self._load(spark, spark.read, start_offsets, includeHeaders=True)
        send_id = F.get(F.filter("headers", lambda item: item["key"] == header_key), 0)[
            "value"
        ].cast("string")
        delivered_df = _to_envelopes(
            recent_df.withColumn("_send", send_id).dropna(subset="_send"), "_send"
        ).drop("msg_value")
        results_df = indexed_df.join(
            first_row_per_key(delivered_df, ["_send"], ["msg_partition", "msg_offset"]),
            "_send",
            "left",
        )
        return materialize(
            results_df.withColumn(
                "failure", F.when(F.col("msg_offset").isNull(), failure)
            ).drop("_send")
        )

    def _end_offsets(self, spark: SparkSession) -> str:
        """Return the current end offsets as JSON. The connector exposes them only through a streaming query."""
        writer = self._load(spark, spark.readStream, "latest").writeStream.trigger(
            availableNow=True
        )
        query = writer.start(format="noop", checkpointLocation=scratch_folder(spark))
        query.awaitTermination()
        return json.dumps(
            json.loads(query.lastProgress.json)["sources"][0]["endOffset"]
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start: Start | str = "earliest",
        **extra_options: object,
    ) -> DataFrame:
        """Load raw Kafka records. ``minPartitions`` lets Spark split a large partition across tasks."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **extra_options,
            **self.source_options(start),
        }
        return reader.format(self.connector).options(**options).load()


def _to_envelopes(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.withColumnsRenamed(_KAFKA_COLUMNS).select(
        *ENVELOPE_SCHEMA.names, *extra_columns
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or when no broker is available.

    Reads return every message under ``path``. Concurrent publishers are not supported.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 256
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return (
            spark.read.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        Folder(spark, self.path).create()
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        messages = stream_parquet(
            spark,
            self.path,
            ENVELOPE_SCHEMA,
            recursiveFileLookup=True,
            **rate_limit_options,
        )
        start_offsets = self._first_offsets(spark, checkpoint, start)
        if start_offsets is None:
            return messages
        is_in_range = F.col("first_offset").isNull() | (
            F.col("msg_offset") >= F.col("first_offset")
        )
        if start_offsets.count() <= _MAX_BROADCAST_PARTITIONS:
            start_offsets = F.broadcast(start_offsets)
        joined_df = messages.join(start_offsets, ["topic", "msg_partition"], "left")
        return joined_df.filter(is_in_range).select(*ENVELOPE_SCHEMA.names)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish messages atomically, assigning each a partition and offset.

        Like Kafka's sticky partitioner for keyless records, each task writes to one partition, avoiding a shuffle.
        Offsets continue from each partition's end offset, with gaps between tasks that share a partition.
        """
        spark = messages.sparkSession
        task_id = F.spark_partition_id()
        partition = F.pmod(task_id, F.lit(self.partitions))
        row_in_task = F.pmod(F.monotonically_increasing_id(), F.lit(_ROWS_PER_TASK))
        try:
            end_offsets = self._noted_ends(spark) or self._ends_with(
                self.read(spark), [0] * self.partitions
            )
            end_offset = F.expr(
                f"array({', '.join(f'{offset}L' for offset in end_offsets)})"
            )[partition]
            envelope = {
                "msg_offset": end_offset
                + floor_div(task_id, self.partitions) * _ROWS_PER_TASK
                + row_in_task,
                "msg_partition": partition,
                "topic": F.lit(self.name),
                "msg_key": F.lit(None).cast("binary"),
                "record_time": F.current_timestamp(),
                "record_time_type": F.lit(0),
            }
            delivered_df = self.append(messages.withColumns(envelope))
        except SPARK_ERRORS as error:
            return _mark_undelivered(messages, error_summary(error))
        cache_dir, filename = self._note(spark)
        cache_dir.add_text(
            filename, json.dumps(self._ends_with(delivered_df, end_offsets))
        )
        return delivered_df.withColumn("failure", F.lit(None).cast("string"))

    def append(self, envelopes: DataFrame) -> DataFrame:
        """Append messages with existing partitions and offsets (e.g. when mirroring a topic) and read them back."""
        segment_path = f"{self.path}/segment-{uuid4().hex}"
        envelopes.write.parquet(segment_path)
        return envelopes.sparkSession.read.schema(envelopes.schema).parquet(
            segment_path
        )

    def _note(self, spark: SparkSession) -> tuple[Folder, str]:
        """Return the end offset cache's folder and filename, keyed by this topic and its current file listing."""
        files = [
            name
            for name in Folder(spark, self.path).names()
            if not name.startswith("_")
        ]
        return (
            Folder(spark, f"{self.path}/_ends"),
            f"_{sha256(repr((self, files)).encode()).hexdigest()}.json",
        )

    def _noted_ends(self, spark: SparkSession) -> list[int] | None:
        cache_dir, filename = self._note(spark)
        return (
            json.loads(cache_dir.read_text(filename))
            if cache_dir.exists(filename)
            else None
        )

    def _ends_with(self, messages: DataFrame, end_offsets: list[int]) -> list[int]:
        is_in_topic = (F.col("topic") == self.name) & F.col("msg_partition").between(
            0, self.partitions - 1
        )
        new_offsets = dict(
            _end_offsets(messages.filter(is_in_topic)).drop("topic").collect()
        )
        return [
            new_offsets.get(partition, end_offset)
            for partition, end_offset in enumerate(end_offsets)
        ]

    def _first_offsets(
        self, spark: SparkSession, checkpoint: str, start: Start
    ) -> DataFrame | None:
        """Return the starting offsets, saved with the checkpoint on the first run, or None for earliest."""
        offsets_table = VersionedTable(spark, f"{checkpoint}/start_position")
        if start != "earliest" and not Folder(spark, checkpoint).exists("metadata"):
            offsets = self._resolve(spark, start)
            offsets_table.create_if_absent(offsets.schema).append(
                offsets, LoadId("first run")
            )
        return offsets_table.read() if offsets_table.exists() else None

    def _resolve(self, spark: SparkSession, start: Start) -> DataFrame:
        if start == "latest":
            return _end_offsets(self.read(spark))
        if isinstance(start, str):
            raise ValueError(
                f"A stream starts at 'earliest', 'latest' or given offsets, not at {start!r}."
            )
        offset_columns = {
            "msg_partition": pa.array(list(start), pa.int32()),
            "first_offset": pa.array(list(start.values()), pa.int64()),
        }
        return spark.createDataFrame(pa.table(offset_columns)).withColumn(
            "topic", F.lit(self.name)
        )


@dataclass(frozen=True)
class SimulatedOutage:
    """Stands in for a broker that is away for some sends, to rehearse a failure with recorded replies."""

    sender: Sender
    refuses: Column
    failure: str = "broker unavailable"

    def publish(self, messages: DataFrame) -> DataFrame:
        is_rejected = self.refuses.eqNullSafe(True)
        results_df = self.sender.publish(messages.filter(~is_rejected))
        return union_all(
            [results_df, _mark_undelivered(messages.filter(is_rejected), self.failure)]
        )


def ensure_delivered(results_df: DataFrame) -> DataFrame:
    """Raise on the first failure in the results of ``publish``; otherwise return them unchanged."""
    results_df.filter(F.col("failure").isNotNull()).select(
        F.raise_error(F.col("failure"))
    ).take(1)
    return results_df


def _mark_undelivered(messages: DataFrame, failure: str) -> DataFrame:
    null_envelope = {
        f.name: F.lit(None).cast(f.dataType)
        for f in ENVELOPE_SCHEMA
        if f.name != "msg_value"
    }
    return messages.withColumns(null_envelope | {"failure": F.lit(failure)})


def _end_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "msg_partition").agg(
        (F.max("msg_offset") + 1).alias("first_offset")
    )


def open_topic(address: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, or a ``FolderTopic`` for any other address."""
    if address.startswith("kafka://"):
        return KafkaTopic(address.removeprefix("kafka://"), name)
    return FolderTopic(address, name)
