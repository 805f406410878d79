"""Exactly-once streaming writes to versioned tables.

Each table records the last batch committed from a checkpoint. This makes batch replays after a crash
idempotent and allows a mismatch between a table and a checkpoint to be detected.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.files import Folder
from skyledger.operators.ranking import first_row_per_key
from skyledger.sources.tables import LoadId, VersionedTable
from skyledger.workspace import resolve_output_folder, scratch_scope

REVISION = "revision"

_STREAM_WRITER = "stream "


class CheckpointMismatchError(RuntimeError):
    """Raised when resuming with this checkpoint and table would lose or duplicate rows."""


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Attributes:
        checkpoint: The checkpoint location.
        drain: Stop once all available data is processed. Otherwise run until stopped.
        pause_seconds: The trigger interval, used when ``drain`` is false.
        take_over: Allow a new checkpoint to write to a table last written from another checkpoint. The caller
            is responsible for starting where the previous query stopped.
        fold_every: The number of batches between compactions of a table that stores changes as appended rows.
            Compaction removes superseded rows, which bounds the merge-on-read cost.
    """

    checkpoint: str
    drain: bool = True
    pause_seconds: float = 0
    take_over: bool = False
    fold_every: int = 100

    def folds_after(self, load_id: LoadId) -> bool:
        """Return whether compaction is due after this batch."""
        return (load_id.sequence + 1) % self.fold_every == 0

    def writer(
        self, stream: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger configured."""
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.pause_seconds * 1000)} milliseconds"
        )

    def stream_id(self, spark: SparkSession) -> str | None:
        """Return the query ID from the checkpoint metadata, or None if the checkpoint is unused."""
        folder = Folder(spark, self.checkpoint)
        return (
            json.loads(folder.read_text("metadata"))["id"]
            if folder.exists("metadata")
            else None
        )

    def last_finished_batch(self, spark: SparkSession) -> int:
        """Return the ID of the last batch committed to the checkpoint, or -1 if there is none."""
        commit_files = Folder(spark, self.checkpoint).names("commits")
        return max((int(name) for name in commit_files if name.isdigit()), default=-1)


def start_batches(
    stream: DataFrame,
    tables: Sequence[VersionedTable],
    write_batch: Callable[[DataFrame, LoadId], None],
    run: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query in which ``write_batch`` commits each micro-batch to all ``tables`` under the given load ID."""
    spark = stream.sparkSession
    for table in tables:
        _validate_checkpoint(table, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(f"{_STREAM_WRITER}{run.stream_id(spark)}", batch_id)
        if all(table.marker().includes(load_id) for table in tables):
            # A replayed batch is already committed, but it must still be computed to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(batch_df, load_id)

    return run.writer(stream, output_mode).foreachBatch(process_batch).start()


def start_upserts(
    aggregated_df: DataFrame, keys: Sequence[str], table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a table, creating the table if needed.

    Aggregation state is held in Spark's state store. Each batch appends a new revision of only the updated groups,
    without reading the table. Use ``get_latest_revisions`` to read the current aggregate.
    """
    table.create_if_absent(aggregated_df.withColumn(REVISION, F.lit(0)).schema)

    def write_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        table.append(
            updates_df.withColumn(REVISION, F.lit(table.newest_version() + 1)), load_id
        )
        if run.folds_after(load_id):
            table.replace(
                lambda revisions: first_row_per_key(revisions, keys, [F.desc(REVISION)])
            )

    return start_batches(aggregated_df, [table], write_batch, run, "update")


def get_latest_revisions(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision of each key in a table written by ``start_upserts``."""
    return first_row_per_key(revisions, keys, [F.desc(REVISION)]).drop(REVISION)


def drain_into_table(
    spark: SparkSession,
    output_dir: str | None,
    start_query: Callable[[VersionedTable, StreamRun], StreamingQuery],
) -> DataFrame:
    """Process all available data and return the table's contents. The table and checkpoint share one folder."""
    folder = resolve_output_folder(spark, output_dir)
    table = VersionedTable(spark, f"{folder}/table")
    start_query(table, StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return table.read()


def _validate_checkpoint(table: VersionedTable, run: StreamRun) -> None:
    """Check that the table is in sync with the checkpoint, or one batch ahead of it after a crash."""
    last_batch_by_writer = {
        name: batch_id
        for name, batch_id in table.marker().last_loads.items()
        if name.startswith(_STREAM_WRITER)
    }
    writer = f"{_STREAM_WRITER}{run.stream_id(table.spark)}"
    if (
        last_batch_by_writer
        and writer != list(last_batch_by_writer)[-1]
        and not run.take_over
    ):
        raise CheckpointMismatchError(
            f"{table.path} was last fed from another checkpoint than {run.checkpoint}."
        )
    table_batch_id = last_batch_by_writer.get(writer, -1)
    checkpoint_batch_id = run.last_finished_batch(table.spark)
    if table_batch_id not in (checkpoint_batch_id, checkpoint_batch_id + 1):
        raise CheckpointMismatchError(
            f"{run.checkpoint} has finished {checkpoint_batch_id + 1} batches, but {table.path} holds {table_batch_id + 1} of them."
        )
