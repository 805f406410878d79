"""Streaming reconciliation of producer delivery receipts with topic messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import MICROS, MINUTE
from skyledger.jobs import job
from skyledger.operators.joins import union_all
from skyledger.schema import POSITION_KEY
from skyledger.sources.datasets import stream_messages, stream_table
from skyledger.sources.tables import VersionedTable
from skyledger.streaming.runner import (
    StreamRun,
    get_latest_revisions,
    drain_into_table,
    start_upserts,
)


def start_receipt_matching(
    messages: DataFrame,
    receipts: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    slow_threshold_seconds: int = MINUTE,
) -> StreamingQuery:
    """Start a query that upserts the delivery status of each log position seen in either stream.

    A stream-stream join emits an unmatched row only after the watermark has passed. This query unions and
    aggregates the streams instead, so a position appears in ``get_latest_revisions`` immediately as ``missing``
    or ``unreceipted``, and is updated to ``confirmed`` or ``slow`` when the matching record arrives.
    """
    successful_receipts = receipts.filter(F.col("failure").isNull()).dropna(
        subset=list(POSITION_KEY)
    )
    events = union_all(
        [
            messages.select(*POSITION_KEY, "record_time"),
            successful_receipts.select(*POSITION_KEY, "receipt_id", "reported_at"),
        ]
    )
    receipt = F.when(
        F.col("receipt_id").isNotNull(), F.struct("reported_at", "receipt_id")
    )
    delay_micros = F.unix_micros("reported_at") - F.unix_micros("record_time")
    status = (
        F.when(F.col("record_time").isNull(), "missing")
        .when(F.col("receipt_id").isNull(), "unreceipted")
        .when(delay_micros > slow_threshold_seconds * MICROS, "slow")
        .otherwise("confirmed")
    )
    matches = (
        events.groupBy(*POSITION_KEY)
        .agg(F.max("record_time").alias("record_time"), F.min(receipt).alias("receipt"))
        .select(
            *POSITION_KEY, "record_time", "receipt.receipt_id", "receipt.reported_at"
        )
    )
    return start_upserts(matches.withColumn("status", status), POSITION_KEY, table, run)


@job
def stream_match_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile delivery receipts with the topic to find lost, slow and unconfirmed messages."""
    streams = stream_messages(spark, data_dir), stream_table(
        spark, data_dir, "delivery_receipts"
    )
    return get_latest_revisions(
        drain_into_table(spark, output_dir, partial(start_receipt_matching, *streams)),
        POSITION_KEY,
    )
