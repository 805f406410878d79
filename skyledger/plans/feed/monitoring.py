"""Monitoring metrics for weather API requests and topic deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.functions.numbers import floor_to, saturating_subtract
from skyledger.jobs import job
from skyledger.observations import parse_messages
from skyledger.operators.ranking import percentile_position, values_at_positions
from skyledger.operators.runs import RunSpec
from skyledger.schema import EPOCH, weather_fields
from skyledger.sources.datasets import read_messages, read_table
from skyledger.workspace import materialize


def summarize_deliveries(receipts: DataFrame) -> DataFrame:
    """Aggregate send counts, offset and time ranges, and unreported offsets by topic, partition and error.

    Duplicate receipts are counted once. Both large shuffles include the receipt ID or offset in their key,
    so a hot partition or a frequent error does not cause skew.
    """
    group_keys = ["topic", "msg_partition", "failure"]
    deduplicated = receipts.select(
        "receipt_id", *group_keys, "msg_offset", "reported_at"
    ).distinct()
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return deduplicated.groupBy(*group_keys).agg(
        F.count("*").alias("send_count"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count_distinct("msg_offset")).alias(
            "unreported_offsets"
        ),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    )


def failure_streaks(responses: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find streaks of at least ``min_calls`` consecutive failed calls per location, with their recovery times."""
    calls = responses.select(
        "location_id",
        F.unix_micros("fetched_at").alias("at"),
        (~F.col("http_status").eqNullSafe(200)).alias("failed"),
        F.col("http_status").isNull().cast("long").alias("unanswered_count"),
        F.struct("fetched_at", "request_id").alias("first_call"),
    )
    streaks = RunSpec(
        ["location_id"],
        same=["failed"],
        measures={"unanswered_count": F.sum, "first_call": F.min},
        tie_breaker="first_call",
        slice_length=None,
    ).find(calls, "at", keep=F.col("failed") & (F.col("length") >= min_calls))
    return streaks.select(
        "location_id",
        F.col("first_call.request_id").alias("first_request_id"),
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        F.col("length").alias("call_count"),
        "unanswered_count",
        F.timestamp_micros("next_start").alias("recovered_at"),
    )


def lag_by_hour(messages: DataFrame, late_threshold: int = HOUR) -> DataFrame:
    """Summarize the lag from observation time to record time per hour of record time, with exact percentiles."""
    record_epoch = F.unix_seconds("record_time")
    lag_counts = materialize(
        parse_messages(messages, weather_fields(EPOCH))
        .filter(F.col(EPOCH).isNotNull())
        .groupBy(
            floor_to(record_epoch, HOUR).alias("hour_epoch"),
            saturating_subtract(record_epoch, EPOCH).alias("lag"),
        )
        .agg(F.count("*").alias("messages"))
    )
    positions = {"p50_lag": percentile_position(50), "p95_lag": percentile_position(95)}
    tail_stats = lag_counts.groupBy("hour_epoch").agg(
        F.max("lag").alias("max_lag"),
        F.sum(
            F.when(F.col("lag") > late_threshold, F.col("messages")).otherwise(0)
        ).alias("late_count"),
    )
    percentiles = values_at_positions(
        lag_counts, ["hour_epoch"], "lag", "messages", positions
    )
    return percentiles.withColumnRenamed("size", "message_count").join(
        tail_stats, "hour_epoch"
    )


def service_health(responses: DataFrame) -> DataFrame:
    """Compute HTTP error counts, unanswered call counts and exact latency percentiles per poll round."""
    status = F.col("http_status")
    latency_counts = materialize(
        responses.groupBy("poll_round", "elapsed_ms").agg(
            F.count("*").alias("calls"),
            F.count_if(status != 200).alias("refused"),
            F.count_if(status.isNull()).alias("unanswered"),
        )
    )
    failures = latency_counts.groupBy("poll_round").agg(
        F.sum("refused").alias("refused_count"),
        F.sum("unanswered").alias("unanswered_count"),
    )
    positions = {
        f"p{percent}_ms": percentile_position(percent) for percent in (50, 95, 99)
    }
    percentiles = values_at_positions(
        latency_counts, ["poll_round"], "elapsed_ms", "calls", positions
    )
    return percentiles.withColumnRenamed("size", "call_count").join(
        failures, "poll_round"
    )


@job
def service_health_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API latency and failure counts for each poll round."""
    return service_health(read_table(spark, data_dir, "api_responses"))


@job
def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries per partition and failed sends per error."""
    return summarize_deliveries(read_table(spark, data_dir, "delivery_receipts"))


@job
def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with three or more consecutive failed API calls."""
    return failure_streaks(read_table(spark, data_dir, "api_responses"))


@job
def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag between observation time and arrival on the topic."""
    return lag_by_hour(read_messages(spark, data_dir))
