"""Streaming aggregations of the feed, upserted after every micro-batch.

Late rows are included by default. Rows are partially aggregated within each task before the shuffle, and
each batch writes only the groups it updates. Read each table through ``get_latest_revisions`` with its keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import HOUR, epoch_date, is_iana_zone, local_epoch
from skyledger.functions.numbers import floor_div, is_finite
from skyledger.functions.peaks import peak_candidate, peak_time, peak_value
from skyledger.jobs import job
from skyledger.observations import is_identified, parse_messages
from skyledger.schema import (
    COUNTRY,
    EPOCH,
    GUST,
    NAME,
    REGION,
    TEMP,
    TIME_ZONE,
    weather_fields,
)
from skyledger.sources.datasets import stream_messages, stream_table
from skyledger.sources.tables import VersionedTable
from skyledger.streaming.runner import (
    StreamRun,
    get_latest_revisions,
    drain_into_table,
    start_upserts,
)

AVERAGE_KEYS = (COUNTRY, "window_end")
GUST_KEYS = (COUNTRY, REGION, "local_date")
HEALTH_KEYS = ("window_start",)


def start_sliding_average(
    messages: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    steps_per_window: int = 24,
    step: int = HOUR,
) -> StreamingQuery:
    """Upsert each country's mean temperature over windows that slide by ``step``.

    Windows whose end would overflow a bigint are dropped.
    """
    first_step = floor_div(EPOCH, step) + 1
    averages_df = (
        parse_messages(messages, weather_fields(COUNTRY, EPOCH, TEMP))
        .filter(is_finite(TEMP))
        .withColumn(
            "steps",
            F.explode(F.sequence(first_step, first_step + steps_per_window - 1)),
        )
        .withColumn("window_end", F.try_multiply("steps", F.lit(step)))
        .filter(F.col("window_end").isNotNull())
        .groupBy(*AVERAGE_KEYS)
        .agg(F.count("*").alias("message_count"), F.avg(TEMP).alias("avg_temp_c"))
    )
    return start_upserts(averages_df, AVERAGE_KEYS, table, run)


def start_daily_max_gust(
    weather: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each region's maximum gust per local calendar day, with the time of its first occurrence."""
    peak = F.max(peak_candidate(GUST, EPOCH))
    daily_df = (
        weather.filter(
            is_finite(GUST) & F.col(EPOCH).isNotNull() & is_iana_zone(TIME_ZONE)
        )
        .groupBy(COUNTRY, REGION, epoch_date(local_epoch(EPOCH, TIME_ZONE)))
        .agg(peak_value(peak), peak_time(peak), F.count("*"))
    )
    return start_upserts(
        daily_df.toDF(*GUST_KEYS, "max_gust_kph", "peak_epoch", "row_count"),
        GUST_KEYS,
        table,
        run,
    )


def start_feed_health(
    messages: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    window: str = "10 minutes",
    alert_percent: int = 20,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Upsert message volume per record-time window, flagging windows with too many invalid messages.

    State is only a few counters per window, so a handful of shuffle partitions is enough at any volume.
    ``max_lateness`` sets a watermark that evicts old window state, at the cost of dropping later arrivals.
    """
    if max_lateness:
        messages = messages.withWatermark("record_time", max_lateness)
    health_df = (
        parse_messages(messages, weather_fields(NAME, EPOCH))
        .groupBy(F.window("record_time", window))
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
                "payload_bytes"
            ),
            F.count_if(~is_identified()).alias("bad_count"),
        )
        .select(
            F.unix_seconds("window.start").alias("window_start"),
            "message_count",
            "payload_bytes",
            "bad_count",
        )
        .withColumn(
            "alert", F.col("bad_count") * 100 > F.col("message_count") * alert_percent
        )
    )
    return start_upserts(health_df, HEALTH_KEYS, table, run)


@job
def stream_avg_temp_by_country_24h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the average temperature by country over a 24-hour window that slides hourly."""
    start_query = partial(start_sliding_average, stream_messages(spark, data_dir))
    return get_latest_revisions(
        drain_into_table(spark, output_dir, start_query), AVERAGE_KEYS
    )


@job
def stream_daily_max_gust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weather table and maintain each region's maximum gust per local day."""
    weather_table = VersionedTable(spark, f"{data_dir}/weather")
    weather = (
        weather_table.read_stream()
        if weather_table.exists()
        else stream_table(spark, data_dir, "weather")
    )
    return get_latest_revisions(
        drain_into_table(spark, output_dir, partial(start_daily_max_gust, weather)),
        GUST_KEYS,
    )


@job
def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the topic's volume and invalid message rate in ten-minute windows."""
    start_query = partial(start_feed_health, stream_messages(spark, data_dir))
    return get_latest_revisions(
        drain_into_table(spark, output_dir, start_query), HEALTH_KEYS
    )
