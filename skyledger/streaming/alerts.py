"""Streaming alerts for heavy rain events and temperature anomalies against each place's historical baseline."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import floor_div, is_finite, saturating_add
from skyledger.jobs import job
from skyledger.observations import (
    DEFAULT_AS_OF,
    is_identified,
    parse_messages,
    measurement_series,
)
from skyledger.operators.joins import join_on, lookup_join, select_affected_rows
from skyledger.operators.runs import RunSpec
from skyledger.schema import (
    EPOCH,
    NAME,
    PLACE_KEY,
    POSITION_KEY,
    PRECIP,
    TEMP,
    weather_fields,
)
from skyledger.sources.datasets import read_weather, stream_messages
from skyledger.sources.tables import LoadId, VersionedTable, seed_table
from skyledger.streaming.runner import StreamRun, drain_into_table, start_batches
from skyledger.workspace import cached, materialize, resolve_output_folder


def start_heavy_rain_alerts(
    messages: DataFrame,
    readings: VersionedTable,
    alerts: VersionedTable,
    run: StreamRun,
    threshold_mm: float = 10,
    max_gap: int = HOUR,
) -> StreamingQuery:
    """Maintain one alert per place and run of rain readings above the threshold; see ``current_alerts``.

    A late reading can extend an alert or merge two, so heavy rain readings are stored in a separate table, and each
    alert is written to every day partition within ``max_gap`` of its time range. A batch reads only the places and
    days covered by its own readings and by the alerts stored for them, and appends only the alerts that changed.
    """
    heavy_rain_df = (
        parse_messages(messages, weather_fields(*PLACE_KEY, EPOCH, PRECIP))
        .filter(is_identified() & is_finite(PRECIP) & (F.col(PRECIP) > threshold_mm))
        .select(
            *PLACE_KEY,
            EPOCH,
            F.col(PRECIP).alias("peak_mm"),
            floor_div(EPOCH, DAY).alias("day"),
        )
    )

    def deduplicate_readings(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(*PLACE_KEY, EPOCH, "day").agg(
            F.max("peak_mm").alias("peak_mm"), *extra_aggs
        )

    def get_changed_alerts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("new", F.lit(False)).unionByName(
            new_df.withColumn("new", F.lit(True))
        )
        run_spec = RunSpec(
            PLACE_KEY, max_gap=max_gap, measures={"peak_mm": F.max, "new": F.max}
        )
        runs_df = run_spec.find(
            deduplicate_readings(combined_df, F.max("new").alias("new")),
            EPOCH,
            keep=F.col("new"),
        )
        alias_exprs = (
            "start AS start_epoch",
            "end AS end_epoch",
            "length AS observation_count",
        )
        return runs_df.selectExpr(*PLACE_KEY, *alias_exprs, "peak_mm").withColumn(
            "day", _explode_alert_days(max_gap)
        )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        new_df = materialize(deduplicate_readings(batch_df))
        readings.append(new_df, load_id)
        alert_keys = select_affected_rows(
            alerts.read(), new_df, PLACE_KEY, "day"
        ).select(*PLACE_KEY, _explode_alert_days(0).alias("day"))
        affected_keys = materialize(
            alert_keys.union(new_df.select(*PLACE_KEY, "day")).distinct()
        )
        alerts.append(
            get_changed_alerts(
                select_affected_rows(readings.read(), affected_keys, PLACE_KEY, "day"),
                new_df,
            ),
            load_id,
        )
        if run.folds_after(load_id):
            readings.replace(deduplicate_readings)
            alerts.replace(_drop_superseded_alerts)

    readings.create_if_absent(heavy_rain_df.schema, "day")
    alerts.create_if_absent(
        get_changed_alerts(readings.read(0), readings.read(0)).schema, "day"
    )
    return start_batches(heavy_rain_df, [readings, alerts], write_batch, run)


def current_alerts(stored: DataFrame) -> DataFrame:
    """Return one row per current alert from a table written by ``start_heavy_rain_alerts``."""
    return (
        _drop_superseded_alerts(stored)
        .filter(F.col("day") == floor_div("start_epoch", DAY))
        .drop("day")
    )


def _explode_alert_days(margin_seconds: int) -> Column:
    range_start = saturating_add("start_epoch", -margin_seconds)
    range_end = saturating_add("end_epoch", margin_seconds)
    return F.explode(F.sequence(floor_div(range_start, DAY), floor_div(range_end, DAY)))


def _drop_superseded_alerts(stored: DataFrame) -> DataFrame:
    """Drop alerts contained in another alert's time range. Alerts only grow, so exactly these are superseded."""
    sort_order = [
        "start_epoch",
        *map(F.desc, ("end_epoch", "observation_count", "peak_mm")),
    ]
    preceding_window = (
        Window.partitionBy(*PLACE_KEY, "day")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = F.max("end_epoch").over(preceding_window) >= F.col("end_epoch")
    return (
        stored.withColumn("outdated", is_superseded)
        .filter("outdated IS NOT TRUE")
        .drop("outdated")
    )


def temperature_baselines(
    weather: DataFrame, cutoff_epoch: int, min_observations: int = 24
) -> DataFrame:
    """Return the mean and sample standard deviation of each place's temperatures before ``cutoff_epoch``.

    Places with fewer than ``min_observations`` readings or zero variance are excluded.
    """
    return (
        measurement_series(weather.filter(F.col(EPOCH) < cutoff_epoch), TEMP, "temp_c")
        .groupBy(*PLACE_KEY)
        .agg(
            F.avg("temp_c").alias("baseline_mean_c"),
            F.stddev_samp("temp_c").alias("baseline_sd_c"),
            (
                (F.count("*") >= min_observations) & (F.min("temp_c") < F.max("temp_c"))
            ).alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def start_temperature_anomalies(
    messages: DataFrame,
    baselines: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    z_threshold: float = 3,
) -> StreamingQuery:
    """Append readings more than ``z_threshold`` standard deviations from their place's baseline temperature.

    ``baselines`` is re-evaluated for every batch, so it should be read from a stored table.
    """
    readings = (
        parse_messages(messages, weather_fields(*PLACE_KEY, TEMP))
        .filter(F.col(NAME).isNotNull() & is_finite(TEMP))
        .select(*POSITION_KEY, *PLACE_KEY, TEMP)
    )

    def detect_anomalies(joined_df: DataFrame) -> DataFrame:
        z_score = F.try_divide(F.col(TEMP) - F.col("baseline_mean_c"), "baseline_sd_c")
        return joined_df.withColumn("z_score", z_score).filter(
            F.abs("z_score") > z_threshold
        )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            table.append(
                detect_anomalies(
                    lookup_join(batch_df, baselines, PLACE_KEY, spread_by=POSITION_KEY)
                ),
                load_id,
            )

    table.create_if_absent(
        detect_anomalies(join_on(readings, baselines, PLACE_KEY)).schema
    )
    return start_batches(readings, [table], write_batch, run)


@job
def stream_heavy_rain_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per place and run of rain readings above 10 mm, extending it as readings arrive."""
    folder = resolve_output_folder(spark, output_dir)
    readings = VersionedTable(spark, f"{folder}/readings")
    start_query = partial(
        start_heavy_rain_alerts, stream_messages(spark, data_dir), readings
    )
    return current_alerts(drain_into_table(spark, folder, start_query))


@job
def stream_temperature_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_until: int = DEFAULT_AS_OF - 2 * HOUR,
) -> DataFrame:
    """Flag incoming temperatures that are outliers against the place's historical baseline.

    The baselines are stored on the first run and reused when the job resumes.
    """
    folder = resolve_output_folder(spark, output_dir)
    baselines = seed_table(
        temperature_baselines(read_weather(spark, data_dir), history_until),
        f"{folder}/baselines",
    )
    start_query = partial(
        start_temperature_anomalies, stream_messages(spark, data_dir), baselines.read()
    )
    return drain_into_table(spark, folder, start_query)
