"""Gaps-and-islands analysis per place: observation gaps, stuck sensors, rain episodes and location history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import floor_div, is_finite, saturating_subtract
from skyledger.functions.peaks import peak_candidate, peak_time, peak_value
from skyledger.jobs import job
from skyledger.observations import is_identified, observations, measurement_series
from skyledger.operators.ranking import with_running_total
from skyledger.operators.runs import RunSpec
from skyledger.schema import EPOCH, LAT, LON, PLACE_KEY, PRECIP, TEMP, TIME_ZONE
from skyledger.sources.datasets import read_weather
from skyledger.sources.tables import store
from skyledger.workspace import materialize, resolve_output_folder

_RUN_EXTENT_EXPRS = (
    "start AS start_epoch",
    "end AS end_epoch",
    "length AS observation_count",
)


def find_gaps(weather: DataFrame, max_gap: int = 2 * HOUR) -> DataFrame:
    """Find gaps of more than ``max_gap`` seconds between a place's consecutive observations."""
    epochs = weather.filter(is_identified()).select(*PLACE_KEY, EPOCH).distinct()
    runs = RunSpec(PLACE_KEY, max_gap=max_gap).find(
        epochs, EPOCH, keep=F.col("next_start").isNotNull()
    )
    gaps = runs.selectExpr(*PLACE_KEY, "end AS gap_start", "next_start AS gap_end")
    return gaps.withColumn("gap_seconds", saturating_subtract("gap_end", "gap_start"))


def find_stuck_sensors(
    weather: DataFrame, min_seconds: int = 6 * HOUR, min_observations: int = 6
) -> DataFrame:
    """Find each place's runs of identical temperatures that meet the minimum duration and observation count."""
    is_long_run = (F.col("length") >= min_observations) & (
        saturating_subtract("end", "start") >= min_seconds
    )
    runs = RunSpec(PLACE_KEY, same=["temp_c"]).find(
        measurement_series(weather, TEMP, "temp_c"), EPOCH, keep=is_long_run
    )
    return runs.selectExpr(*PLACE_KEY, *_RUN_EXTENT_EXPRS, "temp_c")


def find_rain_episodes(weather: DataFrame, max_gap: int = 2 * HOUR) -> DataFrame:
    """Find rain episodes per place. An episode ends at a dry observation or a gap over ``max_gap`` seconds."""
    readings = measurement_series(weather, PRECIP, "precip_mm").withColumns(
        {"wet": F.col("precip_mm") > 0, "peak": peak_candidate("precip_mm", EPOCH)}
    )
    episodes = RunSpec(
        PLACE_KEY, same=["wet"], max_gap=max_gap, measures={"peak": F.max}
    ).find(readings, EPOCH, F.col("wet"))
    peak_columns = {"peak_mm": peak_value("peak"), "peak_epoch": peak_time("peak")}
    return episodes.withColumns(peak_columns).selectExpr(
        *PLACE_KEY, *_RUN_EXTENT_EXPRS, *peak_columns
    )


def track_location_changes(weather: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a numbered version per change in a place's coordinates or time zone."""
    valid_df = weather.filter(
        is_finite(LAT) & is_finite(LON) & F.col(TIME_ZONE).isNotNull()
    )
    locations = observations(valid_df, attributes=F.struct(LAT, LON, TIME_ZONE))
    versions = materialize(
        RunSpec(PLACE_KEY, same=["attributes"]).find(locations, EPOCH)
    )
    numbered = with_running_total(
        versions, PLACE_KEY, "start", F.lit(1), floor_div("start", DAY), into="number"
    )
    return numbered.selectExpr(
        *PLACE_KEY,
        "int(number) AS version_number",
        "attributes.*",
        "start AS valid_from",
        "next_start AS valid_to",
    )


@job
def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each place's observations."""
    return find_gaps(read_weather(spark, data_dir))


@job
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature sensors that report the same value for six hours or more."""
    return find_stuck_sensors(read_weather(spark, data_dir))


@job
def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each place's observations into rain episodes, with their length and peak precipitation."""
    return find_rain_episodes(read_weather(spark, data_dir))


@job
def location_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 location table that tracks changes to each place's coordinates or time zone."""
    return store(
        track_location_changes(read_weather(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/table",
    )
