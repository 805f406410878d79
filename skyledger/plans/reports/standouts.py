"""Reports on notable places: hazardous conditions, worst air quality, highest temperatures and rainfall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, in_period
from skyledger.functions.numbers import finite, is_valid_amount, is_finite
from skyledger.functions.peaks import peak_candidate, peak_time, peak_value
from skyledger.functions.text import true_condition_names
from skyledger.jobs import job
from skyledger.observations import (
    DEFAULT_AS_OF,
    OBS_DATE,
    is_identified,
    obs_date,
    observations,
)
from skyledger.operators.ranking import top_ranked_rows
from skyledger.schema import (
    COUNTRY,
    EPOCH,
    GUST,
    PLACE_KEY,
    PM25,
    PRECIP,
    CONDITION_TEXT,
    TEMP,
)
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize

_HAZARDOUS_CONDITIONS = ("fog", "snow", "thunder")


def find_hazards(
    weather: DataFrame, gale_kph: float = 60, low_visibility_km: float = 1
) -> DataFrame:
    """Return observations where any source row reports fog, snow, thunder, a gale or low visibility."""
    flags = {
        keyword: F.col(CONDITION_TEXT).rlike(f"(?i){keyword}")
        for keyword in _HAZARDOUS_CONDITIONS
    }
    flags["gale"] = finite(GUST) >= gale_kph
    flags["low_visibility"] = finite("current_vis_km") < low_visibility_km
    hazards = observations(weather.filter(F.greatest(*flags.values())), **flags)
    return hazards.select(
        *PLACE_KEY,
        EPOCH,
        true_condition_names({name: F.col(name) for name in flags}).alias("hazards"),
    )


def rank_places_by_pm25(
    weather: DataFrame, as_of: int, places: int, lookback: int = DAY
) -> DataFrame:
    """Return the top places by peak PM2.5 in the ``lookback`` seconds before ``as_of``, numbered from 1."""
    peaks = (
        weather.filter(
            is_identified()
            & is_valid_amount(PM25)
            & in_period(EPOCH, as_of - lookback, as_of)
        )
        .groupBy(*PLACE_KEY)
        .agg(F.max(peak_candidate(PM25, EPOCH)).alias("peak"))
        .select(
            *PLACE_KEY,
            peak_value("peak").alias("peak_pm2_5"),
            peak_time("peak").alias("peak_epoch"),
        )
    )
    sort_order = [F.desc("peak_pm2_5"), *PLACE_KEY]
    top_places = peaks.orderBy(*sort_order).limit(places)
    return top_places.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("list_position"), "*"
    )


def rank_warmest_places(weather: DataFrame, max_rank: int) -> DataFrame:
    """Rank each country's warmest places per UTC day. Tied places share a rank and are all included."""
    daily_highs = materialize(
        weather.filter(is_identified() & is_finite(TEMP))
        .groupBy(*PLACE_KEY, obs_date())
        .agg(F.max(TEMP).alias("max_temp_c"))
    )
    ranked = top_ranked_rows(
        daily_highs,
        [COUNTRY, OBS_DATE],
        "max_temp_c",
        max_rank,
        identity=PLACE_KEY,
        into="warm_rank",
    )
    return ranked.select(*daily_highs.columns, "warm_rank")


def compare_wet_days(weather: DataFrame, as_of: int) -> DataFrame:
    """Return places with rain on either of the two full UTC days before ``as_of``, labelled by which days had rain."""
    end = as_of - as_of % DAY
    is_first_day = F.col(EPOCH) < end - DAY
    is_wet = F.col(PRECIP) > 0
    wet_first = F.bool_or(is_first_day & is_wet)
    wet_second = F.bool_or(~is_first_day & is_wet)
    wet_on = (
        F.when(wet_first & wet_second, "both")
        .when(wet_first, "first_only")
        .when(wet_second, "second_only")
    )
    return (
        weather.filter(
            is_identified() & is_finite(PRECIP) & in_period(EPOCH, end - 2 * DAY, end)
        )
        .groupBy(*PLACE_KEY)
        .agg(
            wet_on.alias("wet_on"),
            (F.bool_or(is_first_day) & F.bool_or(~is_first_day)).alias(
                "measured_both_days"
            ),
        )
        .filter(F.col("wet_on").isNotNull())
    )


@job
def search_hazardous_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the table for fog, snow, thunder, poor visibility and strong gusts."""
    return find_hazards(read_weather(spark, data_dir))


@job
def worst_air_top20(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """List the top 20 places by peak PM2.5 over the last 24 hours."""
    return rank_places_by_pm25(read_weather(spark, data_dir), as_of, places=20)


@job
def warmest_places_per_country(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Rank each country's warmest places per day, keeping the top three by default."""
    return rank_warmest_places(read_weather(spark, data_dir), ranks)


@job
def wet_places_day_over_day(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the places that had rain on the last two days."""
    return compare_wet_days(read_weather(spark, data_dir), as_of)
