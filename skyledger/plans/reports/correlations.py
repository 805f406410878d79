"""Correlations between weather conditions and pollutants."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import amount_or_null, finite
from skyledger.jobs import job
from skyledger.observations import observations
from skyledger.schema import COUNTRY, HUMIDITY, POLLUTANTS, TEMP, WIND
from skyledger.sources.datasets import read_weather

_CONDITIONS = {"wind_kph": WIND, "temp_c": TEMP, "humidity": HUMIDITY}
_MIN_PAIRS = 3


def correlate_pollutants(weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each weather condition and pollutant over each country's observations.

    The correlation is null if too few observations have both values, or if either variable is constant.
    """
    metrics = {name: finite(column) for name, column in _CONDITIONS.items()}
    metrics |= {name: amount_or_null(column) for name, column in POLLUTANTS.items()}
    pair_structs = [
        F.expr(
            f"struct('{x}' AS driver, '{y}' AS pollutant, double({x}) AS x, {y} AS y)"
        )
        for x, y in product(_CONDITIONS, POLLUTANTS)
    ]
    pairs = (
        observations(weather, **metrics)
        .select(COUNTRY, F.inline(F.array(*pair_structs)))
        .dropna(subset=["x", "y"])
    )
    is_defined = (
        (F.count("*") >= _MIN_PAIRS)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    # In ANSI mode, the built-in corr fails on a constant column.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.groupBy(COUNTRY, "driver", "pollutant").agg(
        F.count("*").alias("pair_count"),
        F.when(is_defined, pearson).alias("correlation"),
    )


@job
def weather_pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, temperature and humidity with each pollutant, per country."""
    return correlate_pollutants(read_weather(spark, data_dir))
