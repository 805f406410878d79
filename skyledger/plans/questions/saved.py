"""Saved SQL queries for recurring questions, run in the same read-only sandbox as model-generated SQL.

Each query lives in ``<name>.sql`` next to this module and uses standard SQL against the ``weather`` view.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import job
from skyledger.plans.questions.read_only import ReadOnlySql
from skyledger.plans.questions.translation import VIEW_NAME
from skyledger.sources.datasets import read_weather


def run_saved_statement(name: str, weather: DataFrame) -> DataFrame:
    """Load the named SQL statement and return its result against the ``weather`` view."""
    statement = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return ReadOnlySql(weather.sparkSession, {VIEW_NAME: weather}).query(statement)


@job
def icing_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows for named places at -10 to 3 degrees with precipitation, fog or 99 to 100 percent humidity."""
    return run_saved_statement("icing_conditions", read_weather(spark, data_dir))


@job
def day_to_day_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's daily high with the previous day's."""
    return run_saved_statement("day_to_day_warming", read_weather(spark, data_dir))


@job
def sky_conditions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sky condition code: frequency, description, and typical cloud cover and precipitation."""
    return run_saved_statement("sky_conditions_summary", read_weather(spark, data_dir))


@job
def day_and_night_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average humidity by country and day/night, with all subtotals."""
    return run_saved_statement("day_and_night_humidity", read_weather(spark, data_dir))


@job
def running_daily_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's hourly high, its hour-over-hour change and the running daily high."""
    return run_saved_statement("running_daily_high", read_weather(spark, data_dir))


@job
def strongest_gusts_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 places by strongest recorded gust."""
    return run_saved_statement("strongest_gusts_top20", read_weather(spark, data_dir))


@job
def frost_and_thaw_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell the places that froze and thawed from those that never rose above freezing."""
    return run_saved_statement("frost_and_thaw_places", read_weather(spark, data_dir))


@job
def readable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored row for display, with human-readable text and local time."""
    return run_saved_statement("readable_observations", read_weather(spark, data_dir))
