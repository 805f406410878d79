"""A summary table per country and hour, updated incrementally without rescanning old rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import finite, floor_div, floor_to
from skyledger.jobs import job
from skyledger.observations import ARCHIVE_END, parse_messages, recorded_between
from skyledger.plans.maintenance.intake import load_new_messages
from skyledger.schema import COUNTRY, EPOCH, TEMP, weather_fields
from skyledger.sources.datasets import read_messages, read_weather
from skyledger.sources.tables import LoadId, VersionedTable, seed_table
from skyledger.workspace import resolve_output_folder

_KEYS = (COUNTRY, "hour_epoch", "week")

# Only mergeable aggregates are stored; the mean is computed at read time.
_MERGE_AGGREGATES = {
    "row_count": F.sum,
    "new_rows": F.sum,
    "temp_count": F.sum,
    "temp_total": F.sum,
    "min_temp_c": F.min,
    "max_temp_c": F.max,
}


def build_summary(weather: DataFrame, path: str) -> VersionedTable:
    """Return the summary table at ``path``, seeding it from all of ``weather`` unless it is already seeded."""
    return seed_table(_summarize(weather, new=False), path, "week", shuffled=True)


def merge_messages(
    summary: VersionedTable, messages: DataFrame, load_id: LoadId
) -> None:
    """Append partial aggregates for a batch of messages, idempotently per ``load_id``.

    Late observations count toward their event-time hour, without reading its existing aggregates.
    """
    summary.append(
        _summarize(
            parse_messages(messages, weather_fields(COUNTRY, EPOCH, TEMP)), new=True
        ),
        load_id,
    )


def read_summary(summary: VersionedTable) -> DataFrame:
    """Return total and incrementally merged row counts, and min, max and mean temperature, per country and hour."""
    avg_temp = F.try_divide("temp_total", "temp_count").alias("avg_temp_c")
    hourly = _merge_partial_aggregates(summary.read())
    return hourly.select(
        COUNTRY,
        "hour_epoch",
        "row_count",
        "new_rows",
        "min_temp_c",
        "max_temp_c",
        avg_temp,
    )


def _summarize(df: DataFrame, new: bool) -> DataFrame:
    temp = finite(TEMP)
    aggregation_inputs = {
        "hour_epoch": floor_to(EPOCH, HOUR),
        "week": floor_div(EPOCH, 7 * DAY),
        "row_count": F.lit(1),
        "new_rows": F.lit(int(new)),
        "temp_count": temp.isNotNull().cast("int"),
        **dict.fromkeys(("temp_total", "min_temp_c", "max_temp_c"), temp),
    }
    return _merge_partial_aggregates(
        df.filter(F.col(EPOCH).isNotNull()).withColumns(aggregation_inputs)
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_KEYS).agg(
        *[agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]
    )


@job
def refresh_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recorded_from: int = ARCHIVE_END,
) -> DataFrame:
    """Build an hourly summary per country from the table, then incrementally merge in newer messages."""
    output_path = resolve_output_folder(spark, output_dir)
    summary = build_summary(read_weather(spark, data_dir), f"{output_path}/table")
    new_messages = read_messages(spark, data_dir).filter(
        recorded_between(start=recorded_from)
    )
    load_new_messages(
        new_messages, f"{output_path}/ledger", partial(merge_messages, summary)
    )
    return read_summary(summary)
