"""Data retention: roll up old observations by place and day, then delete them to bound the table's size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import finite, floor_div
from skyledger.jobs import job
from skyledger.observations import (
    ARCHIVE_END,
    DEFAULT_AS_OF,
    OBS_DATE,
    with_obs_date,
    recorded_between,
)
from skyledger.operators.joins import union_all
from skyledger.plans.maintenance.intake import load_new_messages
from skyledger.plans.maintenance.layout import append_messages
from skyledger.schema import EPOCH, GUST, PLACE_KEY, PRECIP, TEMP
from skyledger.sources.datasets import read_messages, read_weather
from skyledger.sources.tables import LoadId, VersionedTable, seed_table
from skyledger.workspace import resolve_output_folder

_KEYS = (*PLACE_KEY, "day_number")

# Only mergeable aggregates are stored, so late-arriving data can be added without the expired rows.
_MERGE_AGGREGATES = {
    "row_count": F.sum,
    "temp_count": F.sum,
    "temp_total": F.sum,
    "min_temp_c": F.min,
    "max_temp_c": F.max,
    "max_gust_kph": F.max,
    "max_precip_mm": F.max,
}


def expire(table: VersionedTable, summary: VersionedTable, cutoff: int) -> None:
    """Roll up rows observed before the epoch ``cutoff`` into the summary and delete them. Null-epoch rows are kept.

    The summary is written first and records its source table version and cutoff. These are used to complete an
    interrupted expiry before the next one starts, so no row is lost or counted twice.
    """
    summary.create_if_absent(
        _summarize(table.read(0))
        .schema.add("table_version", "integer")
        .add("cutoff", "long")
    )
    _delete_summarized_rows(table, summary)
    version = table.newest_version()
    expired_summary = _summarize(table.read(version).filter(F.col(EPOCH) < cutoff))
    staged = summary.stage(
        expired_summary.withColumns(
            {"table_version": F.lit(version), "cutoff": F.lit(cutoff)}
        )
    )
    if not summary.read_staged(staged).isEmpty():
        summary.publish(staged)
        _delete_summarized_rows(table, summary)


def describe_tiers(table: VersionedTable, summary: VersionedTable) -> DataFrame:
    """Return aggregates per place, day and ``tier``, which separates expired rows from retained ones."""
    tiers = {
        "summary": _merge_partial_aggregates(summary.read()),
        "table": _summarize(table.read()),
    }
    daily = union_all(df.withColumn("tier", F.lit(name)) for name, df in tiers.items())
    avg_temp = F.try_divide("temp_total", "temp_count").alias("avg_temp_c")
    return daily.select(
        "tier",
        *_KEYS,
        "row_count",
        "min_temp_c",
        "max_temp_c",
        avg_temp,
        "max_gust_kph",
        "max_precip_mm",
    )


def _delete_summarized_rows(table: VersionedTable, summary: VersionedTable) -> None:
    last_expiry = (
        summary.read().agg(F.max(F.struct("table_version", "cutoff"))).first()[0]
    )
    if last_expiry and not table.marker().includes(
        load_id := LoadId("expiry", last_expiry.table_version)
    ):
        retained = table.read(last_expiry.table_version).filter(
            F.col(EPOCH).isNull() | (F.col(EPOCH) >= last_expiry.cutoff)
        )
        table.publish(
            table.stage(retained, replaces=last_expiry.table_version), load_id
        )


def _summarize(df: DataFrame) -> DataFrame:
    aggregation_inputs = {
        "day_number": floor_div(EPOCH, DAY),
        "row_count": F.lit(1),
        "temp_count": finite(TEMP).isNotNull().cast("int"),
        **dict.fromkeys(("temp_total", "min_temp_c", "max_temp_c"), finite(TEMP)),
        "max_gust_kph": finite(GUST),
        "max_precip_mm": finite(PRECIP),
    }
    return _merge_partial_aggregates(df.withColumns(aggregation_inputs))


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_KEYS).agg(
        *[agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]
    )


@job
def expire_old_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cutoff: int = DEFAULT_AS_OF - 36 * HOUR,
    second_cutoff: int = DEFAULT_AS_OF - 12 * HOUR,
    recorded_from: int = ARCHIVE_END,
) -> DataFrame:
    """Expire old rows from a copy of the table, append the newer messages, expire again, and summarize both tiers."""
    output_path = resolve_output_folder(spark, output_dir)
    table = seed_table(
        with_obs_date(read_weather(spark, data_dir)), f"{output_path}/table", OBS_DATE
    )
    summary = VersionedTable(spark, f"{output_path}/summary")
    expire(table, summary, first_cutoff)
    new_messages = read_messages(spark, data_dir).filter(
        recorded_between(start=recorded_from)
    )
    load_new_messages(
        new_messages, f"{output_path}/ledger", partial(append_messages, table)
    )
    expire(table, summary, second_cutoff)
    return describe_tiers(table, summary)
