"""Table compaction and schema evolution that preserve the existing data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from skyledger.functions.numbers import finite
from skyledger.jobs import job
from skyledger.observations import (
    ARCHIVE_END,
    OBS_DATE,
    with_obs_date,
    parse_messages,
    recorded_between,
)
from skyledger.plans.maintenance.intake import load_new_messages
from skyledger.schema import COUNTRY, DOUBLE, EPOCH, NAME, struct_of
from skyledger.session import fork_session
from skyledger.sources.datasets import read_messages, read_weather
from skyledger.sources.tables import (
    LoadId,
    VersionedTable,
    with_ordered_writes,
    seed_table,
)
from skyledger.workspace import resolve_output_folder

SOLAR_COLUMNS = struct_of(
    current_solar_watts=DOUBLE, current_solar_estimated=BooleanType()
)


class RowCountError(RuntimeError):
    """Raised when a rewrite's row count differs from its source. The rewrite is not published."""


def build_compaction_session(
    spark: SparkSession, target_size: str = "256MB"
) -> SparkSession:
    """Create a session for reading compaction input, targeting about ``target_size`` of shuffle data per file."""
    return fork_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_size}
    )


def compact_by_day(weather: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with ``weather``, partitioned by UTC day and sorted by time within files.

    A small partition becomes one file, and a large one is split by the target size from ``build_compaction_session``.
    The new files are published only after their row count has been validated against the source.
    """
    df = with_obs_date(weather)
    base_marker = table.create_if_absent(df.schema, OBS_DATE).marker()
    if base_marker.partition_column != OBS_DATE:
        raise ValueError(f"{table.path} is a table with another layout.")
    sorted_df = df.hint("rebalance", OBS_DATE).sortWithinPartitions(OBS_DATE, EPOCH)
    staged = table.stage(with_ordered_writes(sorted_df), base_marker.version)
    written_count = table.read_staged(staged).count()
    expected_count = weather.count()
    if written_count != expected_count:
        raise RowCountError(
            f"Rewrote {expected_count} rows as {written_count}; {table.path} is unchanged."
        )
    table.publish(staged)


def compact_loads(table: VersionedTable) -> None:
    """Compact a stream's many small loads into one. The stream may keep appending concurrently."""
    table.replace(
        lambda df: df.hint(
            "rebalance", *filter(None, [table.marker().partition_column])
        )
    )


def describe_days(table: VersionedTable) -> DataFrame:
    """Return row, distinct name and file counts and the epoch range per day of a table written by ``compact_by_day``."""
    grouped = table.read().groupBy(OBS_DATE, F.input_file_name().alias("file"), NAME)
    partials = grouped.agg(
        F.count("*").alias("rows"),
        F.min(EPOCH).alias("first"),
        F.max(EPOCH).alias("last"),
    )
    return partials.groupBy(OBS_DATE).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct(NAME).alias("name_count"),
        F.min("first").alias("first_epoch"),
        F.max("last").alias("last_epoch"),
        F.count_distinct("file").alias("file_count"),
    )


def add_columns(table: VersionedTable, columns: StructType) -> None:
    """Add columns to the schema without rewriting data files. Existing rows read the new columns as null."""
    current_schema = table.marker().schema
    existing_types = {field.name.lower(): field.dataType for field in current_schema}
    for field in columns:
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise ValueError(
                f"{table.path} already has a column {field.name} of another type."
            )
    if new_fields := [
        field for field in columns if field.name.lower() not in existing_types
    ]:
        table.append(table.read(0), schema=StructType([*current_schema, *new_fields]))


def append_messages(
    table: VersionedTable, messages: DataFrame, load_id: LoadId
) -> None:
    """Parse the messages with the table's current schema and append them."""
    payload_schema = table.read().drop(OBS_DATE).schema
    table.append(
        with_obs_date(parse_messages(messages.select("msg_value"), payload_schema)),
        load_id,
    )


@job
def compact_table_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the table into well-sized files partitioned by observation date, and report statistics per date."""
    table = VersionedTable(spark, f"{resolve_output_folder(spark, output_dir)}/table")
    compact_by_day(read_weather(build_compaction_session(spark), data_dir), table)
    return describe_days(table)


@job
def evolve_table_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recorded_from: int = ARCHIVE_END,
) -> DataFrame:
    """Add the solar columns to a copy of the table, append newer messages, and aggregate solar readings by country."""
    output_path = resolve_output_folder(spark, output_dir)
    table = seed_table(
        with_obs_date(read_weather(spark, data_dir)), f"{output_path}/table", OBS_DATE
    )
    add_columns(table, SOLAR_COLUMNS)
    new_messages = read_messages(spark, data_dir).filter(
        recorded_between(start=recorded_from)
    )
    load_new_messages(
        new_messages, f"{output_path}/ledger", partial(append_messages, table)
    )
    watts = finite("current_solar_watts")
    by_country = table.read().groupBy(COUNTRY)
    return by_country.agg(
        F.count("*").alias("row_count"),
        F.count(watts).alias("solar_rows"),
        F.avg(watts).alias("avg_solar_watts"),
        F.count_if("current_solar_estimated").alias("estimated_rows"),
    )
