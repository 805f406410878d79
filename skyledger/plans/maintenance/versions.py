"""Time travel queries and version diffs for append-only tables.

Both accept a path-based or catalog table and scan each commit once.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.functions.numbers import finite
from skyledger.jobs import job
from skyledger.observations import (
    ARCHIVE_END,
    is_identified,
    parse_messages,
    recorded_between,
)
from skyledger.schema import COUNTRY, EPOCH, PLACE_KEY, POSITION_KEY, TEMP
from skyledger.sources.datasets import read_messages
from skyledger.sources.tables import VERSION, VersionedTable
from skyledger.streaming.ingest import TRACED_SCHEMA, Table
from skyledger.workspace import resolve_output_folder

DEFAULT_CUTOFFS = (ARCHIVE_END, ARCHIVE_END + 4 * HOUR)


def commit_by_record_time(
    messages: DataFrame, path: str, cutoffs: Sequence[int]
) -> VersionedTable:
    """Load messages into the table at ``path``, with one commit per cutoff epoch and one for the remainder.

    On a rerun, late-arriving messages are appended in one extra commit, so existing versions stay immutable.
    """
    table = VersionedTable(messages.sparkSession, path).create_if_absent(TRACED_SCHEMA)
    messages = messages.withColumn("event_time", F.col("record_time"))
    committed_version = table.newest_version()
    for period in list(pairwise([None, *cutoffs, None]))[committed_version:]:
        table.append(parse_messages(messages.filter(recorded_between(*period))))
    if (
        committed_version
        and not (
            late_messages := messages.join(table.read(), list(POSITION_KEY), "anti")
        ).isEmpty()
    ):
        table.append(parse_messages(late_messages))
    return table


def summarize_versions(table: Table) -> DataFrame:
    """Return each country's row count, latest observation time and mean temperature as of every table version."""
    latest_version = table.newest_version()
    commit_stats = (
        table.history()
        .filter(F.col(VERSION) <= latest_version)
        .groupBy(VERSION, COUNTRY)
        .agg(F.count("*"), F.max(EPOCH), F.sum(finite(TEMP)), F.count(finite(TEMP)))
        .toDF(VERSION, COUNTRY, "rows", "epoch", "temp_total", "temp_count")
    )
    version_window = Window.partitionBy(COUNTRY).orderBy(VERSION)
    running_metrics = {
        "row_count": F.sum("rows").over(version_window),
        "newest_epoch": F.max("epoch").over(version_window),
        "avg_temp_c": F.try_divide(
            F.sum("temp_total").over(version_window),
            F.sum("temp_count").over(version_window),
        ),
    }
    effective_versions = F.sequence(
        VERSION, F.lead(VERSION, default=latest_version + 1).over(version_window) - 1
    )
    cumulative_stats = commit_stats.withColumns(
        running_metrics | {"versions": effective_versions}
    )
    return cumulative_stats.select(
        F.explode("versions").alias("table_version"), COUNTRY, *running_metrics
    )


def compare_versions(table: Table, from_version: int, to_version: int) -> DataFrame:
    """Summarise and classify the change for each place that gained rows between two versions."""
    is_added = F.col(VERSION) > from_version
    change_kind = (
        F.when(F.col("epoch_before").isNull(), "new_place")
        .when(F.col("epoch_after") > F.col("epoch_before"), "newer_observation")
        .otherwise("nothing_newer")
    )
    return (
        table.history()
        .filter((F.col(VERSION) <= to_version) & is_identified())
        .groupBy(*PLACE_KEY)
        .agg(
            F.count_if(is_added).alias("added_rows"),
            F.max(F.when(~is_added, F.col(EPOCH))).alias("epoch_before"),
            F.max(EPOCH).alias("epoch_after"),
        )
        .filter(F.col("added_rows") > 0)
        .withColumn("change_kind", change_kind)
    )


@job
def read_table_as_of_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[int] = DEFAULT_CUTOFFS,
    table: Table | None = None,
) -> DataFrame:
    """Summarise a table as of each version. If ``table`` is omitted, load the topic in multiple commits."""
    path = f"{resolve_output_folder(spark, output_dir)}/table"
    return summarize_versions(
        table or commit_by_record_time(read_messages(spark, data_dir), path, cutoffs)
    )


@job
def diff_table_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[int] = DEFAULT_CUTOFFS,
    table: Table | None = None,
    versions: Sequence[int] = (1, 2),
) -> DataFrame:
    """Diff two table versions by place. If ``table`` is omitted, load the topic in multiple commits."""
    path = f"{resolve_output_folder(spark, output_dir)}/table"
    return compare_versions(
        table or commit_by_record_time(read_messages(spark, data_dir), path, cutoffs),
        *versions,
    )
