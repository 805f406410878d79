"""Write-audit-publish: a load becomes visible to readers only after its staged rows pass a data quality check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import floor_div, floor_to
from skyledger.jobs import job
from skyledger.observations import is_identified, parse_messages
from skyledger.operators.joins import union_all
from skyledger.operators.ranking import with_running_total
from skyledger.schema import POSITION_KEY, WEATHER_COLUMNS
from skyledger.sources.datasets import read_messages
from skyledger.sources.tables import VersionedTable, unsorted_writer
from skyledger.workspace import materialize, resolve_output_folder, scratch_folder


def audit_and_publish_hours(
    messages: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
    max_bad_percent: int = 20,
) -> None:
    """Publish hourly batches with at most ``max_bad_percent`` invalid messages in time order, and quarantine the rest.

    Late messages for an already processed hour trigger a new audit of the whole hour. If it passes, they are
    published along with its quarantined messages. Otherwise they are quarantined, and published rows are unchanged.
    """
    hour = floor_to(F.unix_seconds("record_time"), HOUR).alias("hour_epoch")
    schema = (
        parse_messages(messages).select(*WEATHER_COLUMNS, *POSITION_KEY, hour).schema
    )
    published, quarantined = (
        target.create_if_absent(schema, "hour_epoch").read()
        for target in (table, quarantine)
    )
    seen_positions = published.select(*POSITION_KEY).union(
        quarantined.select(*POSITION_KEY)
    )
    new_rows = parse_messages(
        messages.join(seen_positions, list(POSITION_KEY), "anti")
    ).select(*WEATHER_COLUMNS, *POSITION_KEY, hour)
    staging_path = scratch_folder(messages.sparkSession)
    pending = new_rows.unionByName(
        quarantined.join(published, list(POSITION_KEY), "anti")
    )
    unsorted_writer(pending).mode("append").parquet(
        staging_path, partitionBy="hour_epoch"
    )
    staged = messages.sparkSession.read.schema(schema).parquet(staging_path)

    passes_audit = F.col("bad_count") * 100 <= F.col("message_count") * max_bad_percent
    passed_hours = materialize(
        _audit_hours(published, staged)
        .filter(passes_audit & ~F.col("published"))
        .select("hour_epoch")
    )
    for row in passed_hours.sort("hour_epoch").toLocalIterator():
        table.append(staged.filter(F.col("hour_epoch") == row.hour_epoch))
    quarantine.replace(lambda _: staged.join(passed_hours, "hour_epoch", "anti"))


def build_audit_log(table: VersionedTable, quarantine: VersionedTable) -> DataFrame:
    """Return each hour's audit counts, whether it is fully published, and the running total of published rows."""
    hourly_audits = materialize(_audit_hours(table.read(), quarantine.read()))
    month_bucket = floor_div("hour_epoch", 30 * DAY)
    return with_running_total(
        hourly_audits,
        [],
        "hour_epoch",
        F.col("visible"),
        month_bucket,
        into="table_rows",
    ).drop("visible")


def _audit_hours(published: DataFrame, pending: DataFrame) -> DataFrame:
    dfs_by_status = {True: published, False: pending}
    combined = union_all(
        df.withColumn("published", F.lit(is_published))
        for is_published, df in dfs_by_status.items()
    )
    return combined.groupBy("hour_epoch").agg(
        F.count("*").alias("message_count"),
        F.count_if(~is_identified()).alias("bad_count"),
        F.every("published").alias("published"),
        F.count_if("published").alias("visible"),
    )


@job
def audit_then_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and audit each hourly load, and publish only the loads that pass."""
    output_path = resolve_output_folder(spark, output_dir)
    table = VersionedTable(spark, f"{output_path}/table")
    quarantine = VersionedTable(spark, f"{output_path}/held_back")
    audit_and_publish_hours(read_messages(spark, data_dir), table, quarantine)
    return build_audit_log(table, quarantine)
