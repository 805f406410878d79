"""Tests that per-task memory usage does not grow with table size."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.crosscheck import crosscheck_sql
from skyledger.functions.clock import DAY
from skyledger.observations import DEFAULT_AS_OF
from skyledger.plans.maintenance import audit, expiry, intake, layout, repeats
from skyledger.plans.quality import coverage, readings
from skyledger.schema import EPOCH, NAME, TEMP
from skyledger.session import rebind_to_session, fork_session
from skyledger.sources.datasets import (
    read_with_small_splits,
    read_messages,
    read_weather,
)
from skyledger.sources.tables import VersionedTable, seed_table, store
from skyledger.workspace import cached
from tests.awkward import awkward_tables, write_archive
from tests.comparison import assert_same_rows, run_duckdb

NUM_FILES = 12
NUM_DAYS = 40


@pytest.fixture(scope="module")
def scattered_dir(spark, awkward_dir, tmp_path_factory):
    """Tables of many small files. Spark counts each file as at least 4 MB, so they split like 48 MB tables."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name, read in {
        "weather": read_weather,
        "weather_messages": read_messages,
    }.items():
        read(spark, awkward_dir).repartition(NUM_FILES).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory):
    """Three weather files, each with one location's full history and a row with a null timestamp."""
    data_dir = tmp_path_factory.mktemp("long_history")
    for name in "ABC":
        history = [
            {NAME: name, EPOCH: DEFAULT_AS_OF - day * DAY, TEMP: float(day)}
            for day in range(NUM_DAYS)
        ]
        write_archive(data_dir, weather=[*history, {NAME: name}])
    return write_archive(
        data_dir, weather_messages=awkward_tables()["weather_messages"]
    )


@pytest.fixture
def full_splits(spark):
    """A session that packs input splits to their maximum size, as Spark does when a table is large for its cluster."""
    return fork_session(spark, {"spark.sql.files.minPartitionNum": "1"})


@pytest.fixture
def files_per_task(monkeypatch):
    """Spy on a function, recording the average number of files read per task for each input DataFrame."""

    def spy_on(module, name):
        original_func = getattr(module, name)
        avg_file_counts = []

        def spy(*args):
            for arg in args:
                if hasattr(arg, "inputFiles"):
                    avg_file_counts.append(
                        len(arg.inputFiles())
                        / arg.select(F.spark_partition_id()).distinct().count()
                    )
            return original_func(*args)

        monkeypatch.setattr(module, name, spy)
        return avg_file_counts

    return spy_on


@pytest.fixture
def write_sorts(spark, monkeypatch):
    """Record, for each partitioned write, whether its session adds a sort to the write plan."""
    spark.sql(
        "CREATE TABLE sort_probe (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)"
    )
    original_parquet = DataFrameWriter.parquet
    sort_flags = []

    def parquet_spy(writer, path, **options):
        if options.get("partitionBy"):
            plan = writer._spark.sql(
                "EXPLAIN INSERT INTO sort_probe SELECT id, id % 2 FROM range(4)"
            ).first()[0]
            assert "WriteFiles" in plan
            sort_flags.append("Sort [" in plan)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    yield sort_flags
    spark.sql("DROP TABLE sort_probe")


def test_deduplication_uses_small_splits(
    spark, full_splits, awkward_dir, scattered_dir, files_per_task
):
    expected_df = repeats.latest_revisions(read_weather(spark, awkward_dir))
    avg_file_counts = files_per_task(repeats, "latest_revisions")
    deduped_df = repeats.dedupe_observations(full_splits, scattered_dir)
    assert avg_file_counts == [4] and deduped_df.sparkSession is full_splits
    assert_same_rows(deduped_df, expected_df)


def test_smaller_configured_split_size_is_preserved(spark, scattered_dir):
    session = fork_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    )
    assert (
        read_with_small_splits(
            read_weather, session, scattered_dir
        ).rdd.getNumPartitions()
        == NUM_FILES
    )


def test_rebind_to_session_preserves_cache_and_drops_temp_view(spark):
    with cached(spark.range(5)) as df:
        assert_same_rows(rebind_to_session(spark.newSession(), df), df)
        assert df.storageLevel.useMemory
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'rows_*'").isEmpty()


@pytest.mark.parametrize("job", [readings.validate_readings, audit.audit_then_publish])
def test_partitioned_writes_do_not_sort(spark, awkward_dir, write_sorts, job):
    job(spark, awkward_dir)
    assert set(write_sorts) == {False}


def test_store_preserves_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(500, numPartitions=1).selectExpr("id", "nullif(id % 50, 7) AS day")
    assert_same_rows(store(df, tmp_path, "day"), df)


def test_compaction_of_many_days_sorts_each_file_by_time(spark, tmp_path, write_sorts):
    df = spark.range(500).select(
        (F.col("id") % 50 * DAY + F.pmod(F.hash("id"), F.lit(DAY))).alias(EPOCH)
    )
    layout.compact_by_day(df, VersionedTable(spark, tmp_path))
    epochs_per_file = [
        pq.ParquetFile(file).read()[EPOCH].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(epochs_per_file) == 50 and all(
        epochs == sorted(epochs) for epochs in epochs_per_file
    )
    assert write_sorts == [True]


def test_backfill_uses_small_splits_and_writes_without_sort(
    full_splits, scattered_dir, files_per_task, write_sorts
):
    avg_file_counts = files_per_task(repeats, "identified_messages")
    repeats.backfill_missing_observations(full_splits, scattered_dir)
    assert avg_file_counts == [4] and write_sorts == [False, False]


def test_schema_evolution_writes_without_sort(spark, awkward_dir, write_sorts):
    layout.evolve_table_schema(spark, awkward_dir)
    assert write_sorts == [False, False, False]


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (coverage.repeat_poll_report, "measure_repeats"),
        (coverage.reconcile_topic_with_table, "reconcile"),
    ],
)
def test_aggregations_use_small_splits(
    full_splits, awkward_dir, scattered_dir, files_per_task, job, step
):
    avg_file_counts = files_per_task(coverage, step)
    report_df = job(full_splits, scattered_dir)
    assert set(avg_file_counts) == {4} and report_df.sparkSession is full_splits
    assert_same_rows(report_df, run_duckdb(awkward_dir, crosscheck_sql(job)))


def test_expiry_rewrites_retained_rows_without_sort(
    spark, awkward_dir, tmp_path, write_sorts
):
    expiry.expire_old_observations(spark, awkward_dir, tmp_path)
    marker = VersionedTable(spark, tmp_path / "table").marker()
    assert marker.first_live > 1 and write_sorts == [False] * marker.version


@pytest.mark.parametrize(
    "job",
    [
        layout.evolve_table_schema,
        expiry.expire_old_observations,
        repeats.backfill_missing_observations,
    ],
)
def test_long_history_is_repartitioned_by_day_when_copied(
    spark, long_history_dir, tmp_path, job
):
    assert_same_rows(
        job(spark, long_history_dir, tmp_path),
        run_duckdb(long_history_dir, crosscheck_sql(job)),
    )
    copied_df = VersionedTable(spark, tmp_path / "table").read(1)
    assert (copied_df.count(), len(copied_df.inputFiles())) == (
        3 * (NUM_DAYS + 1),
        NUM_DAYS + 1,
    )


@pytest.mark.parametrize(
    ("day", "files"),
    [("id % 31", 62), ("nullif(id % 32, 0)", 32), ("(id + 1) div 4", 52)],
)
def test_seed_table_shuffles_only_if_task_would_hit_open_file_limit(
    spark, tmp_path, day, files
):
    df = spark.range(200, numPartitions=2).selectExpr("id", f"{day} AS day")
    seed_table(df, tmp_path, "day")
    unreadable_df = df.withColumn("day", F.raise_error("read again").cast("long"))
    stored_df = seed_table(unreadable_df, tmp_path, "day").read()
    assert_same_rows(stored_df, df)
    assert len(stored_df.inputFiles()) == files


def test_large_offset_ledger_is_not_broadcast_and_payloads_are_not_sorted(
    spark, tmp_path, monkeypatch, capsys
):
    original_stage = VersionedTable.stage
    table = VersionedTable(spark, tmp_path / "table")

    def explain_and_stage(target, df, **options):
        df.explain()
        return original_stage(target, df, **options)

    def load_and_get_join_strategies(count):
        messages_df = spark.range(count).selectExpr(
            "'weather' AS topic", "0 AS msg_partition", "id AS msg_offset"
        )
        intake.load_new_messages(
            messages_df,
            tmp_path / "ledger",
            table.create_if_absent(messages_df.schema).append,
        )
        assert_same_rows(
            table.read().agg(F.count("*"), F.count_distinct("msg_offset")),
            [(count, count)],
        )
        return re.findall(r"(\w+)Join .*Left(Anti|Semi)", capsys.readouterr().out)

    monkeypatch.setattr(VersionedTable, "stage", explain_and_stage)
    assert load_and_get_join_strategies(150_000) == [
        ("BroadcastHash", "Anti"),
        ("ShuffledHash", "Semi"),
    ]
    assert load_and_get_join_strategies(150_005) == [
        ("SortMerge", "Anti"),
        ("BroadcastHash", "Semi"),
    ]
