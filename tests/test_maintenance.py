"""Tests that table-writing jobs persist the expected data and are safe to rerun."""

from itertools import count

import pytest

from skyledger.crosscheck import crosscheck_sql
from skyledger.plans.feed.flow import responses_to_country_average
from skyledger.plans.feed.transfers import load_responses
from skyledger.plans.maintenance.audit import audit_then_publish
from skyledger.plans.maintenance.expiry import expire_old_observations
from skyledger.plans.maintenance.hourly_summary import refresh_hourly_summary
from skyledger.plans.maintenance.layout import (
    RowCountError,
    compact_table_by_day,
    evolve_table_schema,
)
from skyledger.plans.maintenance.repeats import backfill_missing_observations
from skyledger.plans.maintenance.versions import (
    diff_table_versions,
    read_table_as_of_version,
)
from skyledger.plans.quality.readings import validate_readings
from skyledger.plans.questions.answers import run_statements
from skyledger.plans.reports.summaries import daily_local_summary
from skyledger.schema import EPOCH, NAME, WEATHER_COLUMNS
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.datasets import read_weather
from skyledger.sources.tables import VersionedTable
from skyledger.streaming.quarantine import replay_quarantine
from tests.awkward import awkward_tables, make_message, write_archive
from tests.comparison import (
    assert_same_rows,
    to_tuples,
    run_duckdb,
    run_reference_query,
)


@pytest.mark.parametrize(
    "job",
    [
        daily_local_summary,
        evolve_table_schema,
        read_table_as_of_version,
        refresh_hourly_summary,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = to_tuples(job(spark, awkward_dir, tmp_path))
    assert_same_rows(job(spark, awkward_dir, tmp_path), first_run_rows)


def test_backfill_rerun_leaves_table_unchanged(spark, awkward_dir, tmp_path):
    inserted_count = backfill_missing_observations(spark, awkward_dir, tmp_path).count()
    table = VersionedTable(spark, tmp_path / "table")
    first_run_marker = table.marker()
    assert (
        table.read().count()
        == read_weather(spark, awkward_dir).count() + inserted_count
    )
    assert backfill_missing_observations(spark, awkward_dir, tmp_path).isEmpty()
    assert table.marker() == first_run_marker


def test_compaction_preserves_rows_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    compact_table_by_day(spark, awkward_dir, tmp_path)
    one_file_per_day = [
        (*day, 1)
        for day in run_reference_query(
            awkward_dir, compact_table_by_day, "rows_per_day"
        )
    ]
    assert_same_rows(
        compact_table_by_day(spark, awkward_dir, tmp_path), one_file_per_day
    )
    compacted_df = VersionedTable(spark, tmp_path / "table").read()
    assert_same_rows(
        compacted_df.select(*WEATHER_COLUMNS), read_weather(spark, awkward_dir)
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable,
        "stage",
        lambda table, df, *args: original_stage(table, df.limit(9), *args),
    )
    with pytest.raises(RowCountError):
        compact_table_by_day(spark, awkward_dir, tmp_path)
    assert VersionedTable(spark, tmp_path / "table").read().isEmpty()


def test_validation_routes_each_row_to_either_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    validate_readings(spark, awkward_dir, tmp_path)
    stored_df = VersionedTable(spark, tmp_path / "table").read()
    clean_df, quarantine_df = (
        stored_df.filter(stored_df["outcome"] == outcome)
        for outcome in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.union(quarantine_df).drop("broken_rules", "outcome"),
        read_weather(spark, awkward_dir),
    )
    assert (
        clean_df.filter("broken_rules != ''").isEmpty()
        and quarantine_df.filter("broken_rules = ''").isEmpty()
    )


def test_hourly_batch_is_not_published_until_audit_passes(spark, tmp_path):
    offsets = count()

    def send(hour, good, bad):
        payloads = [{NAME: "A", EPOCH: 0}] * good + [b"null"] * bad
        write_archive(
            tmp_path,
            weather_messages=[
                make_message(next(offsets), item, hour * 3600) for item in payloads
            ],
        )

    table, held_back_table = (
        VersionedTable(spark, tmp_path / "out" / name)
        for name in ("table", "held_back")
    )
    send(0, good=4, bad=1)
    send(1, good=3, bad=1)
    send(2, good=1, bad=0)
    audit_log_df = audit_then_publish(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        audit_log_df,
        [(0, 5, 1, True, 5), (3600, 4, 1, False, 5), (7200, 1, 0, True, 6)],
    )
    assert [table.read(version).count() for version in (1, 2)] == [5, 6]
    assert held_back_table.read().count() == 4
    send(1, good=1, bad=0)
    audit_log_df = audit_then_publish(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        audit_log_df,
        [(0, 5, 1, True, 5), (3600, 5, 1, True, 10), (7200, 1, 0, True, 11)],
    )
    send(0, good=2, bad=0)
    send(2, good=0, bad=3)
    audit_log_df = audit_then_publish(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        audit_log_df,
        [(0, 7, 1, True, 7), (3600, 5, 1, True, 12), (7200, 4, 3, False, 13)],
    )
    assert (table.read().count(), held_back_table.read().count()) == (13, 3)


@pytest.mark.parametrize(
    ("job", "growing"),
    [
        (refresh_hourly_summary, "weather_messages"),
        (evolve_table_schema, "weather_messages"),
        (expire_old_observations, "weather_messages"),
        (responses_to_country_average, "api_responses"),
        (load_responses, "api_responses"),
    ],
)
def test_incremental_input_is_counted_exactly_once(spark, tmp_path, job, growing):
    tables = awkward_tables()
    write_archive(tmp_path, **tables | {growing: tables[growing][1::2]})
    job(spark, tmp_path, tmp_path / "out")
    write_archive(tmp_path, **{growing: tables[growing][::2]})
    for _ in range(2):
        assert_same_rows(
            job(spark, tmp_path, tmp_path / "out"),
            run_duckdb(tmp_path, crosscheck_sql(job)),
        )


@pytest.mark.parametrize(
    ("job", "table", "version"),
    [
        (refresh_hourly_summary, "table", 1),
        (expire_old_observations, "table", 1),
        (replay_quarantine, "quarantine", 1),
    ],
)
def test_crash_between_commits_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job, table, version
):
    original_publish = VersionedTable.publish

    def publish_or_crash(target, *args):
        if target.path.endswith(table) and target.newest_version() == version:
            raise OSError("storage is away")
        original_publish(target, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(VersionedTable, "publish", publish_or_crash)
        job(spark, awkward_dir, tmp_path)
    assert_same_rows(
        job(spark, awkward_dir, tmp_path), run_duckdb(awkward_dir, crosscheck_sql(job))
    )


def test_new_messages_create_new_table_version(spark, tmp_path):
    for offsets, expected_counts in (
        (range(5), [5, 5, 5]),
        (range(5, 12), [5, 5, 5, 12]),
        ((), [5, 5, 5, 12]),
    ):
        write_archive(
            tmp_path,
            weather_messages=[make_message(n, {NAME: "A", EPOCH: n}) for n in offsets],
        )
        summary_df = read_table_as_of_version(spark, tmp_path, tmp_path / "out")
        assert_same_rows(
            summary_df.select("table_version", "row_count"),
            enumerate(expected_counts, 1),
        )
    assert summary_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_catalog_table_versions_are_read_from_changelog(spark, awkward_dir, tmp_path):
    read_table_as_of_version(spark, awkward_dir, tmp_path)
    history = VersionedTable(spark, tmp_path / "table").history()
    # Simulate Iceberg's changelog using a regular table with the same name and columns.
    spark.sql("CREATE DATABASE logged")
    changes = history.selectExpr(
        "* EXCEPT (_version)",
        "'INSERT' AS _change_type",
        "_version - 1 AS _change_ordinal",
    )
    changes.write.saveAsTable("logged.changes")
    for job in (read_table_as_of_version, diff_table_versions):
        actual_df = job(spark, awkward_dir, table=CatalogTable(spark, "logged"))
        assert_same_rows(actual_df, run_duckdb(awkward_dir, crosscheck_sql(job)))


def test_new_column_is_queryable_after_schema_evolution(spark, awkward_dir, tmp_path):
    evolve_table_schema(spark, awkward_dir, tmp_path)
    (tmp_path / "weather").symlink_to(tmp_path / "table")
    statements_df = spark.createDataFrame(
        [("SELECT DISTINCT current_solar_watts FROM weather",)], "sql_text string"
    )
    results_df = run_statements(statements_df, read_weather(spark, tmp_path))
    assert_same_rows(results_df.select("status", "row_count"), [("ran", 2)])
