"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from skyledger.observations import identified_messages
from skyledger.plans.feed.producer import flatten_known_schema
from skyledger.plans.maintenance.repeats import latest_revisions
from skyledger.plans.reports import headline
from skyledger.plans.series import spells, trends
from skyledger.schema import COUNTRY, EPOCH, GUST, NAME, PRECIP, REGION, TEMP, TIME_ZONE
from skyledger.sources.datasets import read_messages, read_weather
from skyledger.sources.tables import store
from skyledger.streaming.quarantine import classify_messages


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (headline.avg_temp_by_country_24h, {COUNTRY, EPOCH, TEMP}),
        (headline.heavy_rain_locations_1h, {NAME, EPOCH, PRECIP}),
        (headline.max_gust_region_yesterday, {REGION, TIME_ZONE, EPOCH, GUST}),
    ],
)
def test_headline_reports_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of, job, columns
):
    plan = plan_of(job(spark, awkward_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert (
        f"GreaterThanOrEqual({EPOCH}" in pushed_filters
        and f"LessThan({EPOCH}" in pushed_filters
    )
    assert set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])) == columns


def test_parsing_avoids_reevaluation_in_filters_shuffles_and_python_udfs(
    spark, awkward_dir, plan_of
):
    messages_df = read_messages(spark, awkward_dir)
    for df in (
        identified_messages(messages_df),
        classify_messages(messages_df).filter("status = 'ok'"),
        flatten_known_schema(spark, awkward_dir).filter(f"{TEMP} > 0"),
    ):
        plan = plan_of(df)
        # One parse for all rows, two for rows with an unquoted NaN, and a syntax check for rows with a rejected value.
        assert (
            plan.count("(allowNonNumericNumbers,false)"),
            plan.count("(allowNonNumericNumbers,true)"),
        ) == (3, 1)
        assert not re.search(r"Condition : .*from_json", plan)
        assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        spells.observation_gaps,
        spells.rain_episodes,
        trends.rolling_pm25_24h,
        trends.hourly_temperature_series,
    ],
)
def test_time_series_jobs_scan_once_and_partition_windows_by_time_slice(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert window_specs and all("_slice" in spec for spec in window_specs)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_latest_revisions_partially_deduplicates_before_shuffle(
    spark, awkward_dir, plan_of, no_broadcasts
):
    plan = plan_of(latest_revisions(read_weather(spark, awkward_dir)))
    assert "row_number(), 1, Partial" in plan and "partial_count" in plan
    assert plan.count("hashpartitioning") == 2


def test_stored_table_supports_partition_pruning(spark, tmp_path, plan_of):
    stored_df = store(spark.range(4).selectExpr("id", "id % 2 AS day"), tmp_path, "day")
    assert re.search(
        r"PartitionFilters: .*\(day#\d+L = 1\)", plan_of(stored_df.filter("day = 1"))
    )
