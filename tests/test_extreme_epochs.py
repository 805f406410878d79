"""Check that extreme epoch values do not fail jobs or affect the results for other rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from skyledger.crosscheck import crosscheck_sql
from skyledger.jobs import all_jobs
from skyledger.schema import COUNTRY, EPOCH, PLACE_KEY
from skyledger.workspace import materialize
from tests.awkward import with_extreme_epochs, write_archive
from tests.comparison import assert_same_rows, run_duckdb

NORMAL_EPOCH_LIMIT = 10**10

# Unique key of each job's output: all or part of the place key, plus time columns.
KEYS = {
    "hourly_temperature_series": (*PLACE_KEY, "hour_epoch"),
    "observation_gaps": (*PLACE_KEY, "gap_start", "gap_end"),
    "pressure_falls_3h": (*PLACE_KEY, EPOCH),
    "refresh_hourly_summary": (COUNTRY, "hour_epoch"),
    "stream_avg_temp_by_country_24h": (COUNTRY, "window_end"),
    "stream_heavy_rain_alerts": (*PLACE_KEY, "start_epoch"),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_archive(
        tmp_path_factory.mktemp("extreme"), **with_extreme_epochs()
    )
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda job=job: materialize(job(spark, data_dir)))
        for name, job in all_jobs().items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_with_extreme_epochs(results, name):
    assert results[name].result().columns


@pytest.mark.parametrize("name", KEYS)
def test_keys_are_unique_and_normal_epoch_rows_are_unaffected(
    results, awkward_dir, name
):
    df = results[name].result()
    assert df.groupBy(*KEYS[name]).count().filter("count > 1").isEmpty()
    for time_col in set(KEYS[name]) - set(PLACE_KEY):
        df = df.filter(F.col(time_col).between(-NORMAL_EPOCH_LIMIT, NORMAL_EPOCH_LIMIT))
    assert_same_rows(df, run_duckdb(awkward_dir, crosscheck_sql(all_jobs()[name])))


@pytest.mark.parametrize(
    "name", ["stream_ingest", "ingest_with_quarantine", "stream_dedupe_observations"]
)
def test_day_partitioned_tables_preserve_extreme_epochs(results, name):
    extreme_epochs = {
        row[EPOCH]
        for row in with_extreme_epochs()["weather"]
        if abs(row.get(EPOCH) or 0) > NORMAL_EPOCH_LIMIT
    }
    assert extreme_epochs <= {
        row[0] for row in results[name].result().select(EPOCH).collect()
    }
