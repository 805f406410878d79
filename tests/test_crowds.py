"""Check the geospatial jobs against their all-pairs SQL on dense clusters and long chains of locations."""

import random

import pytest

from skyledger.observations import DEFAULT_AS_OF
from skyledger.operators import nearby_medians
from skyledger.plans.maps import spreading
from skyledger.plans.maps.locations import group_nearby_locations, nearest_locations
from skyledger.plans.maps.outliers import neighbour_temperature_check
from skyledger.plans.maps.spreading import fill_air_quality_from_neighbours
from skyledger.schema import EPOCH, LAT, LON, NAME, PM25, TEMP
from tests.awkward import write_archive
from tests.comparison import assert_matches_crosscheck, assert_same_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(9)
    colocated = [(40.1, 179.95)] * 150
    cluster = [
        (40 + rng.random() / 4, (359.8 + rng.random() / 3) % 360 - 180)
        for _ in range(300)
    ]
    chain = [(40.3 + step * 0.07 + rng.random() / 100, 180.0) for step in range(4)]
    sites = [(f"place {rng.randrange(300)}", *site) for site in colocated + cluster] + [
        (None, *site) for site in chain
    ]
    locations = [
        {"location_id": location_id, "search_text": "", NAME: name, LAT: lat, LON: lon}
        for location_id, (name, lat, lon) in enumerate(rng.sample(sites, len(sites)))
    ]
    weather = [
        {
            NAME: f"place {index}",
            EPOCH: DEFAULT_AS_OF - 3600 * hours_ago,
            TEMP: rng.gauss(5, stddev) + rng.choice([0] * 30 + [-11, 11]),
            PM25: rng.choice([None] * 40 + [rng.random() * 50]),
        }
        for index in range(300)
        for hours_ago, stddev in ((1, 1), (2, 12))
    ]
    return write_archive(
        tmp_path_factory.mktemp("crowded"), poll_locations=locations, weather=weather
    )


@pytest.mark.parametrize(
    "job",
    [
        nearest_locations,
        group_nearby_locations,
        neighbour_temperature_check,
        fill_air_quality_from_neighbours,
    ],
)
def test_job_matches_crosscheck_sql_on_dense_clusters(spark, crowded_dir, job):
    assert assert_matches_crosscheck(spark, job, crowded_dir) > 100


def test_medians_across_many_blocks(spark, crowded_dir, monkeypatch):
    monkeypatch.setattr(nearby_medians, "ROWS_PER_BLOCK", 25)
    assert (
        assert_matches_crosscheck(spark, neighbour_temperature_check, crowded_dir) > 100
    )


def test_iterative_fill_matches_crosscheck_sql_when_area_exceeds_task_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "_POINTS_PER_TASK", 5)
    monkeypatch.setattr(spreading, "_WAVES_PER_FOLD", 3)
    assert (
        assert_matches_crosscheck(spark, fill_air_quality_from_neighbours, awkward_dir)
        > 0
    )


def test_fill_propagates_to_end_of_long_chain(spark, tmp_path):
    chain = [
        {"location_id": n, NAME: f"stop {n}", LAT: n * 0.07, LON: 0.0}
        for n in range(301)
    ]
    write_archive(
        tmp_path,
        poll_locations=chain,
        weather=[{NAME: "stop 0", EPOCH: DEFAULT_AS_OF - 1, PM25: 8.0}],
    )
    assert_same_rows(
        fill_air_quality_from_neighbours(spark, tmp_path),
        [(n, 8.0, n) for n in range(301)],
    )
