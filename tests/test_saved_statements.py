"""Tests for the saved SQL statements against hand-computed results."""

import math
from datetime import date

import pytest

from skyledger.plans.questions import saved
from skyledger.schema import (
    CLOUD,
    COUNTRY,
    DEW_POINT,
    EPOCH,
    GUST,
    HUMIDITY,
    NAME,
    PRECIP,
    REGION,
    CONDITION_TEXT,
    TEMP,
)
from tests.awkward import write_archive
from tests.comparison import assert_same_rows

COLUMNS = (
    NAME,
    REGION,
    EPOCH,
    TEMP,
    GUST,
    HUMIDITY,
    "current_is_day",
    PRECIP,
    CONDITION_TEXT,
    "current_condition_code",
    CLOUD,
)
READINGS = [
    ("A", "R", 0, -2.0, 30.0, 80, 0, 0.5, "Snow", 1, 100),
    ("A", "R", 3600, 4.0, 600.0, 104, 1, 0.0, "snow ", 1, 50),
    ("A", "R", 7200, 3.0, math.nan, 60, 1, 0.0, "Freezing FOG", 2, None),
    ("A", "R", 86_400, 70.0, None, None, 1, None, " ", None, 0),
    ("B", None, 10, -95.0, 5.0, 99, 0, 1.0, None, 1, 0),
    ("B", None, 172_800, math.inf, math.inf, None, None, None, None, None, None),
    (None, " ", None, 0.0, 900.0, None, None, 2.0, None, None, None),
]
A, B = ("A", "R", "X"), ("B", None, "X")

EXPECTED = {
    saved.icing_conditions: [(*A, 0, -2.0, "Snow"), (*A, 7200, 3.0, "Freezing FOG")],
    saved.day_to_day_warming: [
        (*A, 0, 4.0, None),
        (*A, 86_400, 70.0, 66.0),
        (*B, 0, -95.0, None),
    ],
    saved.sky_conditions_summary: [(1, 3, 2, 50.0, 2), (2, 1, 1, None, 0)],
    saved.day_and_night_humidity: [
        (country, is_day, country is None, is_day is None, row_count, mean)
        for country in ("X", None)
        for is_day, row_count, mean in ((0, 2, 89.5), (1, 2, 82.0), (None, 4, 85.75))
    ],
    saved.running_daily_high: [
        (*A, 0, -2.0, None, -2.0),
        (*A, 3600, 4.0, 6.0, 4.0),
        (*A, 7200, 3.0, -1.0, 4.0),
        (*A, 86_400, 70.0, None, 70.0),
        (*B, 0, -95.0, None, -95.0),
    ],
    saved.strongest_gusts_top20: [(*A, 600.0), (*B, 5.0)],
    saved.frost_and_thaw_places: [(*A, "froze and thawed"), (*B, "stayed frozen")],
    saved.readable_observations: [
        ("A, R, X", 0, date(1970, 1, 1), "01:00", "night", "snow", 3.0),
        ("A, R, X", 3600, None, None, "day", "snow", None),
        ("A, R, X", 7200, None, None, "day", "freezing fog", None),
        ("A, R, X", 86_400, None, None, "day", "unknown", None),
        ("B, X", 10, None, None, "night", "unknown", None),
        ("B, X", 172_800, None, None, None, "unknown", None),
        ("X", None, None, None, None, "unknown", None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_saved_statement_returns_expected_rows(spark, tmp_path, job):
    first, *rest = [dict(zip(COLUMNS, values)) | {COUNTRY: "X"} for values in READINGS]
    write_archive(
        tmp_path,
        weather=[
            first | {"current_last_updated": "1970-01-01 01:00", DEW_POINT: 1.0},
            *rest,
        ],
    )
    assert_same_rows(job(spark, tmp_path), EXPECTED[job])


def test_strongest_gusts_returns_top_20_in_order(spark, tmp_path):
    write_archive(
        tmp_path, weather=[{NAME: f"{n:02}", GUST: float(n // 2)} for n in range(30)]
    )
    place_names = [
        row[NAME] for row in saved.strongest_gusts_top20(spark, tmp_path).collect()
    ]
    assert place_names == [f"{n + tie:02}" for n in range(28, 8, -2) for tie in (0, 1)]
