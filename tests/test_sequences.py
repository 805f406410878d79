"""Tests that operators that partition each key's history into time slices match a full-history computation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.operators.runs import RunSpec, merge_overlapping
from skyledger.operators.windows import (
    with_asof_row,
    with_next_row,
    with_trailing_stats,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(3)
    sizes = {"hot": 900, "sparse": 60, None: 200, "single": 1}
    return {
        key: [
            (time, rng.choice([1.0] * 8 + [2.0, 7.5]))
            for time in sorted(rng.sample(range(-600, 600), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    records = [(key, *row) for key, history in histories.items() for row in history]
    random.Random(4).shuffle(records)
    return spark.createDataFrame(records, "key string, time bigint, value double")


def test_next_row_within_max_gap(rows, histories):
    expected = [
        (
            key,
            time,
            next(
                (next_time for next_time, _ in history if time < next_time <= time + 5),
                None,
            ),
        )
        for key, history in histories.items()
        for time, _ in history
    ]
    assert_same_rows(
        with_next_row(rows, ["key"], "time", [], within=5).select(
            "key", "time", "next.time"
        ),
        expected,
    )


def test_asof_row_within_lookback_range(rows, histories):
    expected = [
        (
            key,
            time,
            *max(
                (row for row in history if time - 9 <= row[0] <= time - 6),
                default=(None, None),
            ),
        )
        for key, history in histories.items()
        for time, _ in history
    ]
    assert_same_rows(
        with_asof_row(rows, ["key"], "time", ["value"], 6, 9).select(
            "key", "time", "earlier.*"
        ),
        expected,
    )


def test_trailing_window(rows, histories):
    expected = []
    for key, history in histories.items():
        for time, _ in history:
            window = [
                value for row_time, value in history if time - 20 < row_time <= time
            ]
            expected.append(
                (key, time, len(window), sum(window) / len(window), max(window))
            )
    assert_same_rows(
        with_trailing_stats(rows, ["key"], "time", "value", 20).select(
            "key", "time", "trailing.*"
        ),
        expected,
    )


def reference_runs(histories, max_gap, by_value=True):
    for key, history in histories.items():
        run_ids = [0]
        for (prev_time, prev_value), (time, value) in zip(history, history[1:]):
            run_ids.append(
                run_ids[-1]
                + (
                    (by_value and prev_value != value)
                    or time - prev_time > (max_gap or 10_000)
                )
            )
        runs = [
            [row for _, row in run]
            for _, run in groupby(zip(run_ids, history), key=lambda pair: pair[0])
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None,)]]):
            yield key, run[0][0], run[-1][0], next_run[0][0], len(run), sum(
                value for _, value in run
            )


@pytest.mark.parametrize(
    ("max_gap", "slice_length"), [(None, 7), (3, 1), (25, 10), (2, 100_000), (9, None)]
)
def test_runs_do_not_depend_on_slicing(
    rows, histories, no_coalescing, max_gap, slice_length
):
    spec = RunSpec(
        ["key"],
        same=["value"],
        max_gap=max_gap,
        measures={"total": F.sum},
        slice_length=slice_length,
    )
    actual = spec.find(
        rows.withColumn("total", F.col("value")), "time", keep=F.col("length") != 2
    )
    expected = [run for run in reference_runs(histories, max_gap) if run[4] != 2]
    assert_same_rows(
        actual.select("key", "start", "end", "next_start", "length", "total"), expected
    )


def test_merged_partial_runs_match_full_history_runs(rows, histories):
    halves = [
        rows.filter((F.hash("time") > 0) == is_positive)
        for is_positive in (True, False)
    ]
    first, second = (RunSpec(["key"], max_gap=4).find(half, "time") for half in halves)
    expected = [run[:4] for run in reference_runs(histories, 4, by_value=False)]
    assert_same_rows(merge_overlapping(first.union(second), ["key"], 4), expected)
