import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on, lookup_join
from skyledger.operators.ranking import (
    first_row_per_key,
    medians,
    percentile_position,
    top_ranked_rows,
    values_at_positions,
    with_running_total,
)
from tests.comparison import assert_same_rows


def test_exact_quantiles_of_weighted_values(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(400)],
        "tight": [20 + rng.random() / 1e6 for _ in range(100)],
        "extreme": [-1e308, -1.0, 0.0, 1e-300, 1e308, 1.5e308, 1.7e308],
        None: [3.0],
    }
    rows = [
        (key, value, rng.randint(1, 4))
        for key, values in groups.items()
        for value in values
    ]
    histogram = spark.createDataFrame(rows, "key string, value double, weight bigint")
    expanded = {
        key: sorted(v for k, v, weight in rows if k == key for _ in range(weight))
        for key in groups
    }
    percentiles = (1, 50, 95, 100)
    assert_same_rows(
        values_at_positions(
            histogram,
            ["key"],
            "value",
            "weight",
            {f"p{p}": percentile_position(p) for p in percentiles},
        ),
        [
            (k, len(v), *[v[math.ceil(len(v) * p / 100) - 1] for p in percentiles])
            for k, v in expanded.items()
        ],
    )
    assert_same_rows(
        medians(histogram, ["key"], "value", "weight"),
        [
            (k, len(v), statistics.median_low(v) / 2 + statistics.median_high(v) / 2)
            for k, v in expanded.items()
        ],
    )


def test_running_total_carries_across_buckets(spark):
    df = spark.range(30).selectExpr("if(id < 20, NULL, 'b') AS key", "id")
    totals = with_running_total(
        df, ["key"], "id", F.col("id"), F.floor(F.col("id") / 7), into="total"
    )
    expected = [
        (None, n, sum(range(n + 1))) if n < 20 else ("b", n, sum(range(20, n + 1)))
        for n in range(30)
    ]
    assert_same_rows(totals, expected)


def test_top_ranked_rows_includes_all_ties_with_equal_rank(spark):
    groups = {"a": [9, 9, 5, 5, 5, 1], None: [7, 7, 7, 7, 6], "c": [2]}
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    ranked = top_ranked_rows(
        spark.createDataFrame(rows, "key string, n int, value int"),
        ["key"],
        "value",
        3,
        ["n"],
        "rank",
    )
    rows_with_rank = [
        (*row, 1 + sum(other > row[2] for other in groups[row[0]])) for row in rows
    ]
    assert_same_rows(ranked, [row for row in rows_with_rank if row[3] <= 3])


def test_first_row_per_key_preserves_entire_row(spark):
    rows = [
        ("x", None, 1, "old"),
        (None, None, 2, "z"),
        ("a", None, 2, None),
        ("z", None, None, "z"),
    ]
    df = spark.createDataFrame(
        rows, "first string, key string, version int, last string"
    )
    assert first_row_per_key(
        df, ["key"], map(F.desc, ["version", "first"])
    ).collect() == [("a", None, 2, None)]


@pytest.fixture
def skewed(spark):
    facts = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup = spark.createDataFrame(
        [(1, "hot"), (1, "again"), (None, "null"), (5, "cold")], "key int, label string"
    )
    return facts, lookup


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salting_hot_keys_preserves_join_result(skewed, no_broadcasts, how):
    assert_same_rows(
        lookup_join(*skewed, ["key"], ["id"], how, rows_per_task=50),
        join_on(*skewed, ["key"], how),
    )


@pytest.mark.parametrize("counted_in", [None, "known_rows"])
def test_hot_key_is_distributed_across_tasks(
    skewed, no_broadcasts, no_coalescing, counted_in
):
    facts, lookup = skewed
    lookup = lookup.withColumn("known_rows", F.expr("if(label = 'hot', 1000, 1)"))
    joined = lookup_join(
        facts, lookup, ["key"], ["id"], rows_per_task=50, counted_in=counted_in
    )
    joined = joined.withColumn("task", F.spark_partition_id())
    task_row_counts = [
        row["count"]
        for row in joined.filter("label = 'hot'").groupBy("task").count().collect()
    ]
    assert sum(task_row_counts) == 1000
    assert max(task_row_counts) < 400
