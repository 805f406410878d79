import math
from collections import Counter
from itertools import groupby

import pytest

from skyledger.llm.mixing import MixTarget, mix_sources, source_weights
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_native,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)

TOKENS = [900_000, 90_000, 9000, 1000]
ROWS = [
    (
        n,
        generate_text(n, 5 + n % 11),
        "aa",
        "web" if n % 10 else "books" if n % 100 else None,
    )
    for n in range(3000)
]


def compute_weights(spark, **target_kwargs):
    sources = spark.createDataFrame(
        [(tokens,) for tokens in TOKENS], "tokens bigint"
    ).coalesce(1)
    return sorted(
        source_weights(sources, MixTarget(**target_kwargs)).collect(), reverse=True
    )


def test_exponent_achieves_target_entropy(spark):
    rows = compute_weights(spark, entropy=0.8, max_epochs=1000)
    powers = [tokens ** rows[0].exponent for tokens in TOKENS]
    assert [row.weight for row in rows] == pytest.approx(
        [power / sum(powers) for power in powers]
    )
    assert (
        0.8
        <= -sum(row.weight * math.log(row.weight, len(rows)) for row in rows)
        < 0.80001
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    assert (
        2.999
        < compute_weights(spark, entropy=1, max_epochs=3)[-1].weight
        * sum(TOKENS)
        / TOKENS[-1]
        <= 3
    )


def test_extreme_targets_give_proportional_or_uniform_weights(spark):
    assert [row.quota for row in compute_weights(spark, entropy=0.1)] == TOKENS
    assert [
        row.quota for row in compute_weights(spark, entropy=1, max_epochs=1)
    ] == TOKENS
    assert [
        row.weight for row in compute_weights(spark, entropy=1, max_epochs=999)
    ] == pytest.approx([0.25] * 4, rel=1e-4)
    with pytest.raises(ValueError):
        MixTarget(budget=5, max_epochs=4)


def test_sources_meet_quotas_and_reshuffle_blocks_each_epoch(spark, no_broadcasts):
    mixture = mix_sources(documents(spark, ROWS), MixTarget(entropy=0.9, max_epochs=5))
    assert_native(mixture)
    rows = mixture.sort("position").collect()
    budget = sum(len(words(row[1])) for row in ROWS)
    for source in ("web", "books", None):
        sampled = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.n_tokens for row in sampled) - sampled[0].weight * budget) <= 8
        )
        sample_counts = Counter(row.doc_id for row in sampled)
        distinct_counts = {sample_counts[row[0]] for row in ROWS if row[3] == source}
        assert (
            max(distinct_counts) - min(distinct_counts) <= 1
            and max(distinct_counts) <= 5
        )
    block_runs = [
        key
        for key, _ in groupby(
            (row.epoch, row.block) for row in rows if row.source is None
        )
    ]
    first, second = (
        [block for epoch, block in block_runs if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert (
        len(set(block_runs)) == len(block_runs)
        and first != second
        and sorted(first) == sorted(second)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_positions(docs, seed):
        return sorted(
            mix_sources(docs, seed=seed, tokens_column="n_chars")
            .select("doc_id", "position")
            .collect()
        )

    docs = documents(spark, ROWS)
    assert (
        sample_positions(docs, 0)
        == sample_positions(docs.repartition(7), 0)
        != sample_positions(docs, 1)
    )


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mixture = mix_sources(docs, MixTarget(entropy=0, budget=2))
    expected = [
        (row[0], len(words(row[1])), epoch, "extra")
        for row in make_edge_case_rows()[3:]
        for epoch in (0, 1)
    ]
    assert_same_rows(mixture.select("doc_id", "n_tokens", "epoch", "rank"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows)).collect() == []
