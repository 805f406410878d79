"""Data skew tests where exact duplicates of one row, including its ID, make up most of the table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import ROWS_PER_RANK, salt_duplicate_ranks
from skyledger.llm.mixing import MixTarget, mix_sources
from skyledger.llm.token_shards import shard_name, write_token_shards
from tests.comparison import assert_same_rows
from tests.llm.test_packing import reference_token_ids
from tests.llm.texts import (
    assert_native,
    documents,
    generate_text,
    with_clashing_columns,
)

ROWS = [
    *[(None, generate_text("crowd", 5))] * (2 * ROWS_PER_RANK),
    *((n, generate_text(n, 5)) for n in range(400)),
]


@pytest.fixture
def docs(spark, no_broadcasts):
    return documents(spark, ROWS)


def test_salted_ranks_are_unique_and_independent_of_partitioning(docs):
    ranked = docs.withColumn("rank", F.xxhash64("doc_id", "text"))
    salted_rows = salt_duplicate_ranks(ranked).collect()
    assert len({row.rank for row in salted_rows}) == len(ROWS)
    assert_same_rows([row[:-1] for row in salted_rows], docs)
    assert_same_rows(salt_duplicate_ranks(ranked.repartition(7)), salted_rows)


def test_mixing_distributes_duplicates_across_blocks(docs):
    mixture = mix_sources(with_clashing_columns(docs), MixTarget(budget=0.5))
    assert_native(mixture)
    block_sizes = Counter(row.block for row in mixture.collect())
    assert (
        block_sizes.total() == len(ROWS) / 2
        and max(block_sizes.values()) < len(ROWS) / 10
    )


def test_shards_preserve_duplicates_regardless_of_partitioning(docs, tmp_path):
    for name, df in {"one": docs, "other": docs.repartition(7)}.items():
        layout = write_token_shards(df, str(tmp_path / name), sequence_length=64)
        assert layout.tokens == sum(
            map(len, reference_token_ids([text for _, text in ROWS]))
        )
    assert (tmp_path / "one" / shard_name(0)).read_bytes() == (
        tmp_path / "other" / shard_name(0)
    ).read_bytes()
