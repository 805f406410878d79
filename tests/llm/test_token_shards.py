import numpy as np
import pytest

from skyledger.errors import SPARK_ERRORS
from skyledger.llm.permutation import FeistelPermutation
from skyledger.llm.token_shards import read_token_shards, shard_name, write_token_shards
from tests.comparison import assert_same_rows
from tests.llm.test_packing import reference_token_ids
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

END_TOKEN_ID = 60_000
SMALL_SHARD_OPTIONS = {
    "sequence_length": 32,
    "sequences_per_shard": 750,
    "end_id": END_TOKEN_ID,
}
ROWS = [*make_edge_case_rows(), *((n, generate_text(n, n % 40)) for n in range(200))]


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    return shard_dir, write_token_shards(
        with_clashing_columns(documents(spark, ROWS)), shard_dir, **SMALL_SHARD_OPTIONS
    )


def read_shard_bytes(shard_dir):
    return b"".join(path.read_bytes() for path in sorted(shard_dir.glob("*.bin")))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=7)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(10_000)
    orderings = [
        indices,
        *(FeistelPermutation(10_000, key).forward(indices) for key in (1, 2)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).forward(np.array([5]))


def test_unshuffled_shards_contain_each_document_once(spark, shards):
    shard_dir, layout = shards
    rows = read_token_shards(spark, shard_dir).sort("sequence_id").collect()
    assert (
        sorted(row.slot for row in rows)
        == list(range(layout.sequences))
        != [row.slot for row in rows]
    )
    ids = np.frombuffer(b"".join(row.ids for row in rows), "<u2")
    *encoded_docs, padding = np.split(ids, np.flatnonzero(ids == END_TOKEN_ID) + 1)
    assert sorted(doc[:-1].tolist() for doc in encoded_docs) == sorted(
        doc[:-1] for doc in reference_token_ids(r[1] for r in ROWS)
    )
    assert (
        not padding.any()
        and sum(row.n_tokens for row in rows)
        == len(ids) - len(padding)
        == layout.tokens
    )


def test_reader_resumes_from_slot_offset(spark, shards):
    shard_dir, layout = shards
    rows = read_token_shards(spark, shard_dir, first_slot=1507).sort("slot").collect()
    assert (
        layout.shards > 2
        and b"".join(row.ids for row in rows)
        == read_shard_bytes(shard_dir)[1507 * layout.stride :]
    )
    assert (rows[0].shard, rows[0].byte_offset) == (2, 7 * layout.stride)
    assert read_token_shards(spark, shard_dir, first_slot=10**9).isEmpty()


def test_shard_bytes_depend_only_on_rows_and_key(spark, shards, tmp_path):
    reordered = documents(spark, ROWS[::-1]).repartition(5)
    write_token_shards(reordered, tmp_path / "same", passes=1, **SMALL_SHARD_OPTIONS)
    write_token_shards(
        reordered, tmp_path / "other", key=1, passes=1, **SMALL_SHARD_OPTIONS
    )
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(shards[0])
        != read_shard_bytes(tmp_path / "other")
    )
    with pytest.raises(FileExistsError):
        write_token_shards(reordered, tmp_path / "same")


def test_large_token_ids_use_uint32_and_truncated_shard_raises(spark, tmp_path):
    write_token_shards(
        documents(spark, [(1, None), (2, "")]),
        tmp_path,
        sequence_length=2,
        end_id=70_000,
    )
    assert np.frombuffer(read_shard_bytes(tmp_path), "<u4").tolist() == [70_000] * 2
    (tmp_path / shard_name(0)).write_bytes(b"short")
    with pytest.raises(SPARK_ERRORS, match="size"):
        read_token_shards(spark, tmp_path).collect()


def test_empty_input(spark, tmp_path):
    assert write_token_shards(documents(spark, []), tmp_path).shards == 0
    assert_same_rows(read_token_shards(spark, tmp_path), [])
