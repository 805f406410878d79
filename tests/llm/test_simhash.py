import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import simhash
from skyledger.llm.queries import simhash_groups
from skyledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    shard_masks,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_fingerprint(text):
    lowered = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words(text)
    ]
    shingles = [
        " ".join(lowered[start : start + 3])
        for start in range(max(len(lowered) - 2, bool(lowered)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_hamming_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, reference_hamming_pairs(distinct))
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            i,
            fp,
            min((j for j, other in with_ids if other in components[fp]), default=None),
        )
        for i, fp in fingerprints
    ]


def test_query_matches_brute_force(spark, recorded_dir):
    rows = to_tuples(spark.read.parquet(f"{recorded_dir}/documents.parquet"))
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_same_rows(simhash_groups(spark, recorded_dir), expected)


def test_edge_case_rows_match_brute_force(spark, no_broadcasts):
    text = generate_text(1, 2000)
    rows = [
        *make_edge_case_rows(),
        (3, text),
        (2, text.upper() + " more"),
        (None, text),
        (4, "a b a b"),
        (5, "A\n B"),
    ]
    actual = to_tuples(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual],
        reference_groups(rows),
    )


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_small_tiles_and_shards_preserve_components_and_prune_dense_edges(
    spark, radius
):
    rng = random.Random(radius)
    fingerprints = {
        0,
        1,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    }
    random_walk = rng.getrandbits(64)
    cluster_centre = rng.getrandbits(64)
    for _ in range(300):
        random_walk ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        fingerprints |= {random_walk, cluster_centre ^ rng.getrandbits(8)}
    signed = [fp - (fp >> 63 << 64) for fp in fingerprints]
    nodes = spark.createDataFrame([(fp,) for fp in signed], "node bigint")
    edges = to_tuples(link_fingerprints(nodes, radius, tile_size=32, shard_size=64))
    pairs = reference_hamming_pairs(signed, radius)
    assert reference_components(signed, edges) == reference_components(signed, pairs)
    assert radius < 7 or len(set(edges)) < len(pairs) / 2


@pytest.mark.parametrize(
    ("count", "ways"), [(0, 1), (10**6, 4), (10**9, 4), (25 * 10**10, 10), (10**13, 20)]
)
def test_shard_masks_bound_shard_size_and_tolerate_three_bit_flips(count, ways):
    masks = [mask % 2**64 for mask in shard_masks(count)]
    assert len(masks) == ways
    assert all(
        count / 2 ** mask.bit_count() <= 2 * simhash.SHARD_SIZE for mask in masks
    )
    for flipped in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & flipped for mask in masks)


def test_large_corpus_masks_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(
        simhash, "shard_masks", lambda _, *args: shard_masks(10**11, *args)
    )
    rng = random.Random(0)
    originals = [rng.getrandbits(63) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 4)))
        for _ in originals
    ]
    fingerprints = originals + [
        fp ^ flip_mask for fp, flip_mask in zip(originals, flip_masks)
    ]
    edges = to_tuples(
        link_fingerprints(spark.createDataFrame(zip(fingerprints), "node bigint"))
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_hamming_pairs(fingerprints)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (7, generate_text(1, 90)),
        (5, generate_text(1, 90)),
        (None, generate_text(1, 90)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id"),
        zip((5, 900, 903, 904, 905, 906, 907, 908, 908, 909, None, None)),
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
