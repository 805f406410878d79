import math

import numpy as np
import pytest

from skyledger.llm.embedding_dedup import (
    HashTables,
    mean_cosine,
    near_duplicate_vectors,
)
from tests.comparison import assert_same_rows
from tests.llm.test_simhash import reference_components
from tests.llm.texts import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each input vector, generate a random unit vector with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_tiled_dense_cluster_matches_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((300, 32))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.96
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            3 * make_vectors_at_cosine(rng, base_vectors[1:40], 0.95),
            base_vectors[[1, 1, 50]],
            cluster[:2],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(components[n]), n == min(components[n]))
        for n in range(len(vectors))
    ]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    actual = near_duplicate_vectors(df, recall=1 - 1e-9, bucket_size=40, tile_size=32)
    assert_same_rows(actual, expected)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 64))
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(rng, vectors[:1000], 0.9001),
            make_vectors_at_cosine(rng, vectors[1000:], 0.8999),
        ]
    )
    actual = near_duplicate_vectors(make_vectors_df(spark, enumerate(vectors.tolist())))
    link_counts = dict(actual.select("vec_id", "n_links").collect())
    assert sum(link_counts[n] for n in range(1000)) >= 970
    assert sum(link_counts[n] for n in range(1000, 2000)) == 0


def test_mean_cosine_averages_all_pairs(spark):
    vectors = [[1.0, 0.0], [5.0, 0.0], [3.0, 4.0], [1.0, 0.0, 0.0]]
    assert mean_cosine(make_vectors_df(spark, enumerate(vectors))) == round(
        (1 + 0.6 + 0.6) / 6, 2
    )
    assert mean_cosine(make_vectors_df(spark, enumerate(vectors[:1]))) == 0


def test_anisotropic_vectors_get_small_buckets_without_losing_recall(spark):
    rng = np.random.default_rng(3)
    anisotropic_vectors = make_vectors_at_cosine(
        rng, np.ones((2000, 128)), math.sqrt(0.5)
    )
    vectors = np.vstack(
        [
            anisotropic_vectors,
            make_vectors_at_cosine(rng, anisotropic_vectors[:1000], 0.9001),
        ]
    )
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    lsh = HashTables.sized_for(
        len(vectors), 0.9, 0.99, 100, usual_cosine=mean_cosine(df)
    )
    bucket_sizes = [
        np.unique_counts(table).counts for table in lsh.buckets(vectors, lsh.tables).T
    ]
    assert np.mean([np.average(sizes, weights=sizes) for sizes in bucket_sizes]) < 150
    assert (
        near_duplicate_vectors(df, bucket_size=100)
        .filter("vec_id < 1000 AND n_links = 1")
        .count()
        >= 970
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-320, -0.0]),
        (None, [1.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    valid_rows += [(23, [0.0, 1.0])] * 2
    actual = near_duplicate_vectors(
        with_clashing_columns(
            make_vectors_df(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    expected_duplicates = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(23, 1, 23, True)] * 2,
    ]
    assert_same_rows(
        actual,
        [
            *((n, 0, n, True) for n in (*range(len(invalid_vectors)), 22)),
            *expected_duplicates,
        ],
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).isEmpty()


def test_projections_and_tables_scale_with_vector_count(spark):
    small, large = (
        HashTables.sized_for(count, 0.9, 0.99, 512) for count in (10**4, 10**8)
    )
    assert small.projections < large.projections and small.tables < large.tables
    with pytest.raises(ValueError):
        near_duplicate_vectors(make_vectors_df(spark, []), min_cosine=1)
