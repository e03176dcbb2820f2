"""Tests for embedding deduplication and top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from chargelake.llm.embedding_dedup import (
    cluster_embeddings,
    find_candidate_pairs,
    quantize,
)
from chargelake.llm.top_k import to_sparse_vectors, top_k_search
from chargelake.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.brute_force import min_reachable_nodes
from tests.llm.made_up import with_colliding_columns

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def make_clustered_vectors(count: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their cosine similarity matrix, with many pairs just above and below 0.98."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(6, dim))
    vectors = rng.choice(centroids, count) + 0.16 * rng.normal(size=(count, dim))
    vectors[-20:] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors, unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("size", [2, 64, 1100])
@pytest.mark.parametrize("threshold", [-0.5, 0.98])
def test_candidates_include_all_similar_pairs_and_exclude_distant_pairs(
    size, threshold
):
    vectors, similarities = make_clustered_vectors(600, size)
    is_candidate = np.zeros((600, 600), bool)
    indices = np.arange(600)
    for pairs in find_candidate_pairs(quantize(vectors), indices, indices, threshold):
        is_candidate[pairs] = True
    assert is_candidate[np.triu(similarities >= threshold, 1)].all()
    assert not is_candidate[similarities < threshold - 0.03].any()


@pytest.mark.parametrize(
    ("group_column", "block_vectors"), [("label", 4096), (None, 70)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, group_column, block_vectors
):
    vectors, similarities = make_clustered_vectors(300, 24)
    labels = np.arange(300) % 2
    adjacency = (similarities >= 0.98) & (
        (labels[:, None] == labels) | (group_column is None)
    )
    component_ids = min_reachable_nodes(300, lambda a, b: adjacency[a, b])
    embeddings_df = table(
        spark, list(zip(range(300), vectors.tolist(), labels.tolist()))
    )
    clustered_df = cluster_embeddings(
        embeddings_df, 0.98, group_column=group_column, block_vectors=block_vectors
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(300)
    ]
    assert_same_rows(clustered_df.drop("embedding", "label"), expected)


def test_invalid_vectors_are_singletons_and_extreme_vectors_cluster_by_direction(spark):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS, [0.0, -0.0], []]] + [
        ([1.0, 1.0], None)
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))]
    rows += [
        (50, [1e300, 1e300], 1),
        (51, [1e-300, 1e-300], 1),
        *[(52, [1.0, 1.0], 1)] * 2,
    ]
    expected += [(50, 3, 50, True), (51, 3, 50, False), *[(52, 3, 50, False)] * 2]
    rows += [(None, [1.0, 1.0], 1), (60, [1.0, 1.0, 0.0], 1)]
    expected += [(None, 0, None, True), (60, 0, 60, True)]
    clustered_df = cluster_embeddings(with_colliding_columns(table(spark, rows)))
    assert_same_rows(
        clustered_df.select("vec_id", "n_links", "component_id", "kept"), expected
    )


@pytest.mark.parametrize(
    ("density", "magnitude", "k"),
    [(1.0, 1, 5), (0.05, 1, 5), (0.9, 0.004, 3), (1.0, 5_000, 400)],
)
def test_search_returns_top_k_and_breaks_ties_by_smallest_id(
    spark, density, magnitude, k
):
    rng = np.random.default_rng(k)
    vectors = magnitude * rng.normal(size=(300, 20)) * (rng.random((300, 20)) < density)
    vectors[200:] = vectors[0]
    quantized = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for query_id in range(0, 300, 3):
        scores = (quantized @ quantized[query_id]).tolist()
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    corpus_df = to_sparse_vectors(
        table(spark, [(*row, None) for row in enumerate(vectors.tolist())])
    )
    result_df = top_k_search(
        corpus_df.filter("id % 3 = 0"), corpus_df, k, shard_rows=70, block_queries=60
    )
    assert_same_rows(result_df, expected)


def test_search_handles_edge_case_rows(spark):
    rows = [(0, [1.0, -0.001]), (2, [-1.0])] * 2 + [(1, []), (None, [9.0])]
    rows += [*enumerate([*INVALID_VECTORS, [1e30, 1.0]], 10)]
    corpus_df = to_sparse_vectors(
        with_colliding_columns(table(spark, [(*row, None) for row in rows]))
    )
    result_df = top_k_search(
        corpus_df.filter("id = 0 OR id >= 10"), corpus_df, 5, shard_rows=1
    )
    assert_same_rows(result_df, [(0, 1, 1, 0), (0, 2, 2, -65_536), (0, 3, 2, -65_536)])
    self_match_df = top_k_search(
        corpus_df.filter("id = 2"), corpus_df, 1, skip_own_id=False
    )
    assert_same_rows(self_match_df, [(2, 1, 2, 65_536)])


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).isEmpty()
    assert top_k_search(*[to_sparse_vectors(table(spark, []))] * 2, k=5).isEmpty()
