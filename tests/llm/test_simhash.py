"""Tests for SimHash fingerprints, edges and clusters against a brute-force reference."""

import random

import numpy as np
import pytest

from chargelake.llm import queries
from chargelake.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from chargelake.operators.frames import create_literal_df
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import min_reachable_nodes, simhash
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def signed(value: int) -> int:
    return int(np.uint64(value).view(np.int64))


def expected_cluster_ids(hashes: list[int], max_distance: int) -> list[int]:
    return min_reachable_nodes(
        len(hashes), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 4), (2, 32), (2, 7), (3, 16)]
)
def test_connected_components_match_brute_force(spark, distance, segments):
    rng = random.Random(segments)
    hashes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    # These have equal bit counts in every segment but a large Hamming distance.
    hashes = sorted({*hashes, 0x5555555555555555, 0xAAAAAAAAAAAAAAAA})
    fingerprints = [signed(value) for value in hashes]
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges_df = build_fingerprint_edges(
        fingerprints_df, SimHashSettings(3, distance, segments), bucket_points=400
    )
    edges = {frozenset(edge) for edge in collect_tuples(edges_df)}
    cluster_ids = min_reachable_nodes(
        len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in edges
    )
    assert cluster_ids == expected_cluster_ids(hashes, distance)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = {signed(1 << a | 1 << b) for a in range(64) for b in range(64)}
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert build_fingerprint_edges(df, SimHashSettings()).count() < len(
        SimHashSettings().free_axes()
    ) * len(fingerprints)


def test_clusters_edge_case_rows(spark):
    base = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "oNE ",
        "É b",
        "é B",
        "a b c d",
        base,
        f"{base} and more",
        base,
    ]
    hashes = [simhash(text) for text in texts]
    expected = [
        *zip(range(len(texts)), map(signed, hashes), expected_cluster_ids(hashes, 2))
    ]
    docs_df = documents(
        spark, [*texts, "one", None, "alone"], [*range(len(texts)), None, 0, None]
    )
    expected += [(None, *expected[texts.index("One")][1:]), expected[0]]
    expected += [(None, signed(simhash("alone")), None)]
    assert_same_rows(cluster_by_simhash(with_colliding_columns(docs_df)), expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    base = generate_text(1, 5_000)
    texts = [base, f"{base} more", base, base, None, "", "other", "nameless"]
    docs_df = with_colliding_columns(
        documents(spark, texts, [2, 3, 2, None, 8, 7, 2, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, base), (7, ""), (2, "other"), (None, "nameless")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    docs_df = load_table(spark, small_data, "documents").orderBy("doc_id")
    ids, texts = zip(*collect_tuples(docs_df.select("doc_id", "text")))
    hashes = [simhash(text) for text in texts]
    expected = zip(
        ids,
        map("{:016x}".format, hashes),
        (ids[i] for i in expected_cluster_ids(hashes, 2)),
    )
    assert_same_rows(queries.simhash_duplicates(spark, small_data), expected)
