"""Tests for external suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import tracemalloc
from contextlib import closing
from os.path import commonprefix

import numpy as np
import pytest

from chargelake.llm import queries
from chargelake.llm.anchors import split_into_fragments
from chargelake.llm.external import PagedArray, PriorityQueue, SpillSpace
from chargelake.llm.induced_sorting import iter_sorted_suffixes
from chargelake.llm.suffix_dedup import ShardSettings, remove_repeated_substrings
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)


def to_paged_array(text: bytes, spill_space: SpillSpace) -> PagedArray:
    symbols = PagedArray(spill_space, np.uint16)
    symbols.extend(np.frombuffer(text, np.uint8))
    symbols.end_with(0)
    return symbols


def digest_and_text(kept_bytes: bytes) -> tuple[str, str]:
    return hashlib.sha256(kept_bytes).hexdigest(), kept_bytes.decode(errors="replace")


def assert_removes_repeated_spans(spark, texts, window, ids=None, **options) -> None:
    docs_df = with_colliding_columns(documents(spark, texts, ids))
    deduplicated_df = remove_repeated_substrings(docs_df, window, **options)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (text, *result)
        for text, result in zip(texts, remove_repeated_spans(texts, window))
    ]
    assert_same_rows(
        deduplicated_df.select("text", "removed_spans", "kept_bytes"), expected
    )


def test_spilled_priority_queue_sorts_keys_and_cleans_up_files(tmp_path):
    keys = np.random.default_rng(0).integers(500, size=(40, 100))
    with closing(SpillSpace(str(tmp_path / "pages"), 2**14)) as spill_space:
        queue = PriorityQueue(spill_space, keys.view([("key", np.int64)]))
        assert np.concatenate([*queue.drain()])["key"].tolist() == sorted(keys.ravel())
        assert spill_space.spilled_pages
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [600, 20_000, 2**20])
@pytest.mark.parametrize("limit", [1, 6, 1000])
def test_suffix_order_and_lcp_lengths_match_brute_force(tmp_path, memory_bytes, limit):
    rng = random.Random(limit)
    texts = [
        b"",
        b"a",
        b"a" * 70,
        b"abcdefg",
        b"gfedcba",
        b"mississippi",
        b"ab" * 40 + b"b" * 30,
    ]
    texts += [bytes(rng.choices(b"abcde"[:size], k=45)) * 3 for size in range(2, 6)]
    for text in texts:
        order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
        lcp_lengths = [
            len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
        ]
        with closing(SpillSpace(str(tmp_path / "pages"), memory_bytes)) as spill_space:
            blocks = iter_sorted_suffixes(
                to_paged_array(text, spill_space), spill_space, limit
            )
            actual = [row[1:] for block in blocks for row in block.tolist()]
        assert actual == list(
            zip(order, [0, *(min(length, limit) for length in lcp_lengths)])
        )


def test_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = (generate_text(1, 20_000) * 2).encode()
    suffix_count = 0
    with closing(SpillSpace(str(tmp_path / "pages"), 2**19)) as spill_space:
        symbols = to_paged_array(text, spill_space)
        tracemalloc.start()
        for block in iter_sorted_suffixes(symbols, spill_space, 50):
            prefixes = [text[pos : pos + 20] for pos in block["position"][::20]]
            assert prefixes == sorted(prefixes, reverse=True)
            suffix_count += len(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert suffix_count == len(text) and peak_bytes < 8 * len(text)


@pytest.mark.parametrize("window", [1, 2, 9, 40])
def test_each_window_belongs_to_exactly_one_bounded_fragment(window, monkeypatch):
    monkeypatch.setattr("chargelake.llm.anchors._SLAB_WINDOWS", 700)
    texts = [generate_text(1, 400).encode(), b"", b"short", b"abc" * 600, b"z" * 900]
    offsets = np.cumsum([0, *map(len, texts)])
    fragments = split_into_fragments(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window
    )
    windows = [
        (text_index, pos, anchor)
        for text_index, start, size, anchor, _ in zip(*fragments)
        for pos in range(start, start + size - window + 1)
    ]
    expected_positions = [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    assert [entry[:2] for entry in windows] == expected_positions
    window_anchors = {
        (texts[text_index][pos : pos + window], anchor)
        for text_index, pos, anchor in windows
    }
    assert (
        len(window_anchors) == len(dict(window_anchors))
        and fragments.size.max() <= 3 * window
    )


@pytest.mark.parametrize(
    ("window", "shards"),
    [
        (40, ShardSettings()),
        (12, ShardSettings(usual_bytes=2_000, memory_bytes=2**15)),
        (40, ShardSettings(anchor_bytes=120)),
    ],
    ids=["in-memory", "spilling", "crowded-anchors"],
)
def test_removes_duplicate_texts_shared_passages_and_overlaps(spark, window, shards):
    rng = random.Random(window)
    passage = generate_text(99, 12)
    texts = [
        generate_text(seed, 30) + passage + generate_text(seed + 50, 10)
        for seed in range(8)
    ]
    texts += [
        apply_random_edits(texts[0], 3, rng),
        apply_random_edits(texts[0], 1, rng),
        texts[1],
        texts[1],
    ]
    texts += [
        "q" * window,
        "w" * (window + 1),
        "xyz" * window + generate_text(7, 20),
        generate_text(8, 9) * 2,
    ]
    # Concatenated, the last two texts match a window of another text. This must not count as a duplicate.
    texts += [
        generate_text(70, 30),
        generate_text(70, 30)[: window // 2],
        generate_text(70, 30)[window // 2 : window],
    ]
    assert_removes_repeated_spans(spark, texts, window, shards=shards)


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_000:66_000],
        *[generate_text(2, 40)] * 2,
        generate_text(3, 40),
    ]
    assert_removes_repeated_spans(
        spark, texts, 100, [*[None] * (len(texts) - 3), 1, 1, 1]
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 200)]], ids=["none", "null", "unique"]
)
def test_removes_nothing_without_duplicates(spark, texts):
    assert_removes_repeated_spans(spark, texts, 100)


def test_whole_characters_extends_spans_to_character_boundaries(spark):
    docs_df = documents(spark, ["Aé shared part éB", "C© shared part èD"])
    deduplicated_df = remove_repeated_substrings(docs_df, 10, whole_characters=True)
    assert_same_rows(deduplicated_df.select("kept_bytes"), [(b"AB",), (b"CD",)])


def test_query_matches_brute_force(spark, small_data):
    ids, texts = zip(
        *collect_tuples(
            load_table(spark, small_data, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            *digest_and_text(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, remove_repeated_spans(texts, 400)
        )
    ]
    result_df = queries.repeated_passages(spark, small_data)
    assert_same_rows(result_df, expected)


def test_query_measures_passage_length_in_bytes_not_words(spark, tmp_path):
    # Synthetic shared passages: 80 words in 399 bytes, and a single 400-byte word.
    short = " ".join(f"w{n:03}" for n in range(80))
    long = "".join(f"x{n:03}" for n in range(100))
    texts = [f"A{short}B", f"C{short}D", f"E{long}F", f"G{long}H"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path)).drop("kept_sha256")
    unchanged_rows = [(0, 401, 0, 0, texts[0]), (1, 401, 0, 0, texts[1])]
    assert_same_rows(
        result_df, [*unchanged_rows, (2, 402, 400, 1, "EF"), (3, 402, 400, 1, "GH")]
    )


def test_query_returns_remaining_text_as_valid_utf8(spark, tmp_path):
    # Synthetic data. "é" and "è" share their first byte, so the removed span ends mid-character.
    passage = generate_text(1, 90)
    other_passage = generate_text(2, 90)
    unique_text = generate_text(3, 90)
    texts = [
        f"A{passage}B",
        f"C{passage}D",
        f"E{other_passage}é",
        f"F{other_passage}è",
        unique_text,
        None,
    ]
    expected_bytes = [b"AB", b"CD", b"E\xa9", b"F\xa8", unique_text.encode(), b""]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "kept_sha256", "text"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *digest_and_text(data))
            for doc_id, data in enumerate(expected_bytes)
        ],
    )
