"""Tests that sequence packing preserves every token and respects all sequence limits."""

import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargelake.errors import ConfigurationError
from chargelake.llm import packing, queries
from chargelake.llm.packing import (
    SequenceLimits,
    pack,
    tokenize_into_pieces,
    document_parts,
)
from chargelake.llm.tokenizer import TOKEN_ID_DTYPE, resolve_tokenizer_path
from chargelake.operators.frames import create_literal_df
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_and_get_sequence_sizes(packed_df, limits: SequenceLimits) -> list[int]:
    """Assert that each sequence is contiguous and within ``limits``, and return the token counts."""
    sizes = []
    rows = sorted(
        collect_tuples(
            packed_df.select("sequence_id", "offset", "length", "loss_tokens")
        )
    )
    for _, sequence_rows in groupby(rows, lambda row: row[0]):
        _, offsets, lengths, loss_token_counts = zip(*sequence_rows)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert (
            len(lengths) <= limits.segments
            and sum(loss_token_counts) <= limits.loss_tokens
        )
        sizes.append(sum(lengths))
    assert max(sizes) <= limits.tokens
    return sizes


def test_dot_product_heuristic_pairs_complementary_pieces():
    token_counts = np.array([50, 50, 50, 50])
    loss_token_counts = np.array([5, 5, 40, 40])
    sequence_ids, _ = packing.place(
        token_counts, loss_token_counts, SequenceLimits(100, 8, 45)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


def test_rejects_oversized_pieces_and_invalid_limits():
    with pytest.raises(ConfigurationError):
        packing.place(np.array([9]), np.array([9]), SequenceLimits(8, 8, 8))
    with pytest.raises(ConfigurationError):
        SequenceLimits(segments=0)


def test_query_packs_every_token_once_with_low_padding(spark, small_data, encode):
    packed_df = queries.packed_sequences(spark, small_data)
    expected = []
    for doc_id, text in collect_tuples(
        load_table(spark, small_data, "documents").select("doc_id", "text")
    ):
        token_ids = np.array([*encode(text), 0], TOKEN_ID_DTYPE)
        pieces = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in pieces.items()
        ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sizes = check_and_get_sequence_sizes(
        packed_df.withColumn("loss_tokens", F.col("length")), queries.SEQUENCE
    )
    assert sum(sizes) > 0.97 * 1024 * len(sizes)


def test_conversation_packing_respects_all_limits(spark, small_data, path):
    limits = SequenceLimits(512, 3, 200)
    turns_df = load_table(spark, small_data, "conversations")
    examples = packing.build_conversation_examples(turns_df)
    pieces = tokenize_into_pieces(examples, "conv_id", F.col("parts"), path, limits)
    packed_df = pack(pieces, limits, group_pieces=50)
    total_tokens = pieces.filter("start = 0").agg(F.sum("example_tokens")).first()[0]
    assert sum(check_and_get_sequence_sizes(packed_df, limits)) == total_tokens
    repacked_df = pack(pieces.repartition(5), limits, group_pieces=50)
    assert_same_rows(repacked_df, collect_tuples(packed_df))


def test_assembled_sequence_has_token_ids_and_loss_mask(spark, path, encode):
    # Synthetic conversation turns.
    turns = [
        (7, 1, "assistant", " Blue."),
        (7, 0, "user", "Which colour?"),
        (7, None, None, None),
    ]
    turns_df = create_literal_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    limits = SequenceLimits(10, 2, 10)
    examples = packing.build_conversation_examples(turns_df)
    pieces = tokenize_into_pieces(
        examples, "conv_id", F.col("parts"), path, limits, end_id=5
    )
    (sequence,) = packing.assemble_sequences(
        pack(pieces, limits), limits, pad_id=9
    ).collect()
    token_ids = [*encode("Which colour?"), *encode(" Blue."), 5]
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == [
        *token_ids,
        9,
        9,
        9,
        9,
    ]
    assert list(sequence.loss_mask) == [0, 0, 0, 1, 1, 1, 0, 0, 0, 0]
    assert sequence.segment_lengths == [6]


def test_packs_edge_case_rows_without_truncation(spark, path, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5_000)] * 2
    limits = SequenceLimits(64, 4, 64)
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS))] * 2
    docs = with_colliding_columns(documents(spark, texts, doc_ids))
    pieces = tokenize_into_pieces(docs, "doc_id", document_parts(), path, limits)
    packed_df = pack(
        pieces.withColumns(dict.fromkeys(["group", "offset"], F.lit("own"))),
        limits,
        100,
    )
    check_and_get_sequence_sizes(packed_df, limits)
    expected = [
        (
            doc_id,
            start,
            np.array(token_ids[start : start + 64], TOKEN_ID_DTYPE).tobytes(),
            "own",
        )
        for doc_id, token_ids in zip(doc_ids, ([*encode(text), 0] for text in texts))
        for start in range(0, len(token_ids), 64)
    ]
    assert_same_rows(packed_df.select("example_id", "start", "ids", "group"), expected)


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_piece_placements(documents(spark, [])).isEmpty()
