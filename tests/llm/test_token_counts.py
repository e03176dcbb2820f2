"""Tests for token counts and IDs against the reference tokenizer libraries."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelake.llm import queries
from chargelake.llm.token_counts import with_token_counts
from chargelake.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    load_encoder,
    resolve_tokenizer_path,
)
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

BYTE_LEVEL_TOKENIZER = queries.BYTE_TOKENIZER
TOKENIZER_FILES = [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", queries.PIECE_MODEL]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\uffffaé7'.<中",
    "  ",
    "'s",
    "<|endoftext|>",
]
edge_case_fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)
edge_case_texts = st.lists(edge_case_fragments, max_size=30).map("".join)


@cache
def library_encoder(name: str):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_reference_tokenizer(
    name: str, texts: list[str], batch_bytes: int
) -> None:
    encoder = load_encoder(resolve_tokenizer_path(name))
    text_array = pa.array(texts, pa.string())
    expected = [library_encoder(name)(text) for text in texts]
    packed = encoder.encode(text_array, batch_bytes).to_pylist()
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed] == expected
    assert encoder.lengths(text_array, batch_bytes).tolist() == [
        len(ids) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(edge_case_texts, max_size=4),
    batch_bytes=st.sampled_from([3, 17, 1000]),
)
def test_batch_boundaries_do_not_change_token_ids(name, texts, batch_bytes):
    assert_matches_reference_tokenizer(name, texts, batch_bytes)


def test_full_vocabulary_and_low_code_points_match_reference_tokenizer():
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    char_samples = [
        f"a{chr(code)}b {chr(code)}1 .{chr(code)}  {chr(code)}" for code in range(0x900)
    ]
    assert_matches_reference_tokenizer(
        BYTE_LEVEL_TOKENIZER, tokens + char_samples, 2**20
    )


def test_batch_sizes_are_balanced_for_skewed_text_lengths():
    texts = pa.array(
        [
            "tiny",
            generate_text(1, 20_000),
            *(generate_text(seed, 5) for seed in range(300)),
        ]
    )
    batches, _ = load_encoder(
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).balanced_batches(texts, 10_000)
    sizes = [len("".join(batch.to_pylist()).encode()) for batch in batches]
    assert len(sizes) > 10 and max(sizes) < 10_050 and max(sizes) - min(sizes) < 50


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_rows_without_truncation(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)] * 2
    ids = [None, *range(len(EDGE_CASE_TEXTS))] * 2
    docs_df = with_colliding_columns(documents(spark, texts, ids))
    counts_df = with_token_counts(
        docs_df, resolve_tokenizer_path(name), batch_bytes=5_000
    )
    assert counts_df.columns == docs_df.columns
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [
            (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
            for doc_id, text in zip(ids, texts)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(
        documents(spark, []), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).isEmpty()


def test_query_counts_tokens_in_all_documents_without_extra_shuffle(spark, small_data):
    docs_df = load_table(spark, small_data, "documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(library_encoder(BYTE_LEVEL_TOKENIZER)(text)),
            count > 1024,
        )
        for doc_id, text in collect_tuples(docs_df.select("doc_id", "text"))
    ]
    assert_same_rows(queries.token_counts(spark, small_data), expected)
    assert "Exchange" not in get_physical_plan(
        with_token_counts(docs_df, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )
