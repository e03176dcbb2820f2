"""Tests for the Viterbi encoder and the decoder against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chargelake.llm import queries
from chargelake.llm.pieces import (
    PieceCodec,
    load_codec,
    with_decoded_text,
    with_piece_ids,
)
from chargelake.llm.tokenizer import TOKEN_ID_DTYPE, resolve_tokenizer_path
from chargelake.sources.tables import load_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def encode_to_token_ids(
    codec: PieceCodec, texts: list[str], batch_bytes: int = 50
) -> list[list[int]]:
    packed = codec.encode(pa.array(texts, pa.string()), batch_bytes).to_pylist()
    return [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed]


@deterministic_settings
@given(texts=st.lists(st.text(" ▁\netaoins.=-1é") | st.text(), max_size=4))
def test_viterbi_encoding_matches_bpe_merges(path, library, texts):
    assert encode_to_token_ids(load_codec(path), texts) == [
        library.encode(text) for text in texts
    ]


def test_repeated_spaces_with_tied_scores_match_sentencepiece(path, library):
    texts = [
        f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "b", "7")
    ]
    assert encode_to_token_ids(load_codec(path), texts) == [
        library.encode(text) for text in texts
    ]


def test_cache_eviction_does_not_change_encoding(path, library, monkeypatch):
    monkeypatch.setattr("chargelake.llm.pieces.REMEMBERED_WORDS", 40)
    monkeypatch.setattr("chargelake.llm.pieces.REMEMBERED_STEPS", 40)
    text = generate_text(3, 2_000)
    assert encode_to_token_ids(PieceCodec(path), [text], 300) == [library.encode(text)]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_handles_unknown_characters_and_user_defined_symbols(tmp_path, kind):
    # The pieces and their scores are synthetic.
    rng, model = random.Random(kind), ModelProto()
    model.trainer_spec.model_type = kind
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.pieces.add(piece="[x]", type=ModelProto.SentencePiece.USER_DEFINED)
    subwords = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    for piece in sorted({*"▁abc", *subwords, *(f"▁{text}" for text in subwords[:20])}):
        model.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    (tmp_path / "small.model").write_bytes(model.SerializeToString())
    codec = PieceCodec(str(tmp_path / "small.model"))
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())

    texts = ["".join(rng.choices([*"aaabbbccc  z", "[x]"], k=40)) for _ in range(200)]
    expected = [reference.encode(text) for text in texts]
    assert encode_to_token_ids(codec, texts) == expected
    assert codec.decode(pa.array(expected)).to_pylist() == reference.decode(expected)


@deterministic_settings
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999)))
def test_decoding_arbitrary_ids_matches_sentencepiece(path, library, ids):
    decoded = load_codec(path).decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids)]


def test_edge_case_rows_round_trip(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)] * 2
    docs_df = with_colliding_columns(documents(spark, texts, [None] * len(texts)))
    encoded_df = with_piece_ids(docs_df, path)
    assert encoded_df.columns == docs_df.columns
    # The SentencePiece whitespace marker is the only character that does not round-trip.
    non_null_texts = [text or "" for text in texts]
    assert_same_rows(
        with_decoded_text(encoded_df, path).select("text", "piece_ids", "lossless"),
        [
            (text.replace("▁", " "), library.encode(text), "▁" not in text)
            for text in non_null_texts
        ],
    )


def test_decoding_handles_null_empty_and_out_of_range_ids(spark, path, library):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(NULL, -1, 99999)) t(piece_ids)"
    )
    expected = [("",), ("",), (library.decode([0, 0, 0]),)]
    assert_same_rows(with_decoded_text(ids_df, path).select("text"), expected)
    assert with_decoded_text(with_piece_ids(documents(spark, []), path), path).isEmpty()


def test_query_encodes_all_documents(spark, small_data, library):
    docs = collect_tuples(
        load_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), True, ids) for doc_id, text in docs
    ]
    assert_same_rows(queries.piece_round_trip(spark, small_data), expected)
