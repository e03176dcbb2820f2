"""SentencePiece encoding (single-pass Viterbi search) and decoding. Neither requires a shuffle.

An Aho-Corasick automaton over the vocabulary scans each word once. At each position, its output
links yield every piece ending there, and each match relaxes the best score for that prefix.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum
is meaningless. For BPE, a transition is valid only if merging the characters of a piece and its
predecessor reproduces those two pieces. Exactly one path consists entirely of valid transitions,
and it matches the output of standard BPE merging.
"""

import codecs
import math
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import (
    WordDictionary,
    byte_view,
    concat_slices,
    list_view,
    is_run_start,
)
from chargelake.llm.rows import column, text_or_empty
from chargelake.llm.tokenizer import (
    BATCH_BYTES,
    SPACE_MARK,
    TOKEN_ID_DTYPE,
    SentencePieceEncoder,
)
from chargelake.shipping import ship_package

REMEMBERED_WORDS = 2**19
REMEMBERED_STEPS = 2**19

_MAX_CACHED_WORD_LENGTH = 32
_PieceType = ModelProto.SentencePiece
_DECODE_ERROR_HANDLER = "replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def with_piece_ids(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` for each full text and a ``lossless`` flag for whether they decode back to it.

    ``model_path`` must point to a unigram or BPE model readable by every executor. The ids match
    the ``sentencepiece`` library's, without BOS or EOS ids. Out-of-vocabulary characters use byte
    fallback if the model has byte pieces, and the unknown id otherwise.

    Null or empty text produces no ids and is lossless. Long texts are encoded in batches of words.
    All rows, including duplicates, are preserved. Other columns pass through unless an output
    column of the same name replaces them. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(_split_into_batches, batches)):
            yield _round_trip(load_codec(model_path), texts)

    encoded = encode(F.make_valid_utf8(text_or_empty(text_column)))
    return docs.withColumns({name: encoded[name] for name in ("piece_ids", "lossless")})


def with_decoded_text(
    df: DataFrame,
    model_path: str,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the text decoded from ``ids_column``.

    Control ids are skipped, and a null or empty array decodes to an empty string. Null or
    out-of-range ids are treated as the unknown id. Each invalid UTF-8 byte becomes U+FFFD.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return load_codec(model_path).decode(id_lists)

    return df.withColumn(text_column, decode(column(ids_column)))


class PieceCodec(SentencePieceEncoder):
    """Encoder and decoder for one model. Only text normalisation is delegated to ``sentencepiece``."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        pieces = self._model.pieces
        trainer_spec = self._model.trainer_spec
        if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ConfigurationError(f"{path} is neither a unigram nor a BPE model")
        self._merges = trainer_spec.model_type == TrainerSpec.BPE
        self._unknown_id = trainer_spec.unk_id
        self._start_id = len(pieces)
        self._texts = [piece.piece.replace(SPACE_MARK, " ") for piece in pieces] + [""]
        normal_ids = self._ids_of(_PieceType.NORMAL)
        self._fixed = self._ids_of(_PieceType.USER_DEFINED)
        self._byte_ids = {
            _parse_byte_piece(text): id_
            for text, id_ in self._ids_of(_PieceType.BYTE).items()
        }
        self._scores = {text: pieces[id_].score for text, id_ in normal_ids.items()}
        self._automaton = ahocorasick.Automaton()
        for text, id_ in normal_ids.items():
            score = 0.0 if self._merges else self._scores[text]
            self._automaton.add_word(text, (id_, len(text), score))
        self._automaton.make_automaton()
        alphabet = re.escape("".join(text for text in normal_ids if len(text) == 1))
        user_patterns = map(re.escape, sorted(self._fixed, key=len, reverse=True))
        self._outside_lattice = re.compile(
            f"({'|'.join([*user_patterns, f'[^{alphabet}]'])})"
        )
        self._surfaces = pa.array(
            [*map(self._surface, range(len(pieces)))], pa.large_binary()
        )
        self._open_steps: dict[int, bool] = {}
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def batch_ids(self, batch: pa.Array) -> pa.LargeBinaryArray:
        data, offsets = byte_view(batch)
        words = WordDictionary(data, offsets, self.safe_boundaries(data))
        return words.joined(self._recall_or_encode(words.distinct))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        ids, offsets = list_view(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < self._start_id), ids, self._unknown_id
        ).astype(np.int32)
        concatenated = concat_slices(self._surfaces.take(ids), offsets)
        texts = [
            text.as_py()[self._added_spaces(ids[low:high]) :].decode(
                errors=_DECODE_ERROR_HANDLER
            )
            for text, (low, high) in zip(concatenated, pairwise(offsets))
        ]
        return pa.array(texts, pa.string())

    def best_path(self, text: str) -> list[int]:
        """Return the ids on the Viterbi path. Every character must be in the vocabulary.

        Ties are broken in favour of the longer last piece.
        """
        # One entry per end position; index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        last_ids = [self._start_id] * (len(text) + 1)
        transition_cache = self._open_steps
        stride = self._start_id
        is_bpe = self._merges
        for end, (piece_id, length, score) in self._automaton.iter(text):
            if (total := best_scores[end - length] + score) > best_scores[end]:
                is_valid = not is_bpe or transition_cache.get(
                    last_ids[end - length] * stride + piece_id
                )
                if (
                    is_valid
                    or is_valid is None
                    and self._learn_step(last_ids[end - length], piece_id)
                ):
                    best_scores[end], last_ids[end] = total, piece_id
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last_ids[end])
            end -= len(self._texts[last_ids[end]])
        return path[::-1]

    def _recall_or_encode(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return the ids for an array of distinct words, using an LRU cache for short words."""
        batch_indices = pc.fill_null(
            pc.index_in(self._known_words, words), -1
        ).to_numpy()
        positions = np.full(len(words), -1)
        cache_hits = np.flatnonzero(batch_indices >= 0)
        positions[batch_indices[cache_hits]] = cache_hits
        is_new = positions < 0
        new_words = words.filter(is_new)
        new_ids = [*map(self._word_ids, new_words.to_numpy(zero_copy_only=False))]
        positions[is_new] = len(self._known_words) + np.arange(len(new_words))
        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, pa.large_binary())]
        )
        is_cacheable = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        by_recency = [
            cache_hits,
            positions[is_new & is_cacheable],
            np.flatnonzero(batch_indices < 0),
        ]
        retained_indices = np.concatenate(by_recency)[:REMEMBERED_WORDS]
        self._known_words, self._known_ids = all_words.take(
            retained_indices
        ), all_ids.take(retained_indices)
        return all_ids.take(positions)

    def _word_ids(self, word: str) -> bytes:
        first, *rest = self._outside_lattice.split(word)
        ids = self.best_path(first)
        for symbol, next_segment in zip(rest[::2], rest[1::2]):
            if symbol in self._fixed:
                ids.append(self._fixed[symbol])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            ids += self.best_path(next_segment)
        return array("I", ids).tobytes()

    def _learn_step(self, prev_id: int, piece_id: int) -> bool:
        """Check and cache whether merging two pieces' characters in rank order reproduces the pair."""
        expected = [
            text for text in (self._texts[prev_id], self._texts[piece_id]) if text
        ]
        symbols = list("".join(expected))
        while ranks := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._open_steps) >= REMEMBERED_STEPS:
            self._open_steps.clear()
        self._open_steps[prev_id * self._start_id + piece_id] = symbols == expected
        return symbols == expected

    def _ids_of(self, piece_type: int) -> dict[str, int]:
        pieces = enumerate(self._model.pieces)
        return {
            self._texts[id_]: id_ for id_, piece in pieces if piece.type == piece_type
        }

    def _surface(self, id_: int) -> bytes:
        match self._model.pieces[id_].type:
            case _PieceType.CONTROL:
                return b""
            case _PieceType.UNKNOWN:
                return self._model.trainer_spec.unk_surface.encode()
            case _PieceType.BYTE:
                return bytes([_parse_byte_piece(self._texts[id_])])
        return self._texts[id_].encode()

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Return 1 if the first non-control piece starts with the dummy prefix space, else 0."""
        non_control_ids = (
            id_ for id_ in ids if self._model.pieces[id_].type != _PieceType.CONTROL
        )
        has_leading_space = self._texts[
            next(non_control_ids, self._start_id)
        ].startswith(" ")
        return int(has_leading_space and self._model.normalizer_spec.add_dummy_prefix)


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """Load the codec for a model file, cached per process."""
    return PieceCodec(path)


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    _, offsets = byte_view(texts)
    batch_starts = np.flatnonzero(is_run_start(offsets[:-1] // BATCH_BYTES))[1:]
    return (texts[low:high] for low, high in pairwise([0, *batch_starts, len(texts)]))


def _round_trip(codec: PieceCodec, texts: pa.Array) -> pa.StructArray:
    data, offsets = byte_view(codec.encode(texts, 2 * BATCH_BYTES))
    ids = pa.ListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view(np.int32)
    )
    lossless = pc.equal(codec.decode(ids), texts)
    return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])
