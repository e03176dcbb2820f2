"""Tokenize Arrow text arrays in batches of equal byte size.

A batch ends at the end of a text or at a safe boundary: a position where encoding the two sides
separately gives the same token ids as encoding them together. Memory usage therefore depends on the
batch size, not on text length or skew.
"""

import json
import math
import os
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import (
    WordDictionary,
    byte_slices,
    byte_view,
    concat_slices,
    segment_sums,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 4 * 2**20
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SEARCH_BYTES = 4096
_MAX_PLAIN_WORD_LENGTH = 256
_WORD_SEPARATOR = "\uffff"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def pack_token_ids(id_lists: list[list[int]]) -> pa.LargeBinaryArray:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    return pa.array(
        [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists], pa.large_binary()
    )


class Encoder(ABC):
    """Encodes full texts as token ids, without BOS, EOS or padding. Null is treated as empty."""

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text."""
        batches, first_chunks = self.balanced_batches(texts, batch_bytes)
        return segment_sums(
            np.concatenate([*map(self.batch_lengths, batches)]), first_chunks
        )

    def encode(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> pa.LargeBinaryArray:
        """Return the packed token ids of each text."""
        batches, first_chunks = self.balanced_batches(texts, batch_bytes)
        return concat_slices(
            pa.concat_arrays([*map(self.batch_ids, batches)]), first_chunks
        )

    def balanced_batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> tuple[list[pa.Array], np.ndarray]:
        """Return text chunks in batches of similar byte size, and each text's first chunk index."""
        data, offsets = byte_view(texts)
        num_batches = max(math.ceil(len(data) / batch_bytes), 1)
        boundaries = [0]
        for target in (len(data) * i // num_batches for i in range(1, num_batches)):
            if target > boundaries[-1]:
                text_end = offsets[np.searchsorted(offsets, target)]
                boundaries.append(self._next_boundary(data, target, text_end))
        splits = np.union1d(offsets, boundaries)
        chunks = byte_slices(data, splits).cast(pa.large_string())
        batch_offsets = np.searchsorted(splits, [*boundaries, len(data)])
        return [
            chunks[low:high] for low, high in pairwise(batch_offsets)
        ], np.searchsorted(splits, offsets)

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return whether it is safe to split before each byte, based only on ``data``."""
        return np.zeros(len(data), bool)

    @abstractmethod
    def batch_ids(self, batch: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids of each chunk in a batch."""

    def batch_lengths(self, batch: pa.Array) -> np.ndarray:
        """Return the token count of each chunk in a batch."""
        return _count_packed_ids(self.batch_ids(batch))

    def _next_boundary(self, data: np.ndarray, start: int, text_end: int) -> int:
        for offset in range(start, text_end, _SEARCH_BYTES):
            is_safe = self.safe_boundaries(
                data[offset : min(offset + _SEARCH_BYTES, text_end)]
            )
            if is_safe.any():
                return offset + int(is_safe.argmax())
        return text_end


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a ``tokenizers`` JSON file or a SentencePiece ``.model`` file."""
    if path.endswith(".model"):
        return SentencePieceEncoder(path)
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    if _is_plain_byte_level(config):
        return ByteLevelEncoder(config_json, config)
    return JsonEncoder(config_json)


class JsonEncoder(Encoder):
    """Generic ``tokenizers`` encoder. No boundary is known to be safe, so texts are never split."""

    def __init__(self, config_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def batch_ids(self, batch: pa.Array) -> pa.LargeBinaryArray:
        encoded = self._tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        return pack_token_ids([encoding.ids for encoding in encoded])


class ByteLevelEncoder(JsonEncoder):
    """Byte-level BPE encoder, where the last whitespace before a word always starts a new token.

    Each distinct word in a batch is encoded once, using ``tiktoken`` because it is several times
    faster. Words on which the two libraries might disagree fall back to ``tokenizers``: those with
    a special token, or with a character above U+07FF, whose class may vary by Unicode version.
    """

    def __init__(self, config_json: str, config: dict) -> None:
        super().__init__(config_json)
        self._special_strings = [token["content"] for token in config["added_tokens"]]
        self._opens_word = np.arange(256) > ord(" ")
        special_lead_bytes = [text.encode()[0] for text in self._special_strings]
        self._opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *special_lead_bytes]] = False
        self._separator_id = self._tokenizer.get_vocab_size()
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=_byte_ranks(
                config["model"]["vocab"], self._special_strings
            ),
            special_tokens={_WORD_SEPARATOR: self._separator_id},
        )

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        is_safe = (data == ord(" ")) | (data == ord("\n"))
        is_safe[:-1] &= self._opens_word[data[1:]]
        is_safe[-1:] = False
        return is_safe

    def batch_ids(self, batch: pa.Array) -> pa.LargeBinaryArray:
        words = self._words(batch)
        return words.joined(self._word_ids(words.distinct))

    def batch_lengths(self, batch: pa.Array) -> np.ndarray:
        words = self._words(batch)
        return words.summed(_count_packed_ids(self._word_ids(words.distinct)))

    def _words(self, batch: pa.Array) -> WordDictionary:
        data, offsets = byte_view(batch)
        is_safe = self.safe_boundaries(data)
        # Don't split at a chunk's last byte, since its lookahead byte belongs to another text.
        is_safe[offsets[1:] - 1] = False
        return WordDictionary(data, offsets, is_safe)

    def _word_ids(self, words: pa.Array) -> pa.LargeBinaryArray:
        data, offsets = byte_view(words)
        is_plain = np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH
        is_plain[
            np.searchsorted(offsets, np.flatnonzero(data >= 0xE0), "right") - 1
        ] = False
        for special_token in self._special_strings:
            is_plain &= ~np.asarray(pc.match_substring(words, special_token))
        encoded = [
            self._plain_ids(words.filter(is_plain)),
            super().batch_ids(words.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _plain_ids(self, words: pa.Array) -> pa.LargeBinaryArray:
        joined = _WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._separator_id
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return byte_slices(
            ids[~is_separator].astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
        )


class SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Texts are normalised in full and may then be split before a word."""

    def __init__(self, path: str) -> None:
        self._normalizer = sentencepiece.SentencePieceProcessor(model_file=path)
        self._model = read_piece_model(path)
        stripped_pieces = (
            piece.piece.lstrip(SPACE_MARK) for piece in self._model.pieces
        )
        self._has_whole_words = not any(SPACE_MARK in text for text in stripped_pieces)
        segmenter_model = read_piece_model(path)
        segmenter_model.normalizer_spec.precompiled_charsmap = b""
        segmenter_model.normalizer_spec.add_dummy_prefix = False
        segmenter_model.normalizer_spec.remove_extra_whitespaces = False
        self._segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=segmenter_model.SerializeToString()
        )

    def balanced_batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> tuple[list[pa.Array], np.ndarray]:
        normalized = (self._normalizer.normalize(text.as_py() or "") for text in texts)
        unescaped = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )
        return super().balanced_batches(unescaped, batch_bytes)

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        is_safe = np.zeros(len(data), bool)
        if self._has_whole_words:
            is_safe[1:] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        return is_safe

    def batch_ids(self, batch: pa.Array) -> pa.LargeBinaryArray:
        return pack_token_ids(
            [self._segmenter.encode(chunk) for chunk in batch.to_pylist()]
        )


def read_piece_model(path: str) -> ModelProto:
    """Read the pieces, scores and settings from a SentencePiece model file."""
    return ModelProto.FromString(Path(path).read_bytes())


def _count_packed_ids(packed: pa.Array) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // TOKEN_ID_DTYPE.itemsize


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits only on the standard pattern and has ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported))
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(prev_id < next_id for prev_id, next_id in pairwise(merge_ids))
        and len(regular_tokens) == 256 + len(merge_ids)
        and not any(map(_is_whitespace_sensitive, config["added_tokens"]))
    )


def _is_whitespace_sensitive(token: dict) -> bool:
    has_space = any(character.isspace() for character in token["content"])
    return has_space or token["lstrip"] or token["rstrip"] or token["single_word"]


def _byte_ranks(
    vocabulary: dict[str, int], special_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to ranks. The file encodes non-printable bytes in order from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_tokens
    }
