"""Language-agnostic text features based on character distribution and repetition."""

import math
import operator
import string

import numpy as np
import pyarrow as pa
import zstandard

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    bytes(range(0xC0, 0x100)),
    bytes(byte for byte in range(0x20) if chr(byte) not in string.whitespace),
    *(char.encode() for char in " \n\t" + string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in group for group in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_FEATURE_COUNT = 7
# Smoothing terms added to the denominators so that short texts do not produce extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 16, 2

FEATURE_COUNT = len(_BYTE_CLASSES) + _WORD_FEATURE_COUNT


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Texts are not truncated."""
    compressor = zstandard.ZstdCompressor(level=1)
    features = np.empty((len(texts), FEATURE_COUNT))
    for row, value in zip(features, texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
        )
        row[:-_WORD_FEATURE_COUNT] = np.sqrt(counts / (len(text) + _EXTRA_BYTES))
        row[-_WORD_FEATURE_COUNT:] = _extract_word_features(
            text, len(compressor.compress(text))
        )
    return features


def _extract_word_features(text: bytes, compressed_size: int) -> tuple[float, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    word_count = len(words) + _EXTRA_WORDS
    return (
        math.log(word_count),
        math.log1p(len(text) / word_count),
        math.log(word_count / (len(lines) + 1)),
        (len(words) - len(set(words))) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        max(len(text) - compressed_size, 0) / (len(text) + _EXTRA_BYTES),
    )
