"""NumPy and Arrow helpers for vectorized processing within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``n`` strings and their ``n + 1`` offsets.

    Nulls are treated as empty strings.
    """
    filled = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_slices(values: pa.Array, boundaries: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the strings between consecutive indices in ``boundaries``."""
    data, offsets = byte_view(values)
    return byte_slices(data, offsets[boundaries])


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``n`` lists and their ``n + 1`` offsets."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive indices in ``boundaries``."""
    return np.diff(lengths_to_offsets(values)[boundaries])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(is_run_start(values) * np.arange(len(values)))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When value and index fit in one int64, sorting the packed values is several times faster.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    packed = values.astype(np.int64) << index_bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << index_bits) - 1


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union components along edges in place. ``roots`` maps each index to its component minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots[:] = ancestors


class WordDictionary:
    """Texts split into dictionary-encoded words, so each distinct word is processed only once."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> None:
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = byte_slices(data, boundaries).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary.cast(pa.large_string())
        self._occurrences = encoded.indices
        self._first_words = np.searchsorted(boundaries, offsets)

    def summed(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        return segment_sums(
            word_values[self._occurrences.to_numpy()], self._first_words
        )

    def joined(self, word_bytes: pa.Array) -> pa.LargeBinaryArray:
        """Rebuild each text in word order, given one byte string per distinct word."""
        return concat_slices(word_bytes.take(self._occurrences), self._first_words)
