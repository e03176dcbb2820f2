"""Split texts into overlapping fragments so that identical windows share an anchor in any context.

A window's anchor is the minimum hash of its half-length substrings. It depends only on the window's
bytes and changes infrequently as the window slides. A fragment spans consecutive windows with the
same anchor, so each window belongs to exactly one fragment, and a window can be a duplicate only
if its fragment shares an anchor with another fragment.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from chargelake.llm.arrays import is_run_start

_SLAB_WINDOWS = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, start offset, size, anchor and content hash."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Split concatenated texts into fragments. Texts shorter than ``window_size`` produce none."""
    chunks = [
        np.empty((len(Fragments._fields), 0), np.int64),
        *_iter_chunks(data, offsets, window_size),
    ]
    return Fragments(*np.concatenate(chunks, axis=1))


def _iter_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the fragments of each cache-sized chunk, splitting at text boundaries where possible."""
    chunk_start, view = 0, memoryview(data)
    while chunk_start <= len(data) - window_size:
        last_boundary = offsets[
            np.searchsorted(offsets, chunk_start + _SLAB_WINDOWS, "right") - 1
        ]
        chunk_end = min(
            (
                last_boundary
                if last_boundary > chunk_start
                else chunk_start + _SLAB_WINDOWS
            ),
            len(data) - window_size + 1,
        )
        text_starts = offsets[
            np.searchsorted(offsets, chunk_start) : np.searchsorted(offsets, chunk_end)
        ]
        relative_starts, anchors = _find_fragment_starts(
            data[chunk_start : chunk_end + window_size - 1],
            text_starts - chunk_start,
            window_size,
        )
        starts = chunk_start + relative_starts
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], chunk_end) + window_size - 1,
            offsets[text_indices + 1],
        )
        fragments = np.stack(
            [text_indices, starts - offsets[text_indices], ends - starts, anchors]
        )
        has_full_window = ends - starts >= window_size
        spans = zip(starts[has_full_window].tolist(), ends[has_full_window].tolist())
        digests = [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans]
        yield np.vstack(
            [fragments[:, has_full_window], np.array(digests, np.uint64).view(np.int64)]
        )
        chunk_start = chunk_end


def _find_fragment_starts(
    data: np.ndarray, text_starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each fragment."""
    ngram_size = (window_size + 1) // 2
    hashes = _rolling_hashes(data, ngram_size)
    anchors = _sliding_minima(hashes, window_size - ngram_size + 1)
    is_start = is_run_start(anchors)
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    # In periodic text, an anchor leaving the window is replaced by an identical one. Splitting there,
    # at most once per window length, exposes the anchor as a duplicate and keeps fragments short.
    repeats = (
        np.flatnonzero((hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]) + 1
    )
    run_starts = starts[np.searchsorted(starts, repeats) - 1]
    starts = np.union1d(
        starts, repeats[is_run_start(repeats - (repeats - run_starts) % window_size)]
    )
    return starts, anchors[starts]


def _rolling_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial rolling hash of each byte n-gram. Collisions only cause extra work."""
    powers, inverse_powers = _hash_base_powers(_SLAB_WINDOWS + 2 * ngram_size)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverse_powers[: len(data)], out=prefix_sums[1:])
    return (
        (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
        * powers[ngram_size : len(data) + 1]
    ).view(np.int64)


@lru_cache(maxsize=2)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.full(count + 1, base, np.uint64).cumprod() for base in bases)


def _sliding_minima(values: np.ndarray, count: int) -> np.ndarray:
    span = 1
    while span < count:
        step = min(span, count - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
