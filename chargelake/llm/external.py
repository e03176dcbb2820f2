"""External-memory arrays and priority queues for data that may far exceed a task's memory."""

import heapq
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from chargelake.llm.runtime import resolve_filesystem

_PAGES_PER_BLOCK = 32
# Approximate working memory needed per tuple while processing a block.
_WORKING_BYTES_PER_TUPLE = 512
_ARRAY_PAGES_IN_MEMORY = 4


@dataclass(frozen=True)
class _SpilledPage:
    path: str
    dtype: np.dtype


Page = np.ndarray | _SpilledPage


class SpillSpace:
    """Keeps pages in memory up to a budget and spills the rest to files.

    Spill files go in a directory unique to this attempt, whose path is prefixed with ``folder``.
    ``close`` deletes that directory.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.block_size = max(memory_bytes // _WORKING_BYTES_PER_TUPLE, 4)
        self.spilled_pages = 0
        self._free_bytes = memory_bytes
        self._store, self._own_folder = resolve_filesystem(
            f"{folder}-{uuid.uuid4().hex}"
        )

    def put(self, values: np.ndarray) -> Page:
        """Store a copy of an array as a page, spilling it if it exceeds the remaining budget."""
        if values.nbytes <= self._free_bytes:
            self._free_bytes -= values.nbytes
            return values.copy()
        if not self.spilled_pages:
            self._store.create_dir(self._own_folder)
        self.spilled_pages += 1
        page = _SpilledPage(
            f"{self._own_folder}/page-{self.spilled_pages}", values.dtype
        )
        with self._store.open_output_stream(page.path) as stream:
            stream.write(values.tobytes())
        return page

    def read(self, page: Page) -> np.ndarray:
        """Return a page's array without releasing the page."""
        if isinstance(page, np.ndarray):
            return page
        with self._store.open_input_stream(page.path) as stream:
            return np.frombuffer(stream.read(), page.dtype)

    def release(self, page: Page) -> None:
        """Return a page's memory to the budget, or delete its spill file."""
        if isinstance(page, np.ndarray):
            self._free_bytes += page.nbytes
        else:
            self._store.delete_file(page.path)

    def close(self) -> None:
        """Delete the spill directory, if one was created."""
        if self.spilled_pages:
            self._store.delete_dir(self._own_folder)


class PagedArray:
    """A write-once array with sequential appends followed by batched random reads."""

    def __init__(self, spill_space: SpillSpace, dtype: type) -> None:
        self._space = spill_space
        self._dtype = np.dtype(dtype)
        page_bytes = spill_space.memory_bytes // _ARRAY_PAGES_IN_MEMORY
        self._page_size = max(page_bytes // self._dtype.itemsize, 1)
        self._pages: list[Page] = []
        self._unwritten: list[np.ndarray] = []
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def extend(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._unwritten.append(values.astype(self._dtype))
        self._size += len(values)
        if self._size >= (len(self._pages) + 1) * self._page_size:
            pending = np.concatenate(self._unwritten)
            size = self._page_size
            *full_pages, remainder = np.split(
                pending, range(size, len(pending) + 1, size)
            )
            self._pages += map(self._space.put, full_pages)
            self._unwritten = [remainder.copy()]

    def end_with(self, last_value: int) -> None:
        """Append the final value and flush the write buffer so the array can be read."""
        self.extend(np.array([last_value]))
        if self._size % self._page_size:
            self._pages.append(self._space.put(np.concatenate(self._unwritten)))
        self._unwritten = []

    def pages(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and values of each page, in order."""
        for page_id, page in enumerate(self._pages):
            yield page_id * self._page_size, self._space.read(page)

    def gather(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, clipped to the array bounds, reading each page once."""
        if len(self._pages) == 1:
            return self._space.read(self._pages[0]).take(indices, mode="clip")
        page_ids, page_offsets = np.divmod(
            indices.clip(0, self._size - 1), self._page_size
        )
        values = np.empty(indices.shape, self._dtype)
        for page_id in np.flatnonzero(np.bincount(page_ids.ravel())):
            in_page = page_ids == page_id
            values[in_page] = self._space.read(self._pages[page_id])[
                page_offsets[in_page]
            ]
        return values

    def release(self) -> None:
        """Release all pages."""
        while self._pages:
            self._space.release(self._pages.pop())


class PriorityQueue:
    """A spillable queue of structured-array tuples, popped in blocks in ascending ``key`` order.

    The queue is a heap of sorted pages, ordered by first key. Popping merges the first few pages,
    returns the tuples up to the next page's first key and pushes the rest back as one sorted run.
    """

    def __init__(
        self, spill_space: SpillSpace, blocks: Iterable[np.ndarray] = ()
    ) -> None:
        self._space = spill_space
        self._page_size = max(spill_space.block_size // _PAGES_PER_BLOCK, 2)
        self._heap: list[tuple[int, int, Page]] = []
        self._arrivals = itertools.count()
        for block in blocks:
            self.push(block)

    def __bool__(self) -> bool:
        return bool(self._heap)

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples in any order."""
        self.push_sorted(_sort_by_key(tuples))

    def push_sorted(self, run: np.ndarray) -> None:
        """Add tuples that are already sorted by key."""
        for start in range(0, len(run), self._page_size):
            page = run[start : start + self._page_size]
            entry = int(page["key"][0]), next(self._arrivals), self._space.put(page)
            heapq.heappush(self._heap, entry)

    def pop(self) -> np.ndarray:
        """Remove and return roughly one block of the smallest tuples, in key order."""
        parts = [self._merge_first_pages()]
        while self and sum(map(len, parts)) < self._space.block_size // 2:
            parts.append(self._merge_first_pages())
        return parts[0] if len(parts) == 1 else concat_tuples(parts)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop and yield blocks until the queue is empty."""
        while self:
            yield self.pop()

    def _merge_first_pages(self) -> np.ndarray:
        pages, size = [], 0
        while self and size < self._space.block_size:
            _, _, page = heapq.heappop(self._heap)
            pages.append(self._space.read(page))
            self._space.release(page)
            size += len(pages[-1])
        merged = _sort_by_key(concat_tuples(pages))
        n_ready = (
            np.count_nonzero(merged["key"] <= self._heap[0][0]) if self else len(merged)
        )
        self.push_sorted(merged[n_ready:])
        return merged[:n_ready]


def concat_tuples(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _sort_by_key(tuples: np.ndarray) -> np.ndarray:
    return tuples.take(np.argsort(tuples["key"], kind="stable"))
