"""Suffix and LCP array construction by induced sorting over disk-backed priority queues.

A suffix is L-type if it is greater than the next suffix in the text, and S-type otherwise. An LMS
(leftmost S-type) suffix, or valley, is an S-type suffix preceded by an L-type one. Given the sorted
LMS suffixes, an ascending scan sorts all L-type suffixes and a descending scan all S-type ones:
each popped suffix pushes its predecessor in the text, keyed by the predecessor's first symbol and
the popped suffix's rank. The same two scans sort the LMS substrings. Their ranks form a reduced
text of at most half the length, which is suffix-sorted recursively to order the LMS suffixes.

Each tuple stores its longest common prefix (LCP) length with the previous tuple in the queue, which
is one plus the minimum LCP between the two suffixes that induced them. The queue is drained in
blocks for NumPy vectorization, and text is compared only when the LCP cannot be derived in a block.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction",
2011, and Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from chargelake.llm.arrays import is_run_start, run_start_indices, stable_argsort
from chargelake.llm.external import PagedArray, PriorityQueue, SpillSpace, concat_tuples

# Key layout, from high to low bits: the suffix's first symbol, the seed flag, the order.
SUFFIX_DTYPE = np.dtype(
    [("key", np.int64), ("position", np.int32), ("common", np.int32)]
)
MAX_SYMBOLS = 2**31 - 1

_SYMBOL_SHIFT = 33
_SEED = 1 << 32
_LAST_ORDER = (1 << 32) - 1
_TOP_SYMBOL = (1 << 30) - 1
_UNKNOWN = -1

Blocks = Iterator[np.ndarray]
Numbers = np.ndarray | int


def iter_sorted_suffixes(
    text: PagedArray, spill_space: SpillSpace, max_lcp: int
) -> Blocks:
    """Yield the suffixes of a text in descending order, as blocks of ``SUFFIX_DTYPE`` tuples.

    The text must end with a unique 0 sentinel, whose suffix is omitted. ``common`` is the LCP
    length with the previous suffix in the output, capped at ``max_lcp``.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(
            f"a text of {len(text)} symbols is too long for 32-bit positions"
        )
    if len(text) > 1:
        level = _RecursionLevel(text, spill_space, max_lcp)
        for block, _ in level.induce(
            _to_reverse_scan_seeds(level.sorted_valleys(), True), with_prefixes=True
        ):
            yield block


def with_previous(
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each non-empty block with its tuples lagged by one, starting from an all -1 tuple."""
    last = np.array([(-1, -1, -1)], SUFFIX_DTYPE)
    for block in filter(len, blocks):
        previous = concat_tuples([last, block[:-1]])
        last = block[-1:].copy()
        yield block, previous


@dataclass(frozen=True)
class _RecursionLevel:
    """Induced sorting of the text at one recursion level."""

    text: PagedArray
    space: SpillSpace
    limit: int

    def sorted_valleys(self) -> Blocks:
        """Yield the LMS suffixes in descending order, with their LCP lengths in this text."""
        reduced_text, lms_positions = self._named_stretches()
        for block, previous in with_previous(
            iter_sorted_suffixes(reduced_text, self.space, self.limit)
        ):
            position = lms_positions.gather(block["position"])
            start = lms_positions.gather(block["position"] + block["common"])
            prev_start = lms_positions.gather(previous["position"] + block["common"])
            remaining = np.where(
                previous["position"] < 0, 0, self.limit - (start - position)
            )
            lcp = np.minimum(
                start - position + self._match(start, prev_start, remaining), self.limit
            )
            yield _make_suffix_tuples(
                self._symbols(position, falling=True), 0, position, lcp
            )
        reduced_text.release()
        lms_positions.release()

    def induce(
        self, lms_seeds: Blocks, with_prefixes: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of all suffixes in descending order, each with a mask of its LMS suffixes.

        If ``with_prefixes`` is false, ``common`` holds the distance to the next LMS position
        instead of the LCP length.
        """
        sentinel = _make_suffix_tuples(
            np.zeros(1, np.int64), _SEED, len(self.text) - 1, 0
        )
        ascending_scan = self._scan(chain([sentinel], lms_seeds), False, with_prefixes)
        l_suffixes = (block.compress(~_is_seed(block)) for block, _ in ascending_scan)
        for block, induces in self._scan(
            _to_reverse_scan_seeds(l_suffixes, with_prefixes), True, with_prefixes
        ):
            yield block, ~_is_seed(block) & ~induces & (block["position"] > 0)

    def _named_stretches(self) -> tuple[PagedArray, PagedArray]:
        """Return the ranks and start positions of the LMS substrings, in text order."""
        induced = self.induce(self._valleys(), with_prefixes=False)
        position_queue = PriorityQueue(self.space)
        n_distinct = 0
        for block, previous in with_previous(
            block.compress(is_lms) for block, is_lms in induced
        ):
            length = block["common"] + 1
            max_length = np.where(block["common"] == previous["common"], length, 0)
            is_new = (
                self._match(block["position"], previous["position"], max_length)
                < length
            )
            block["key"], block["common"] = block["position"], n_distinct + np.cumsum(
                is_new
            )
            n_distinct = int(block["common"][-1])
            position_queue.push_sorted(block.take(stable_argsort(block["position"])))
        ranks = PagedArray(self.space, np.int32)
        positions = PagedArray(self.space, np.int32)
        for block in position_queue.drain():
            ranks.extend(n_distinct + 1 - block["common"])
            positions.extend(block["position"])
        ranks.end_with(0)
        positions.end_with(len(self.text) - 1)
        return ranks, positions

    def _valleys(self) -> Blocks:
        """Scan the text in order and yield its LMS positions (local symbol minima) as seeds."""
        changes = np.empty(0, np.int64)
        is_descent = np.empty(0, bool)
        last_symbol = 0
        for page_start, page in self.text.pages():
            for start in range(0, len(page), self.space.block_size):
                symbols = page[start : start + self.space.block_size].astype(np.int64)
                deltas = np.diff(symbols, prepend=last_symbol)
                last_symbol = symbols[-1]
                change_offsets = np.flatnonzero(deltas)
                changes = np.append(changes[-1:], page_start + start + change_offsets)
                is_descent = np.append(is_descent[-1:], deltas[change_offsets] < 0)
                lms_pos = changes[:-1][is_descent[:-1] & ~is_descent[1:]]
                lms_symbols = self._symbols(lms_pos, falling=False)
                yield _make_suffix_tuples(
                    lms_symbols, _SEED | lms_pos, lms_pos, 0
                ).take(stable_argsort(lms_symbols))

    def _scan(
        self, seeds: Iterable[np.ndarray], falling: bool, with_prefixes: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield seeds and induced suffixes in order, with a mask of those that induce another."""
        queue = PriorityQueue(self.space, seeds)
        n_scanned = 0
        for block, previous in with_previous(self._complete_blocks(queue, falling)):
            if with_prefixes:
                self._settle_prefixes(block, previous)
            symbols, induces = self._predecessors(block, falling)
            ranks = np.flatnonzero(induces & ~_precedes_block_end(symbols, block))
            ranks = ranks[stable_argsort(symbols[ranks])]
            if with_prefixes:
                common = _compute_induced_lcp(
                    block["common"], symbols[ranks], ranks, self.limit
                )
            else:
                common = block["common"][ranks] + 1
            position = block["position"][ranks] - 1
            queue.push_sorted(
                _make_suffix_tuples(symbols[ranks], n_scanned + ranks, position, common)
            )
            n_scanned += len(block)
            yield block, induces

    def _complete_blocks(self, queue: PriorityQueue, falling: bool) -> Blocks:
        """Drain the queue, extending each block with the suffixes it induces in its key range."""
        for popped in queue.drain():
            while (block := self._completed(popped, falling)) is None:
                queue.push_sorted(popped[len(popped) // 2 :])
                popped = popped[: len(popped) // 2]
            yield block

    def _completed(self, popped: np.ndarray, falling: bool) -> np.ndarray | None:
        """Return the extended block, or None if long symbol runs make it too large for memory."""
        frontiers = [popped]
        inducers = [np.arange(len(popped))]
        size = len(popped)
        while len(frontier := frontiers[-1]):
            symbols, induces = self._predecessors(frontier, falling)
            indices = np.flatnonzero(induces & _precedes_block_end(symbols, popped))
            position = frontier["position"][indices] - 1
            distance = frontier["common"][indices] + 1
            frontiers.append(
                _make_suffix_tuples(symbols[indices], _LAST_ORDER, position, distance)
            )
            inducers.append(size - len(frontier) + indices)
            size += len(indices)
            if size > 4 * self.space.block_size:
                return None
        if size == len(popped):
            return popped
        return _sort_in_induced_order(
            concat_tuples(frontiers), np.concatenate(inducers), len(popped)
        )

    def _predecessors(
        self, block: np.ndarray, falling: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's preceding symbol and whether this scan induces that predecessor."""
        symbols = self._symbols(block["position"] - 1, falling)
        is_ahead = (symbols << _SYMBOL_SHIFT | _LAST_ORDER) >= block["key"]
        return symbols, is_ahead & (block["position"] > 0)

    def _settle_prefixes(self, block: np.ndarray, previous: np.ndarray) -> None:
        """Fill in the LCP lengths that could not be induced, updating ``block`` in place."""
        same_symbol = block["key"] >> _SYMBOL_SHIFT == previous["key"] >> _SYMBOL_SHIFT
        bypassed_queue = block["key"] & (_SEED | _LAST_ORDER) == _LAST_ORDER
        is_first_seed = _is_seed(block) & ~_is_seed(previous)
        is_unknown = same_symbol & (
            bypassed_queue | is_first_seed | (block["common"] == _UNKNOWN)
        )
        start = block["position"][is_unknown]
        prev_start = previous["position"][is_unknown]
        block["common"] *= same_symbol
        block["common"][is_unknown] = 1 + self._match(
            start + 1, prev_start + 1, self.limit - 1
        )

    def _symbols(self, positions: np.ndarray, falling: bool) -> np.ndarray:
        """Return symbols encoded for keys, inverted in a descending scan so keys always ascend."""
        symbols = self.text.gather(positions).astype(np.int64)
        return _TOP_SYMBOL - symbols if falling else symbols

    def _match(
        self, left_pos: np.ndarray, right_pos: np.ndarray, max_length: Numbers
    ) -> np.ndarray:
        """Return the LCP length at each pair of text positions, capped at ``max_length``."""
        lcp = np.zeros(len(left_pos), np.int64)
        max_length = np.broadcast_to(max_length, len(left_pos))
        active, width = np.flatnonzero(max_length > 0), 4
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            left, right = (
                self.text.gather(pos[active] + offsets) for pos in (left_pos, right_pos)
            )
            all_equal = np.ones(len(active), bool)
            n_matched = np.zeros(len(active), np.uint8)
            for is_equal in left == right:
                all_equal &= is_equal
                n_matched += all_equal
            lcp[active] += n_matched
            active = active[all_equal & (lcp[active] < max_length[active])]
            width = min(
                2 * width, 64, 4 + 4 * self.space.block_size // (len(active) + 1)
            )
        return np.minimum(lcp, max_length.clip(0))


def _make_suffix_tuples(
    symbols: np.ndarray, order: Numbers, position: Numbers, common: Numbers
) -> np.ndarray:
    tuples = np.empty(len(symbols), SUFFIX_DTYPE)
    tuples["key"] = symbols << _SYMBOL_SHIFT | order
    tuples["position"], tuples["common"] = position, common
    return tuples


def _is_seed(block: np.ndarray) -> np.ndarray:
    return block["key"] & _SEED != 0


def _precedes_block_end(symbols: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Check whether newly induced suffixes with these first symbols sort before the block's end."""
    return symbols < (int(block["key"][-1]) + _SEED) >> _SYMBOL_SHIFT


def _to_reverse_scan_seeds(blocks: Iterable[np.ndarray], with_prefixes: bool) -> Blocks:
    """Convert sorted suffixes into seeds for a scan in the opposite direction."""
    nonempty_blocks, count = filter(len, blocks), 0
    block = next(nonempty_blocks, None)
    while block is not None:
        next_block = next(nonempty_blocks, None)
        common = block["common"]
        if with_prefixes:
            common = np.append(
                common[1:], 0 if next_block is None else next_block["common"][0]
            )
        symbols = _TOP_SYMBOL - (block["key"] >> _SYMBOL_SHIFT)
        order = _SEED | MAX_SYMBOLS - count - np.arange(len(block))
        yield _make_suffix_tuples(
            symbols[::-1], order[::-1], block["position"][::-1], common[::-1]
        )
        block, count = next_block, count + len(block)


def _sort_in_induced_order(
    tuples: np.ndarray, inducer: np.ndarray, n_popped: int
) -> np.ndarray:
    """Sort a block by key, breaking ties after the first ``n_popped`` tuples by inducer rank.

    Uses pointer doubling: each pass follows the inducer chains twice as far as the previous one.
    """
    bucket_keys = tuples["key"] >> 32
    order = stable_argsort(bucket_keys)
    rank = np.empty(len(tuples), np.int64)
    rank[order] = run_start_indices(tuples["key"][order])
    tied = np.arange(n_popped, len(tuples))
    while len(tied):
        rank_pairs = rank[tied] * len(tuples) + rank[inducer[tied]]
        pair_order = stable_argsort(rank_pairs)
        tied = tied[pair_order]
        rank_pairs = rank_pairs[pair_order]
        rank[tied] += run_start_indices(rank_pairs) - run_start_indices(rank[tied])
        inducer[tied] = inducer[inducer[tied]]
        run_start_mask = is_run_start(rank_pairs)
        tied = tied[~(run_start_mask & np.append(run_start_mask[1:], True))]
    order[rank] = np.arange(len(tuples))
    return tuples.take(order)


def _compute_induced_lcp(
    lcp: np.ndarray, symbols: np.ndarray, ranks: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute LCP lengths for newly induced tuples, given in order of symbol and inducer rank."""
    induced_lcp = np.full(len(ranks), _UNKNOWN)
    repeat_indices = np.flatnonzero(~is_run_start(symbols))
    min_lcp = _range_minima(
        lcp, ranks[repeat_indices - 1] + 1, ranks[repeat_indices] + 1
    )
    induced_lcp[repeat_indices] = np.minimum(min_lcp + 1, max_lcp)
    return induced_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer a range minimum query for each ``[start, end)`` using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    offsets = levels * len(values)
    left_min = table.take(offsets + starts)
    right_min = table.take(offsets + ends - (1 << levels))
    return np.minimum(left_min, right_min).astype(np.int64)
