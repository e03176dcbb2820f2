"""Brute-force Python reference implementations of the LLM operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

import xxhash


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def repeated_line_numbers(
    texts: Sequence[str], max_edits: int, min_length: int
) -> list[list[int]]:
    def is_near_duplicate(a: str, b: str) -> bool:
        passes_length_filter = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        is_candidate = (
            passes_length_filter and (Counter(a) - Counter(b)).total() <= max_edits
        )
        return a == b or is_candidate and edit_distance(a, b) <= max_edits

    seen_lines = {}
    removed_by_doc = [[] for _ in texts]
    for text, line_numbers in zip(texts, removed_by_doc):
        for line_number, line in enumerate(text.split("\n")):
            if line.strip():
                if any(is_near_duplicate(line, seen_line) for seen_line in seen_lines):
                    line_numbers.append(line_number)
                seen_lines[line] = None
    return removed_by_doc


def remove_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for text, windows in zip(encoded, windows_by_doc):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2
    )


def min_reachable_nodes(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    component_ids: dict[int, int] = {}
    for start in range(num_nodes):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            unvisited = (node for node in range(num_nodes) if node not in component_ids)
            frontier = [
                node
                for node in unvisited
                if any(has_edge(node, other) for other in frontier)
            ]
    return [component_ids[node] for node in range(num_nodes)]
