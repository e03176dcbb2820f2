"""Spark SQL expression builders for bounded edit distance. Text arguments are SQL expressions.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
"""

MAX_EDITS = 30


def character_parity(text: str) -> str:
    """Build SQL for a bitmask of character count parities. An edit flips at most two bits."""
    return f"aggregate(split({text}, ''), 0L, (bits, ch) -> bits ^ shiftleft(1L, ascii(ch)))"


def within_edit_distance(left: str, right: str, max_edits: int) -> str:
    """Build a SQL predicate for a Levenshtein distance of at most ``max_edits``.

    The common prefix and suffix are stripped before running the banded bit-vector algorithm.
    """
    longer = f"IF(length({left}) >= length({right}), {left}, {right})"
    shorter = f"IF(length({left}) >= length({right}), {right}, {left})"
    a, b = (
        f"substring({side}, head + 1, length({side}) - head - tail)"
        for side in ("l", "s")
    )
    bindings = {
        "l": longer,
        "s": shorter,
        "head": _common_affix_length("left", "length(s)"),
        "tail": _common_affix_length("right", "length(s) - head"),
        "gap": "length(l) - length(s)",
        "a": f"split({a}, '')",
        "b": f"array_remove(split({b}, ''), '')",
    }
    predicate = with_bindings(bindings, f"{_banded_distance(max_edits)} <= {max_edits}")
    return (
        f"IF(abs(length({left}) - length({right})) <= {max_edits}, {predicate}, false)"
    )


def with_bindings(bindings: dict[str, str], body: str) -> str:
    """Wrap ``body`` in let-style bindings, each evaluated once and in order."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _common_affix_length(side: str, max_length: str) -> str:
    """Build SQL that binary-searches the common prefix or suffix length of ``l`` and ``s``."""
    steps = "transform(sequence(int(log2(length(s) + 1)), 0), bit -> shiftleft(1, bit))"
    affix_matches = (
        f"n + step <= {max_length} AND {side}(l, n + step) = {side}(s, n + step)"
    )
    return f"aggregate({steps}, 0, (n, step) -> IF({affix_matches}, n + step, n))"


def _banded_distance(max_edits: int) -> str:
    """Build SQL for the edit distance of character arrays ``a`` and ``b``, exact up to the bound.

    ``b`` is ``gap`` characters shorter than ``a``. Each character of ``b`` is a column of the
    distance matrix, whose diagonal band fits in one 64-bit word: ``up`` and ``down`` mark cells
    with a vertical delta of +1 and -1. ``score`` tracks the diagonal that ends in the last cell
    and never decreases.
    """
    band = range(2 * max_edits + 1)
    band_mask = (1 << len(band)) - 1
    initial_down = (1 << max_edits) - 1
    eq_mask = " | ".join(
        f"IF(get(a, j + {bit - max_edits}) = ch, {1 << bit}L, 0L)" for bit in band
    )
    bindings = {
        "free": f"((state.up + (eq & state.up)) ^ state.up | eq | state.down) & {band_mask}L",
        "rises": "state.down | ~(state.up | free)",
    }
    next_state = with_bindings(
        bindings,
        f"""named_struct(
            'up', (state.up & free | ~(shiftright(free, 1) | rises)) & {band_mask}L,
            'down', shiftright(free, 1) & rises,
            'score', state.score + 1 - bit_get(free, {max_edits} + gap))""",
    )
    return f"""aggregate(
        transform(b, (ch, j) -> {eq_mask}),
        named_struct('up', {band_mask - initial_down}L, 'down', {initial_down}L, 'score', gap),
        (state, eq) -> IF(state.score > {max_edits}, state, {next_state}),
        state -> state.score)"""
