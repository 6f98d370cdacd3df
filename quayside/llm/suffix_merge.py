"""Merge sort of suffixes that never compares a known common prefix again.

A run is a sorted list of distinct strings, stored front-coded: each entry holds
the length of the prefix it shares with the one before, and the rest.  Runs are
merged by a loser tree whose nodes remember how long a prefix each loser shares
with the string that beat it.  Of two strings, the one that shares more with the
last output is the smaller one; only when they share equally much are characters
compared, and only those behind the shared prefix.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_code(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remaining tails of sorted strings."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(texts, texts[1:]))][:len(texts)]
    return shared, [t[s:] for t, s in zip(texts, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """All strings of front-coded runs in order: (string, prefix shared with the one before, run, index in run)."""
    width = 1
    while width < len(runs):
        width *= 2
    head: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (width - len(runs))
    at = [0] * width

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser of two (run, prefix shared with the last output)."""
        (x, shared_x), (y, shared_y) = a, b
        one, two = head[x], head[y]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if shared_x != shared_y:
            return (a, b) if shared_x > shared_y else (b, a)
        same = common_prefix(one, two, shared_x)
        if same == len(one) or same < len(two) and one[same] < two[same]:
            return a, (y, same)
        return b, (x, same)

    losers: list[tuple[int, int]] = [(0, 0)] * width
    level = [(leaf, 0) for leaf in range(width)]
    while len(level) > 1:
        played = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[len(played):2 * len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    best = level[0]
    while (text := head[best[0]]) is not None:
        run, shared = best
        yield text, shared, run, at[run]
        at[run] += 1
        if at[run] < len(runs[run][1]):
            shared = runs[run][0][at[run]]
            head[run] = text[:shared] + runs[run][1][at[run]]
        else:
            head[run] = None
        best, node = (run, shared), (run + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
