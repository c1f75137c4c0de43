"""Merge sorted runs of strings without comparing any known common prefix again."""

from __future__ import annotations

import numpy as np


def common_prefixes(strings: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each string with the one before it; 0 for the first."""
    result = np.zeros(len(strings), np.int64)
    for begin in range(1, len(strings), 4096):
        part = strings[begin - 1 : begin + 4096]
        width = max(map(len, part)) + 1
        # one more column: where a string ends it differs from every byte
        grid = np.full((len(part), width), -1, np.int16)
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        grid[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(part), np.uint8)
        differs = grid[1:] != grid[:-1]
        differs[:, -1] = True
        result[begin : begin + len(part) - 1] = np.minimum(differs.argmax(1), np.minimum(lengths[1:], lengths[:-1]))
    return result


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """A sorted run as shared prefix lengths, lengths of the rest, and the rests themselves."""
    shared = common_prefixes(strings)
    rest = np.fromiter(map(len, strings), np.int64, len(strings)) - shared
    tails = b"".join(string[n:] for string, n in zip(strings, shared.tolist()))
    return shared.astype("<u2").tobytes(), rest.astype("<u2").tobytes(), tails


def _extend(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of which ``known`` bytes are known to agree."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    step = 8
    while a[low : low + step] == b[low : low + step]:
        low += step
        step *= 2
    high = min(high, low + step)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Run:
    """A front-coded run that decodes one string at a time."""

    def __init__(self, run: int, coded: tuple[bytes, bytes, bytes]):
        shared, rest, self.tails = coded
        self.run, self.index, self.at, self.string, self.known = run, -1, 0, b"", 0
        self.shared, self.rest = np.frombuffer(shared, "<u2").tolist(), np.frombuffer(rest, "<u2").tolist()
        self.step()

    def step(self) -> None:
        """Go to the next string; ``known`` is then its common prefix with the one just merged."""
        self.index += 1
        if self.index == len(self.shared):
            self.string = None
            return
        self.known, end = self.shared[self.index], self.at + self.rest[self.index]
        self.string = self.string[: self.known] + self.tails[self.at : end]
        self.at = end


def merge_runs(coded: list[tuple[bytes, bytes, bytes]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge front-coded sorted runs with a loser tree.

    Returns (run, index) of every string in order, and its common prefix with
    the one before. Each inner node keeps the loser of its match with the
    length of the prefix that it shares with the winner. Of two candidates the
    one that shares more with the last string merged is the smaller; only if
    both share the same length are bytes compared, from there on. Equal
    strings keep the order of their runs.
    """
    runs = [_Run(i, one) for i, one in enumerate(coded)]
    size = 1
    while size < len(runs):
        size *= 2

    def match(a: _Run | None, b: _Run | None) -> tuple[_Run | None, _Run | None]:
        """Winner and loser; the loser's ``known`` becomes its common prefix with the winner."""
        if a is None or a.string is None:
            return b, a
        if b is None or b.string is None:
            return a, b
        if a.known != b.known:
            return (a, b) if a.known > b.known else (b, a)
        common = _extend(a.string, b.string, a.known)
        first, second = a.string[common : common + 1], b.string[common : common + 1]
        if first < second or (first == second and a.run < b.run):
            b.known = common
            return a, b
        a.known = common
        return b, a

    losers: list[_Run | None] = [None] * size
    level: list[_Run | None] = [*runs, *[None] * (size - len(runs))]
    base = size
    while len(level) > 1:
        base //= 2
        played = [match(level[2 * i], level[2 * i + 1]) for i in range(base)]
        losers[base : 2 * base] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner, order, common = level[0] if level else None, [], []
    while winner is not None and winner.string is not None:
        order.append((winner.run, winner.index))
        common.append(winner.known)
        node = (winner.run + size) // 2
        winner.step()
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2
    return order, common
