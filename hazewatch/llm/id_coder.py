"""Compress token ids with a range coder that mixes three predictions of every next id.

The ids are cut into blocks of nearly equal length. Each block starts from the
same state and ends with its own checksum, so any block can be read alone.
Blocks are coded side by side: one step handles the next id of all of them.

Predictions of the next id:

* order 0: how often each id occurs in all blocks together (kept in the head);
* order 1: the id that last followed the previous id in this block;
* order 2: the id that last followed the previous two ids in this block.

Orders 1 and 2 each keep how often they were right in a row. A block learns how
far to trust each such run length, and the share of the code range that a
prediction gets is that trust; order 0 gets the rest.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Places for order-1 and for order-2 predictions in a block, as a power of 2.
SLOT_BITS = 10

#: Shares of the three orders are counted in units of 1 / 2**SHARE_BITS.
SHARE_BITS = 12

#: Largest id plus one; ids share a 32-bit entry with the length of a run of right predictions.
ID_LIMIT = 1 << 24

_RUN = np.array([1, 2, 3, 4, 5, 6, 7, 7], np.int32) << 24  # the entry's run length after one more right prediction
_LEAST = 64  # trust stays between this and 2**SHARE_BITS - this, so that no id gets an empty range
_SPAN = np.int32((1 << SHARE_BITS) - 2 * _LEAST)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)  # of the hash that finds a slot for the ids before
_SHIFT = np.uint32(32 - SLOT_BITS)
_WORD = np.uint64(32)
_FULL = np.uint64(1 << 32)


class DamagedBlock(ValueError):
    """A block's bytes don't match its checksum."""


def shares(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole-number shares of ids in proportion to ``counts``: their sum is 2**bits, and no id that occurs gets 0."""
    present = np.count_nonzero(counts)
    bits = max(14, int(present).bit_length() + 1)
    found = (counts * ((1 << bits) - present)) // max(1, counts.sum()) + (counts > 0)
    found[counts.argmax()] += (1 << bits) - found.sum()
    return found.astype(np.int64), bits


class _Blocks:
    """The state of all blocks at the same step, for writing and reading alike."""

    def __init__(self, blocks: int, frequency: np.ndarray, bits: int):
        self.frequency, self.bits = frequency, bits
        self.before = np.concatenate(([0], np.cumsum(frequency)))
        self.total = np.uint64(bits + SHARE_BITS)
        self.tables = [np.zeros(blocks << SLOT_BITS, np.int32) for _ in range(2)]
        self.trust = [np.full(blocks * 8, 1 << SHARE_BITS - 3, np.int32) for _ in range(2)]
        self.slot, self.row = np.arange(blocks) << SLOT_BITS, np.arange(blocks) * 8
        self.last = np.zeros(blocks, np.int32)
        self.second = np.zeros(blocks, np.int32)
        self.low = np.zeros(blocks, np.uint64)
        self.width = np.full(blocks, np.iinfo(np.uint64).max, np.uint64)

    def narrow(self, blocks: int) -> None:
        """Go on with the first ``blocks`` blocks alone."""
        for name in ("slot", "row", "last", "second", "low", "width"):
            setattr(self, name, getattr(self, name)[:blocks])

    def predict(self) -> None:
        one = self.last.view(np.uint32) * _FACTORS[0]
        two = self.second.view(np.uint32) * _FACTORS[1]
        two += one
        self.at = [self.slot + (hashed >> _SHIFT).view(np.int32) for hashed in (one, two)]
        entries = [table.take(at) for table, at in zip(self.tables, self.at)]
        self.guess = [entry & (ID_LIMIT - 1) for entry in entries]
        self.run = [entry >> 24 for entry in entries]
        self.known = [self.row + run for run in self.run]
        self.trusted = [trust.take(known) for trust, known in zip(self.trust, self.known)]
        self.differ = self.guess[0] != self.guess[1]
        self.share2 = self.trusted[1]
        self.share1 = ((1 << SHARE_BITS) - self.share2) * self.trusted[0] >> SHARE_BITS
        self.share1 *= self.differ
        self.end1 = self.share2 + self.share1
        self.share0 = (1 << SHARE_BITS) - self.end1

    def narrow_to(self, ids: np.ndarray) -> None:
        """Take the range of ``ids`` and learn from them. Sums of products with 0 or 1 are faster than choices by id."""
        right2 = ids == self.guess[1]
        right1 = ids == self.guess[0]
        wrong2 = ~right2
        only1 = right1 & wrong2
        taken1 = self.share1 * only1
        share0 = (self.share0 * (wrong2 ^ only1)).astype(np.int64)
        start = (self.end1 * wrong2 - taken1).astype(np.int64) << self.bits
        start += share0 * self.before.take(ids)
        size = (self.share2 * right2 + taken1).astype(np.int64) << self.bits
        size += share0 * self.frequency.take(ids)
        unit = self.width >> self.total
        self.low += unit * start.view(np.uint64)
        self.width = unit * size.view(np.uint64)

        for table, at, right, run in zip(self.tables, self.at, (right1, right2), self.run):
            table[at] = ids + _RUN.take(run * right)
        # trust moves towards one end of its span or the other
        self.trust[1][self.known[1]] = self.trusted[1] + (right2 * _SPAN + _LEAST - self.trusted[1] >> 5)
        # order 1 is asked only where order 2 says something else and is wrong
        asked = self.differ & wrong2
        self.trust[0][self.known[0]] = self.trusted[0] + (right1 * _SPAN + _LEAST - self.trusted[0] >> 5) * asked
        self.second, self.last = self.last, ids

    def settled(self) -> tuple[np.ndarray, np.ndarray]:
        """Blocks whose range became short, and the 32 bits that each of them has settled; their ranges grow again."""
        which = np.flatnonzero(self.width < _FULL)
        low, width = self.low[which], self.width[which]
        apart = low >> _WORD != low + width - np.uint64(1) >> _WORD
        # a range across a border of settled bits is cut at the border
        width = np.where(apart, _FULL - (low & _FULL - np.uint64(1)), width)
        self.low[which] = low << _WORD
        self.width[which] = width << _WORD
        return which, low >> _WORD


def cut(n_ids: int, block_ids: int) -> np.ndarray:
    """Lengths of the blocks for ``n_ids`` ids: ``block_ids`` at most, and longer ones by one id come first."""
    blocks = -(-n_ids // block_ids)
    return np.full(blocks, n_ids // max(1, blocks)) + (np.arange(blocks) < n_ids % max(1, blocks))


def encode(ids: np.ndarray, block_ids: int) -> tuple[np.ndarray, list[bytes]]:
    """Compress ``ids``; return how often each id occurs, and the bytes of each block with their checksum."""
    if not len(ids):
        return np.zeros(0, np.int64), []
    counts = np.bincount(ids)
    lengths = cut(len(ids), block_ids)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    state = _Blocks(len(lengths), *shares(counts))
    out = np.zeros((len(lengths), lengths[0] + 2), "<u4")
    filled = np.zeros(len(lengths), np.int64)
    ids = ids.astype(np.int32)
    for step in range(lengths[0]):
        if step == lengths[-1]:
            finished = state.low.copy()
            state.narrow(np.count_nonzero(lengths > step))
        state.predict()
        state.narrow_to(ids.take(starts[:len(state.low)] + step))
        which, words = state.settled()
        out[which, filled[which]] = words
        filled[which] += 1
    low = state.low if len(state.low) == len(lengths) else np.concatenate((state.low, finished[len(state.low):]))
    every = np.arange(len(lengths))
    out[every, filled], out[every, filled + 1] = low >> _WORD, low & _FULL - np.uint64(1)
    payloads = [row[:n + 2].tobytes() for row, n in zip(out, filled)]
    return counts, [zlib.crc32(one).to_bytes(4, "little") + one for one in payloads]


def decode(counts: np.ndarray, blocks: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The ids of ``blocks`` (any of those that ``encode`` made, longest first) with their ``lengths``."""
    if not len(blocks):
        return np.zeros(0, np.uint32)
    for number, block in enumerate(blocks):
        if zlib.crc32(block[4:]).to_bytes(4, "little") != block[:4]:
            raise DamagedBlock(f"block {number} of {len(blocks)} doesn't match its checksum")
    frequency, bits = shares(counts)
    state = _Blocks(len(blocks), frequency, bits)
    owner = np.repeat(np.arange(len(frequency), dtype=np.int32), frequency)
    # one more word than the longest block: a finished block may look once behind its end
    words = np.frombuffer(b"".join(block[4:] for block in blocks) + bytes(8), "<u4").astype(np.uint64)
    at = np.concatenate(([0], np.cumsum([len(block) // 4 - 1 for block in blocks])[:-1]))
    code = words[at] << _WORD | words[at + 1]
    at += 2
    out = np.empty((lengths[0], len(blocks)), np.uint32)
    top = np.int64((1 << bits + SHARE_BITS) - 1)
    for step in range(lengths[0]):
        if step == lengths[-1] or len(state.low) > 1 and lengths[len(state.low) - 1] <= step:
            state.narrow(np.count_nonzero(lengths > step))
            code = code[:len(state.low)]
        state.predict()
        place = np.minimum(((code - state.low) // (state.width >> state.total)).view(np.int64), top)
        behind = place - (state.end1.astype(np.int64) << bits)
        guessed, by2 = behind < 0, place < state.share2.astype(np.int64) << bits
        # exact: both numbers are far below 2**53, and a quotient that isn't whole stays away from the next whole number
        ids = owner.take((np.maximum(behind, 0) / state.share0).astype(np.int64))
        ids = ids * ~guessed + state.guess[1] * by2 + state.guess[0] * (guessed ^ by2)
        out[step, :len(ids)] = ids
        state.narrow_to(ids)
        which, _ = state.settled()
        code[which] = code[which] << _WORD | words[at[which]]
        at[which] += 1
    return np.concatenate([out[:n, i] for i, n in enumerate(lengths)])
