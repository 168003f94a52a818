"""Canonical Huffman codes of limited length for token ids, packed and read with numpy.

Frequent ids get short codes.  Only the length of each code is kept: codes of
one length are consecutive numbers in the order of their ids.  Packed ids carry
a checkpoint after every ``LANE`` ids, the number of bits that these take, so a
reader can start at any of them.  It decodes all lanes side by side: each step
looks up the next bits of every lane in one table of all codes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

LONGEST = 16
LANE = 64
WORD = np.uint64(64)
#: Zero bytes after the packed codes, so that a look at the next bits never leaves the text.
PADDING = 4


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The code length of each id that makes the whole text shortest, by package-merge; 0 for ids that never occur.

    ``longest`` grows where there are too many ids for codes of that length.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    packages, rounds = np.zeros(0), []
    for _ in range(longest):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(leaves))
        items = items[order]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(rounds):
        n = int(is_leaf[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Codes for ids 0 to len(lengths) - 1."""

    lengths: np.ndarray

    @cached_property
    def longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _order(self) -> np.ndarray:
        """The ids that have a code, by code."""
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def codes(self) -> np.ndarray:
        """The code of each id, as a number of as many bits as its length says."""
        sizes = self.lengths[self._order].astype(np.int64)
        shares = np.int64(1) << (self.longest - sizes)  # of all numbers with the longest length
        codes = np.zeros(len(self.lengths), dtype=np.int64)
        codes[self._order] = (np.cumsum(shares) - shares) >> (self.longest - sizes)
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """For each value of the next ``longest`` bits: the id that they start with."""
        shares = np.int64(1) << (self.longest - self.lengths[self._order].astype(np.int64))
        table = np.zeros(1 << self.longest, dtype=np.uint32)
        table[:shares.sum()] = np.repeat(self._order, shares)
        return table

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> list[tuple[bytes, bytes]]:
        """(bits, checkpoints) of consecutive blocks of ``counts`` ids, which must all have a code."""
        joined = 4 if self.longest <= 16 else 2  # codes that fit into one 64-bit word
        padded = -(-counts // joined) * joined
        begin = np.cumsum(padded) - padded
        place = np.arange(len(ids)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        sizes, values = np.zeros((2, int(padded.sum())), dtype=np.uint64)
        sizes[place], values[place] = self.lengths[ids], self.codes[ids]
        if not sizes[place].all():
            raise ValueError("an id has no code")
        lanes = -(-counts // LANE)
        first = np.cumsum(lanes) - lanes
        lane_begin = np.repeat(begin, lanes) + (np.arange(lanes.sum()) - np.repeat(first, lanes)) * LANE
        checkpoints = np.add.reduceat(sizes, lane_begin).astype("<u2") if len(ids) else np.zeros(0, dtype="<u2")
        groups = padded // joined
        while joined > 1:
            values = values[0::2] << sizes[1::2] | values[1::2]
            sizes = sizes[0::2] + sizes[1::2]
            joined //= 2
        # Each block gets whole words of its own; a group of codes lies in one word or in two.
        ends = np.append(np.uint64(0), np.cumsum(sizes))
        upto = np.cumsum(groups)
        bits = (ends[upto] - ends[upto - groups]).astype(np.int64)
        words = -(-bits // 64)
        start = np.cumsum(words) - words
        starts = ends[:-1] + np.repeat((start * 64).astype(np.uint64) - ends[upto - groups], groups)
        word, shift = (starts >> np.uint64(6)).astype(np.int64), starts & np.uint64(63)
        left = values << ((WORD - sizes) & np.uint64(63))
        out = np.zeros(int(words.sum()) + 1, dtype=np.uint64)
        if len(ids):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[firsts]] = np.bitwise_or.reduceat(left >> shift, firsts)
            lasts = np.append(firsts[1:], len(word)) - 1
            out[word[lasts] + 1] |= np.where(shift[lasts] > 0, left[lasts] << ((WORD - shift[lasts]) & np.uint64(63)), np.uint64(0))
        text, steps = out.astype(">u8").tobytes(), checkpoints.tobytes()
        return [(text[8 * at:8 * at + (n + 7) // 8], steps[2 * lane:2 * (lane + k)])
                for at, n, lane, k in zip(start.tolist(), bits.tolist(), first.tolist(), lanes.tolist(), strict=True)]

    def unpack(self, blocks: list[tuple[int, bytes, bytes]]) -> np.ndarray:
        """The ids of several blocks of (number of ids, bits, checkpoints), one after the other."""
        counts = np.array([n for n, _, _ in blocks], dtype=np.int64)
        total = int(counts.sum())
        if not total:
            return np.zeros(0, dtype=np.uint32)
        bits = np.frombuffer(b"".join([b for _, b, _ in blocks]) + bytes(PADDING), dtype=np.uint8).astype(np.uint32)
        window = (bits[:-3] << 24) | (bits[1:-2] << 16) | (bits[2:-1] << 8) | bits[3:]
        steps = np.frombuffer(b"".join([c for _, _, c in blocks]), dtype="<u2").astype(np.int64)
        lanes = -(-counts // LANE)
        first = np.cumsum(lanes) - lanes
        offsets = np.cumsum(steps) - steps
        # A block starts at a whole byte, so its lanes lie behind its own start, not behind the last bit before it.
        begin = np.array([len(b) for _, b, _ in blocks], dtype=np.int64)
        begin = (np.cumsum(begin) - begin) * 8
        filled = lanes > 0
        at = offsets + np.repeat(begin[filled] - offsets[first[filled]], lanes[filled])
        place = np.arange(len(at)) - np.repeat(first, lanes)
        left = np.minimum(np.repeat(counts, lanes) - place * LANE, LANE)
        out = np.empty((len(at), min(LANE, int(left.max()))), dtype=np.uint32)
        sizes, table, longest = self.lengths.astype(np.int64), self.table, self.longest
        last = len(window) - 1
        for k in range(out.shape[1]):
            # Lanes that are done read on without harm; what they read is not taken.
            here = window[np.minimum(at >> 3, last)]
            ids = table[(here << (at & 7).astype(np.uint32)) >> np.uint32(32 - longest)]
            out[:, k] = ids
            at = at + sizes[ids]
        return out[np.arange(out.shape[1]) < left[:, None]]
