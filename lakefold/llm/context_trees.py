"""Prediction by partial matching over bytes, with statistics frozen after training.

A tree holds, for every context of up to ORDER bytes that training has seen, how
often each byte followed it. A byte is coded in the longest known context. If it
never followed there, an escape is coded, and the next shorter context takes
over, in which the bytes just ruled out no longer count. Below the empty context
all bytes left over are equally likely. Escapes take the share of the number of
different bytes seen (method C).

A byte and the ORDER bytes before it form a gram, an integer of ORDER + 1 bytes.
Nothing else decides how many bits the byte costs, so whole texts are scored by
looking their grams up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

ORDER = 4
START = bytes(ORDER)  # the context in which a text begins
BLOCK_BYTES = 1 << 20


def text_grams(texts: Iterable[str], most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All grams of some texts, in blocks of about ``most``: the index of their text, and the grams."""
    pieces: list[tuple[int, bytes]] = []
    held = 0
    for i, text in enumerate(texts):
        data = START + text.encode("utf-8", "surrogatepass")
        for at in range(0, len(data) - ORDER, most):
            pieces.append((i, data[at:at + most + ORDER]))
            held += len(pieces[-1][1])
            if held >= most:
                yield _block(pieces)
                pieces, held = [], 0
    if pieces:
        yield _block(pieces)


def _block(pieces: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for _, p in pieces), dtype=np.uint8)
    grams = np.zeros(len(data), dtype=np.int64)
    for back in range(ORDER + 1):
        grams[ORDER:] |= data[ORDER - back:len(data) - back].astype(np.int64) << (8 * back)
    sizes = np.array([len(p) for _, p in pieces])
    # The first bytes of a piece are only there as context.
    context = (np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)
    inside = np.ones(len(data), dtype=bool)
    inside[context.ravel()] = False
    return np.repeat([i for i, _ in pieces], sizes - ORDER), grams[inside]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in sorted ``keys``, -1 where a key is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass(frozen=True)
class Level:
    """The contexts of one length, and the bytes that followed them."""

    followed: np.ndarray      # context and byte, sorted
    counts: np.ndarray
    contexts: np.ndarray      # sorted
    total: np.ndarray         # per context: how many bytes followed, and how many different ones
    distinct: np.ndarray
    ruled_out: np.ndarray     # per context: how often its bytes followed the next shorter context


class ContextTree:
    """The statistics of one kind of text, from its grams and their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[Level] = []
        for order in range(ORDER + 1):
            followed, place = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(place, counts, len(followed))
            contexts, place = np.unique(followed >> 8, return_inverse=True)
            ruled_out = np.zeros(len(contexts))
            if order:
                shorter = self.levels[-1]
                same = _find(shorter.followed, followed & ((1 << 8 * order) - 1))
                ruled_out = np.bincount(place, shorter.counts[same], len(contexts))
            self.levels.append(Level(followed, n, contexts, np.bincount(place, n, len(contexts)),
                                     np.bincount(place, minlength=len(contexts)), ruled_out))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The exact code length of each gram's last byte in its context."""
        cost = np.zeros(len(grams))
        left = np.arange(len(grams))
        # What the longer contexts have ruled out: occurrences here, and different bytes.
        gone, gone_distinct = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(ORDER, -1, -1):
            level, here = self.levels[order], grams[left]
            context = _find(level.contexts, (here >> 8) & ((1 << 8 * order) - 1))
            found = _find(level.followed, here & ((1 << 8 * (order + 1)) - 1))
            known = np.flatnonzero(context >= 0)
            at, rows = context[known], left[known]
            fresh = level.distinct[at] - gone_distinct[rows]
            total = level.total[at] - gone[rows] + fresh
            hit = found[known] >= 0
            share = np.where(hit, level.counts[found[known]], fresh)
            # Where every byte is ruled out already, the escape is certain and free.
            cost[rows] += np.log2(np.where(total > 0, total, 1)) - np.log2(np.where(total > 0, share, 1))
            gone[rows], gone_distinct[rows] = level.ruled_out[at], level.distinct[at]
            done = np.zeros(len(left), dtype=bool)
            done[known[hit]] = True
            left = left[~done]
        cost[left] += np.log2(256 - gone_distinct[left])
        return cost


class TreeSet:
    """Trees by name; the code lengths of all grams that any of them knows are kept at hand."""

    def __init__(self, statistics: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(statistics)
        self.trees = [ContextTree(*statistics[name]) for name in self.names]
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *(g for g, _ in statistics.values())]))
        self.known = self._compute(self.grams)

    def _compute(self, grams: np.ndarray) -> np.ndarray:
        return np.array([tree.bits(grams) for tree in self.trees], dtype=np.float32).reshape(len(self.trees), len(grams))

    def text_bits(self, texts: list[str]) -> np.ndarray:
        """The code length of each text under each tree: one row per text."""
        total = np.zeros((len(texts), len(self.names)))
        for owner, grams in text_grams(texts):
            at = _find(self.grams, grams)
            new, place = np.unique(grams[at < 0], return_inverse=True)
            for i, (known, other) in enumerate(zip(self.known, self._compute(new))):
                bits = known[at] if len(known) else np.zeros(len(at))
                bits[at < 0] = other[place]
                total[:, i] += np.bincount(owner, bits, len(texts))
        return total
