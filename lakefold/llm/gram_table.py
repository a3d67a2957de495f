"""Word n-grams of texts, interned in an open-addressed table.

Grams are found by their xxhash64 and told apart by their bytes, so two grams
never share a slot. All grams of a block look for their slots at the same time:
those that meet a free slot claim it, those that meet another gram move on to the
next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

BLOCK_BYTES = 1 << 20

#: A-Z in lower case; every other ASCII character but letters and digits separates words.
CLEANED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


def text_grams(texts: Iterable[bytes | None], longest: int,
               most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """All runs of 1 to ``longest`` words of UTF-8 texts, in blocks cut every ``most`` bytes.

    A block has the index of each gram's text, its number of words, and the grams.
    """
    owners, sizes, grams, held = [], [], [], 0
    for i, text in enumerate(texts):
        data, at, before = (text or b"").translate(CLEANED), 0, []
        while at < len(data):
            end = data.find(b" ", at + most)
            end = len(data) if end < 0 else end
            words = before + data[at:end].split()
            for n in range(1, longest + 1):
                # Runs that ended in the stretch before this one were taken with it.
                first = max(0, len(before) - n + 1)
                runs = words[first:] if n == 1 else list(
                    map(b" ".join, zip(*(words[first + k:] for k in range(n)))))
                grams += runs
                owners.append(np.full(len(runs), i))
                sizes.append(np.full(len(runs), n))
            before = words[max(0, len(words) - longest + 1):]
            held += end - at
            at = end
            if held >= most:
                yield np.concatenate(owners), np.concatenate(sizes), grams
                owners, sizes, grams, held = [], [], [], 0
    if grams:
        yield np.concatenate(owners), np.concatenate(sizes), grams


@dataclass(frozen=True)
class GramTable:
    """Slots of an open-addressed table; empty ones have a count of 0."""

    slots: np.ndarray     # for every occurrence, the slot of its gram
    buckets: np.ndarray   # per slot: the gram's CRC-32, modulo the number of buckets
    counts: np.ndarray    # per slot: how often the gram occurs


def intern_grams(grams: list[bytes], buckets: int, hashed=xxhash.xxh64_intdigest) -> GramTable:
    size = 1 << max(1, (2 * len(grams)).bit_length())
    keys = np.fromiter(map(hashed, grams), np.uint64, len(grams))
    texts = np.empty(len(grams), dtype=object)
    texts[:] = grams
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    first = np.full(size, -1)  # the occurrence that claimed each slot
    left = np.arange(len(grams))
    while len(left):
        at = slots[left]
        free = first[at] < 0
        first[at[free]] = left[free]
        owner = first[at]
        same = keys[owner] == keys[left]
        same[same] = texts[owner[same]] == texts[left[same]]
        left = left[~same]
        slots[left] = (slots[left] + 1) & (size - 1)
    taken = np.flatnonzero(first >= 0)
    of_slot = np.zeros(size, dtype=np.int64)
    of_slot[taken] = np.fromiter(map(zlib.crc32, texts[first[taken]]), np.int64, len(taken)) % buckets
    return GramTable(slots, of_slot, np.bincount(slots, minlength=size))
