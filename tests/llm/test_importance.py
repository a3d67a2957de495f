"""Importance resampling against a plain computation with dictionaries."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from lakefold.llm import gram_table, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_grams(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, least_words, longest, buckets=importance.BUCKETS):
    def counted(texts):
        grams = Counter(g for text in texts for g in plain_grams(text, longest))
        counts = [0] * buckets
        for gram, n in grams.items():
            counts[zlib.crc32(gram.encode()) % buckets] += n
        return counts

    s, t = counted(text for _, text in docs), counted(target)
    gains = [math.floor(1000 * math.log((t[i] + 1) * (sum(s) + buckets) / ((s[i] + 1) * (sum(t) + buckets))))
             for i in range(buckets)]
    rows, drawable = {}, []
    for i, text in docs:
        grams = plain_grams(text, longest)
        weight = sum(gains[zlib.crc32(g.encode()) % buckets] for g in grams) // max(len(grams), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = [len(grams), weight, score, None]
        if len(plain_grams(text, 1)) >= least_words:
            drawable.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawable)[:percent * len(drawable) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_equals_a_plain_computation(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcÄé9", k=rng.choice([1, 2, 5]))) for _ in range(150)]
    docs = [(i, "".join(rng.choice(words) + rng.choice(" -\n_") for _ in range(rng.choice([0, 1, 19, 25, 90]))))
            for i in range(150)] + [(900, None), (901, ""), (902, "?! --"), (903, "Word" * 9000 + " É é")]
    target = [" ".join(rng.choices(words[:20], k=40)) for _ in range(9)]
    table = spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id long, text string, weight int")
    target_table = spark.createDataFrame([(t,) for t in [*target, None]], "text string")
    for longest, percent, least in ((1, 10, 20), (3, 60, 1)):
        got = importance.draw(table, target_table, percent, least, longest).collect()
        want = plain_draw(docs, target, percent, least, longest)
        assert len(got) == len(docs)
        assert {r["doc_id"]: list(r)[1:] for r in got} == want
    assert importance.draw(table.limit(0), target_table).count() == 0
    assert importance.draw(table, target_table.limit(0)).where("rank is not null").count() > 0


def test_equal_rows_are_all_drawn_once(spark):
    rows = spark.createDataFrame([(7, "a b c")] * 5 + [(None, "a b c")], "doc_id long, text string")
    drawn = importance.draw(rows, rows, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in drawn if r["doc_id"]) == [1, 2, 3, 4, 5]
    assert [r["rank"] for r in drawn if r["doc_id"] is None] == [None]


def test_blocks_do_not_change_the_grams():
    texts = [b"One two-three four five", None, b"", b"six " * 30]
    for longest in (1, 2, 4):
        whole = [(int(o), g) for os, _, gs in gram_table.text_grams(texts, longest) for o, g in zip(os, gs)]
        cut = [(int(o), g) for os, _, gs in gram_table.text_grams(texts, longest, most=5) for o, g in zip(os, gs)]
        assert Counter(whole) == Counter(cut)
        assert Counter(g for o, g in whole if o == 0) == Counter(
            g.encode() for g in plain_grams("One two-three four five", longest))


def test_grams_with_equal_hashes_keep_slots_of_their_own():
    grams = [b"a", b"b", b"a", b"c", b"b", b"a"]
    table = gram_table.intern_grams(grams, 100, hashed=lambda gram: 3)
    assert len(set(zip(table.slots.tolist(), grams))) == len(set(table.slots.tolist())) == 3
    assert sorted(table.counts[table.counts > 0]) == [1, 2, 3]
    assert [table.buckets[s] for s in table.slots] == [zlib.crc32(g) % 100 for g in grams]
