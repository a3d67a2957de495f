"""Shingle sets of long texts, cut into blocks, and links that their wide sketches must keep."""

from __future__ import annotations

import random

import numpy as np

from lakefold.llm import text_links


def naive_set(text, size):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_blocks_do_not_change_a_set(monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.choice([1, 3, 9]))) for _ in range(60)] + ["x" * 500]
    text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t "]) for _ in range(3000))
    whole = text_links.Shingler(4)(text)
    monkeypatch.setattr(text_links, "BLOCK_BYTES", 50)
    assert np.array_equal(whole, text_links.Shingler(4)(text.upper().replace("É", "é")))
    assert len(whole) == len(naive_set(text, 4))


def test_long_texts_link_across_sketch_sizes(spark):
    """Sets of just under and over 2048 shingles have wide sketches of different length."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(2060)]
    other = [f"w{rng.randrange(10 ** 6)}" for _ in range(1200)]
    texts = [base, base[:2030], base[150:], base[:1900] + other[:100], base[:900] + other,
             base[:1700], other + base[:10], base[::-1]]
    sets = [naive_set(" ".join(t), 4) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {tuple(r) for r in text_links.link_texts(docs, 4, 0.85).collect()}
    assert len(set(root)) < len(root)
    assert got == {(i, len(s), root[i]) for i, s in enumerate(sets)}
