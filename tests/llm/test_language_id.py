"""Context trees against a plain coder, and languages named for held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np

from lakefold.llm import context_trees, language_id
from lakefold.llm.context_trees import ORDER, ContextTree, TreeSet, text_grams


def trained(texts):
    grams = np.concatenate([g for _, g in text_grams(texts)])
    return np.unique(grams, return_counts=True)


def plain_bits(followers, data, at):
    """The bits of one byte: escape from context to context, leaving out what was ruled out."""
    bits, out = 0.0, set()
    for order in range(ORDER, -1, -1):
        seen = followers.get(data[at - order:at])
        if not seen:
            continue
        left = {byte: n for byte, n in seen.items() if byte not in out}
        total = sum(left.values()) + len(left)
        if data[at] in left:
            return bits + math.log2(total / left[data[at]])
        if left:
            bits += math.log2(total / len(left))
        out |= set(seen)
    return bits + math.log2(256 - len(out))


def test_code_lengths_equal_a_plain_coder():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab é€", k=rng.choice([0, 1, 5, 80]))) for _ in range(30)]
    followers = {}
    for text in texts:
        data = bytes(ORDER) + text.encode()
        for at in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                seen = followers.setdefault(data[at - order:at], {})
                seen[data[at]] = seen.get(data[at], 0) + 1
    new = texts[:5] + ["abc", "", "zzé€", "a" * 40]
    want = []
    for text in new:
        data = bytes(ORDER) + text.encode()
        want.append(sum(plain_bits(followers, data, at) for at in range(ORDER, len(data))))
    got = TreeSet({"x": trained(texts)}).text_bits(new)
    assert np.allclose(got[:, 0], want, rtol=1e-5)


def test_probabilities_add_up_to_one():
    tree = ContextTree(*trained(["banana bandana", "ban"]))
    for context in (b"bana", b"xban", b"\0\0\0\0", b"xxxx"):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert math.isclose(np.exp2(-tree.bits(grams)).sum(), 1)


def test_blocks_do_not_change_code_lengths():
    texts = ["one two three " * 9, "", "zwei drei é" * 7]
    trees = TreeSet({"x": trained(texts[:1])})
    whole = trees.text_bits(texts)
    cut = np.zeros(len(texts))
    for owner, grams in text_grams(texts, most=10):
        cut += np.bincount(owner, trees.trees[0].bits(grams), len(texts))
    assert np.allclose(whole[:, 0], cut, rtol=1e-5)
    assert context_trees.BLOCK_BYTES > 10


def test_languages_of_held_out_and_odd_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs)
    known = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = language_id.document_languages(spark, small_dir).where("held_out").collect()
    right = sum(known[r["doc_id"]] == r["lang_pred"] for r in rows)
    assert len(rows) > 20 and right >= 0.95 * len(rows)
    # Columns named like the result's own parts, and texts made up for the test.
    odd = spark.createDataFrame([(1, None, "n"), (2, "", "n"), (3, "12 34 !", "n"), (4, "the " * 50_000, "n"),
                                 (4, "the " * 50_000, "n")], "doc_id long, text string, name string")
    named = language_id.name_languages(odd, model).orderBy("doc_id").collect()
    assert [r["language"]["name"] for r in named] == ["und"] * 3 + ["en"] * 2
    assert all(0 <= r["language"]["score"] <= 1 and r["name"] == "n" for r in named)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language_id.fit_languages(rows)
        assert all(r["language"]["name"] == "und" for r in language_id.name_languages(rows, model).collect())
