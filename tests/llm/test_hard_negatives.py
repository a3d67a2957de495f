"""Hard negatives and packed products against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lakefold.llm import hard_negatives, packed_products
from lakefold.llm.packed_products import PackedVectors


@pytest.mark.parametrize("most", [0, 1, 300, 10 ** 5, 10 ** 9, 10 ** 17])
def test_products_are_exact(most):
    rng = random.Random(most)
    vectors, others = ([[float(rng.randint(-most, most)) for _ in range(5)] for _ in range(n)] for n in (11, 7))
    got = PackedVectors(np.array(vectors)).products(np.array(others))
    assert got.tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in vectors] for a in others]


def test_wider_products_repack():
    packed = PackedVectors(np.array([[-3.0, 2], [5, -7], [1, 1]]))
    for scale in (1, 1000, 1):
        assert packed.products(np.array([[2.0 * scale, -scale]])).tolist() == [[-8 * scale, 17 * scale, scale]]
    assert packed_products.DOUBLE_BITS // packed.width >= 1


def plain_negatives(rows, anchors, positives, negatives, band):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    found = set()
    for a in anchors:
        label, vector = whole[a]
        scores = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in whole.items() if len(v) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == label and i != a][:positives]:
            close = [i for i in order if whole[i][0] != label
                     and band[0] * scores[p] <= 100 * scores[i] <= band[1] * scores[p]][:negatives]
            found |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(close, 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, rng.randrange(3), [round(rng.gauss(0, 1), 1) for _ in range(3)]) for i in range(150)]
    rows += [(200 + i, i % 3, [1.0, 0.5, 0.0]) for i in range(12)]         # ties
    rows += [(300 + i, i % 2, [0.5, float(i)]) for i in range(6)]          # another length
    rows += [(400, 1, [])]
    odd = [(500, None, [1.0, 1.0, 1.0]), (501, 1, None), (502, 1, [None, 1.0, 1.0]), (503, 2, [float("inf"), 0.0, 0.0]),
           (504, 0, [float("nan"), 0.0, 0.0]), (None, 1, [1.0, 1.0, 1.0])]
    schema = "vec_id long, label int, embedding array<double>, id string, part int"
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd + rows[:40]], schema)
    ids = [i for i, _, _ in rows if i % 5 == 0]
    anchors = spark.createDataFrame([(i,) for i in [*ids, 502, 9999]], "vec_id long")
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for most in (1 << 23, 60):  # few parts and many
        monkeypatch.setattr(hard_negatives, "PART_VALUES", most)
        got = hard_negatives.mine_negatives(table, anchors, 3, 4, (30, 90)).select(columns).collect()
        want = plain_negatives(rows, ids, 3, 4, (30, 90))
        assert len(got) == len(want) > 100
        assert {tuple(r) for r in got} == want
    assert hard_negatives.mine_negatives(table.limit(0), anchors).count() == 0


def test_components_beyond_doubles_stay_exact(spark):
    big = 2.0 ** 40
    rows = [(0, 1, [big, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.5, 1.0]), (3, 2, [0.25, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_negatives(table, table.where("vec_id = 0")).drop("rank").collect()
    want = {(a, p, n, s, t) for a, p, _, n, s, t in plain_negatives(rows, [0], 5, 10, (30, 90))}
    assert {(r["anchor_id"], r["positive_id"], r["negative_id"], r["positive_score"], r["negative_score"])
            for r in got} == want and want
