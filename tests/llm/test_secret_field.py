"""The random field that tags secrets: exact decoding, and forms that no pattern covers."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from lakefold.llm import secret_scan, spans
from lakefold.llm.crf import BEGIN, FORBIDDEN, INSIDE, STATES, Crf


def test_decoding_equals_trying_every_sequence():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 5, 6] * 8:
        model = Crf(np.zeros((1, STATES)), rng.normal(size=(STATES + 1, STATES)))
        scores, moves = 2 * rng.normal(size=(n, STATES)), model.transition + FORBIDDEN

        def total(states):
            return (moves[0, states[0]] + scores[np.arange(n), states].sum()
                    + sum(moves[a + 1, b] for a, b in zip(states, states[1:])))

        assert tuple(model.decode(scores)) == max(product(range(STATES), repeat=n), key=total)


def test_word_scores_are_the_sums_of_features():
    model = Crf(np.random.default_rng(1).normal(size=(secret_scan.FEATURES, STATES)), np.zeros((4, 3)))
    text = 'set KEY="aB3dE6" {for} Ärger 12. set x'
    tokens, file = text.split(), secret_scan._file(text)
    scores = secret_scan.WordScores(model)
    for _ in range(2):
        assert np.allclose(scores.of(tokens, file), model._scores(secret_scan.features(tokens, file)))


def test_forms_that_no_pattern_covers(spark, small_dir):
    """All credentials are made up for the test."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices("one of the words and other things to say, here.".split(), k=30))
             + (f' token = "{rng.getrandbits(160):040x}" and so on' if i % 4 == 0 else f" on {i} may"))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = secret_scan.fit_tagger(docs)
    texts = ["set pwd=CorrectHorseBattery here", "one of the words, on 17 may", None, "", "w " * 30_000]
    odd = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = {r[0]: spans.read(r[1]) for r in secret_scan.scan(odd.drop("secrets"), model)
             .select("doc_id", "secrets.all").collect()}
    assert [texts[0][a:b] for _, a, b in found[0]] == ["pwd=CorrectHorseBattery"]
    assert not any(found[i] for i in range(1, len(texts)))
    assert secret_scan.mask_secrets(odd).where("secrets = 's'").count() == len(texts)
    assert secret_scan.mask_secrets(odd.limit(0)).count() == 0


def test_broken_secrets_are_taught_as_begin_and_inside():
    text = "the token = 0123456789abcdef0123456789abcdef is made up"
    assert any(BEGIN in states and INSIDE in states for _, states in secret_scan._taught(text))
