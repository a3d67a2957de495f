"""Tree encoding and packing against the tokenizer library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakefold.llm.encoding import ByteEncoder, vocabulary_file
from lakefold.llm.packing import (BYTE_VOCABULARY, HarmonicPacker, pack_texts,
                                  packed_documents)
from lakefold.llm.tree_encoding import (WORD_VOCABULARY, TreeEncoder, cut, encode_texts,
                                        encoded_documents)

# Made up for the tests: characters that tokenizers treat in special ways (other spaces, combining
# marks, contractions, letters that change when lowered).
ODD = ["a", "b", "th", "ing", " ", "\n", "\t", "\x1c", "\x85", " ", "́", "é", "'s", "'", "S",
       ".", ",!", "12", "İ", "ß", "Σ", "中", "文", " ", "​", "🙂", "<|endoftext|>"]


def odd_text(rng: random.Random, most: int, letters=ODD) -> str:
    return "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))


def ids_of(name: str):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tree() -> TreeEncoder:
    return TreeEncoder(vocabulary_file(WORD_VOCABULARY))


@pytest.mark.parametrize("letters", [ODD, [x for x in ODD if not x.isspace() and x[0] != "<"],
                                     list("thereandison"), ["'", "s", "t", "re", "!", "th"]])
def test_joined_parts_equal_the_whole_encoding(tree, letters):
    rng = random.Random(7)
    _, expected = ids_of(WORD_VOCABULARY)
    for _ in range(150):
        text = odd_text(rng, 1500, letters)
        parts = [tree.part(p) for p in cut(text, rng.choice([1, 5, 90, 300]))]
        assert tree.join_all(parts).tolist() == expected(text)


def test_encoded_rows_equal_the_library(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a", "x" * 5000, *(odd_text(rng, 900) for _ in range(20))]
    ids = [None, *range(1, 4), 3, *range(5, len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, part string")
    tokenizer, encode = ids_of(WORD_VOCABULARY)

    def row(doc_id, text):
        found = encode(text or "")
        return (doc_id, len(found), np.array(found, "<u4").tobytes(),
                tokenizer.decode(found, skip_special_tokens=False))

    def digests(doc_id, n_tokens, found, decoded):
        return (doc_id, n_tokens, hashlib.sha256(found).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    expected = [row(*r) for r in zip(ids, texts)]
    got = encode_texts(docs, vocabulary_file(WORD_VOCABULARY), part_chars=200).collect()
    assert sorted(str((r[0], r[1], bytes(r[2]), r[3])) for r in got) == sorted(map(str, expected))
    assert encode_texts(docs.limit(0), vocabulary_file(WORD_VOCABULARY)).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = encoded_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(digests(*r)) for r in expected)


def test_byte_encoder_equals_the_library():
    rng = random.Random(5)
    encoder = ByteEncoder(vocabulary_file(BYTE_VOCABULARY))
    _, expected = ids_of("byte_bpe_50k.json")
    for _ in range(3000):
        text = odd_text(rng, 25)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text), repr(text)


def test_packer_fills_every_sequence():
    rng = random.Random(11)
    for capacity in (8, 64, 2048):
        packer, lengths = HarmonicPacker(capacity), [rng.randint(1, 3 * capacity) for _ in range(400)]
        sequences = [s for i, n in enumerate(lengths) for s in packer.add(i, n)] + list(packer.finish())
        sizes = [sum(p[2] for p in s) for s in sequences]
        assert all(n == capacity or n & (n - 1) == 0 for n in sizes) and sum(sizes) == sum(lengths)
        covered = [set() for _ in lengths]
        for item, start, length in (p for s in sequences for p in s):
            span = set(range(start, start + length))
            assert length and not covered[item] & span
            covered[item] |= span
        assert [len(c) for c in covered] == lengths


def test_packed_pieces_hold_every_id(spark):
    rng = random.Random(2)
    texts = [None, "", "a b", "a b", "word " * 6000, *(odd_text(rng, 400) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int").repartition(3)
    _, encode = ids_of("byte_bpe_50k.json")
    rows = pack_texts(docs, vocabulary_file(BYTE_VOCABULARY)).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*encode(text or ""), 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids == ids[r.start:at].tobytes()
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in ends.values())
    assert pack_texts(docs.limit(0), vocabulary_file(BYTE_VOCABULARY)).count() == 0


def test_packed_documents_hold_checksums_of_the_ids(spark, tmp_path):
    texts = ["a b", "word " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    _, encode = ids_of("byte_bpe_50k.json")
    rows = packed_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {0, 1}
    for r in rows:
        ids = np.array([*encode(texts[r.doc_id]), 1], "<u4")[r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())
