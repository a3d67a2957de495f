"""Encoding texts of any length by tree concatenation, and decoding them again.

A long text is cut into halves until each part is short. Parts are encoded in
parallel on the cluster, then joined pairwise up the tree. Only the chunk that
a cut runs through can differ from the encoding of the whole text: around each
join a window of tokens is encoded again, and grows until its first token
equals the left side's and two tokens in a row equal the right side's. A
byte-pair encoding is the right one exactly if every two neighbouring tokens
are, so what lies outside the window then stays as it is.

Null texts count as empty: no ids, empty decoded text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.encoding import WordEncoder, vocabulary_file
from lakefold.llm.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PART_CHARS = 16_384
ROWS_PER_BATCH = 1_000
WORD_END = "</w>"

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"
PART = "doc_id long, text_key string, part long, head string, body binary, tail string"


@dataclass
class Part:
    """An encoded stretch of text: ids between its first and last space, and the
    unfinished chunks before and after with their own ids. Without a space the
    whole text is ``head``, and ``body`` is None."""

    head: str
    head_ids: np.ndarray
    body: list[np.ndarray] | None = None
    tail: str = ""
    tail_ids: np.ndarray | None = None


class TreeEncoder:
    """Encodes parts, joins them, and decodes ids, exactly as the whole text."""

    def __init__(self, definition: bytes):
        self.words = WordEncoder(definition)
        self.tokenizer = self.words.tokenizer
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.sizes = np.zeros(max(self.tokens) + 1, dtype=np.int64)
        for i, t in self.tokens.items():
            self.sizes[i] = len(t.removesuffix(WORD_END))

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.words.encode(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def part(self, text: str) -> Part:
        first, last = text.find(" "), text.rfind(" ")
        if first < 0:
            return Part(text, self.ids(text))
        return self.restored(text[:first], self.words.encode(text[first:last]), text[last + 1:])

    def restored(self, head: str, body: bytes | None, tail: str) -> Part:
        if body is None:
            return Part(head, self.ids(head))
        return Part(head, self.ids(head), [np.frombuffer(body, dtype="<u4")], tail, self.ids(tail))

    def join(self, left: Part, right: Part) -> Part:
        """The encoding of both texts written one after the other."""
        if left.body is None:
            head, head_ids = self.join_chunk(left.head, left.head_ids, right.head, right.head_ids)
            return Part(head, head_ids, right.body, right.tail, right.tail_ids)
        middle, middle_ids = self.join_chunk(left.tail, left.tail_ids, right.head, right.head_ids)
        if right.body is None:
            return Part(left.head, left.head_ids, left.body, middle, middle_ids)
        return Part(left.head, left.head_ids, [*left.body, middle_ids, *right.body],
                    right.tail, right.tail_ids)

    def join_all(self, parts: list[Part]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2:]
        whole = parts[0]
        rest = [] if whole.body is None else [*whole.body, whole.tail_ids]
        return np.concatenate([whole.head_ids, *rest])

    def join_chunk(self, a: str, a_ids: np.ndarray, b: str, b_ids: np.ndarray):
        text = a + b
        if not a or not b:
            return text, b_ids if not a else a_ids
        normal = self.tokenizer.normalizer.normalize_str
        whole = normal(text)
        if (len(text) <= 128 or any(s in text for s in self.specials)
                or normal(a) + normal(b) != whole):
            return text, self.ids(text)
        left, right = normal(a).encode(), normal(b).encode()
        window = 16
        while window < max(len(a_ids), len(b_ids)):
            if (ids := self._window(left, a_ids, right, b_ids, window)) is not None:
                return text, ids
            window *= 2
        return text, self.ids(text)

    def _window(self, left: bytes, a: np.ndarray, right: bytes, b: np.ndarray, n: int):
        """Ids of both sides if a window of ``n`` tokens on each agrees with them, else None."""
        start = max(len(a) - n, 0)
        before = int(self.sizes[a[start:]].sum())
        b_ends = np.cumsum(self.sizes[b[:n]])
        try:
            text = (left[len(left) - before:] + right[:int(b_ends[-1])]).decode()
        except UnicodeDecodeError:
            return None
        inner = np.frombuffer(self.words.encode(text), dtype="<u4")
        if start and inner[0] != a[start]:
            return None
        at = {int(end - size) - before: i for i, (end, size) in
              enumerate(zip(np.cumsum(self.sizes[inner]), self.sizes[inner]))}
        for j in range(len(b_ends) - 2):
            i = at.get(int(b_ends[j] - self.sizes[b[j]]))
            if i is not None and i + 2 < len(inner) and (inner[i:i + 2] == b[j:j + 2]).all():
                return np.concatenate([a[:start], inner[:i], b[j:]])
        return None


@cache
def _encoder(definition: bytes) -> TreeEncoder:
    return TreeEncoder(definition)


def cut(text: str, most: int) -> list[str]:
    """Halves of halves, until no part has more than ``most`` characters."""
    if len(text) <= most:
        return [text]
    middle = len(text) // 2
    return cut(text[:middle], most) + cut(text[middle:], most)


def _encoded(encoder: TreeEncoder, doc_id: int, ids: np.ndarray) -> dict:
    return {"doc_id": doc_id, "n_tokens": len(ids), "ids": ids.tobytes(),
            "decoded": encoder.decode(ids)}


def encode_texts(docs: DataFrame, definition: bytes, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the text ``decoded`` from them, for every row.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored. Rows may repeat and
    ``doc_id`` may be null: each row gives one result row.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars

    def encode_short(batches):
        encoder = _encoder(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                rows = [_encoded(encoder, i, encoder.join_all([encoder.part(t)]))
                        for i, t in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_pylist(rows, result_schema)

    def cut_long(batches):
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                key = hashlib.sha256(text.encode()).hexdigest()
                parts = cut(text, part_chars)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [doc_id] * len(parts), "text_key": [key] * len(parts),
                     "part": list(range(len(parts))), "text": parts}, cut_schema)

    def encode_parts(batches):
        encoder = _encoder(shipped.value)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row.pop("text")
                first, last = text.find(" "), text.rfind(" ")
                body = None if first < 0 else encoder.words.encode(text[first:last])
                rows.append(row | {"head": text if first < 0 else text[:first], "body": body,
                                   "tail": "" if first < 0 else text[last + 1:]})
            yield pa.RecordBatch.from_pylist(rows, part_schema)

    def join_parts(table):
        """One text's parts; rows that repeat bring each part as often as they do."""
        encoder = _encoder(shipped.value)
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        copies = sum(r["part"] == 0 for r in rows)
        ids = encoder.join_all([encoder.restored(r["head"], r["body"], r["tail"])
                                for r in rows[::copies]])
        return pa.Table.from_pylist([_encoded(encoder, rows[0]["doc_id"], ids)] * copies,
                                    result_schema)

    text = pa.field("text", pa.string())
    key = [pa.field("doc_id", pa.int64()), pa.field("text_key", pa.string()),
           pa.field("part", pa.int64())]
    cut_schema = pa.schema([*key, text])
    part_schema = pa.schema([*key, pa.field("head", pa.string()), pa.field("body", pa.binary()),
                             pa.field("tail", pa.string())])
    result_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                               ("ids", pa.binary()), ("decoded", pa.string())])

    short = texts.where(~is_long).mapInArrow(encode_short, ENCODED)
    parts = (texts.where(is_long)
             .mapInArrow(cut_long, "doc_id long, text_key string, part long, text string")
             .repartition("text_key", "part").mapInArrow(encode_parts, PART))
    return short.unionByName(parts.groupBy("doc_id", "text_key").applyInArrow(join_parts, ENCODED))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its ids and decoded text."""
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary_file(WORD_VOCABULARY))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
