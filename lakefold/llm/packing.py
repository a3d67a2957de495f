"""Packing tokenised documents into training sequences of fixed capacity.

Harmonic packing: what is left of a document after its full sequences falls
into the class of the largest k for which k such pieces fit a sequence, and
each class fills its sequences with k pieces. The space that remains is closed
with the start of the next document, so these sequences are full. Workers pack
their own rows, without a shuffle; each worker's last pieces go into sequences
whose lengths are powers of two, which need no padding.

Null and empty texts are packed as documents that hold only the end id.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.encoding import ByteEncoder, vocabulary_file
from lakefold.llm.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
CAPACITY = 2048
END_ID = 1
ROWS_PER_BATCH = 1_000  # a few MB of ids
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

Piece = tuple[object, int, int]  # item, start, length


class HarmonicPacker:
    """Deals items of given lengths, cut where needed, into sequences.

    Fewer than k pieces wait in class k, so the memory in use is bounded.
    """

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.classes: dict[int, list[Piece]] = {}
        self.filled: list[Piece] = []  # a class's k pieces, with space after them
        self.space = 0

    def add(self, item, length: int) -> Iterator[list[Piece]]:
        """Take an item; yields the sequences that it completes."""
        start = min(length, self.space)
        if start:
            self.filled.append((item, 0, start))
            self.space -= start
            if not self.space:
                yield self.filled
                self.filled = []
        while length - start >= self.capacity:
            yield [(item, start, self.capacity)]
            start += self.capacity
        if start < length:
            k = self.capacity // (length - start)
            waiting = self.classes.setdefault(k, [])
            waiting.append((item, start, length - start))
            if len(waiting) == k:
                pieces = self.classes.pop(k)
                self.space = self.capacity - sum(piece[2] for piece in pieces)
                if self.space:
                    self.filled = pieces
                else:
                    yield pieces

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences of the pieces that still wait: full ones, then powers of two."""
        pieces = self.filled + [p for k in sorted(self.classes) for p in self.classes[k]]
        left = sum(piece[2] for piece in pieces)
        self.__init__(self.capacity)
        sequence, space = [], 0
        for item, start, length in pieces:
            while length:
                if not space:
                    space = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
                used = min(length, space)
                sequence.append((item, start, used))
                start, length, space, left = start + used, length - used, space - used, left - used
                if not space:
                    yield sequence
                    sequence = []


@cache
def _encoder(ranks: bytes) -> ByteEncoder:
    return ByteEncoder(ranks)


def pack_texts(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY,
               end_id: int = END_ID) -> DataFrame:
    """One row per piece: its token ids, and where it starts in its document and its sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers. The pieces of a
    ``sequence_id`` in the order of ``offset`` make up that training sequence.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Rows that
    repeat are packed as documents of their own.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = [field.split() for field in PIECES.split(", ")]
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                        for name, kind in fields])
    end = array("I", [end_id]).tobytes()

    def pack(batches):
        encoder, packer = _encoder(shipped.value), HarmonicPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def number(sequences):
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for (doc_id, ids), start, length in pieces:
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1

        def taken():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in
                 zip(zip(*rows) if rows else [()] * len(schema), schema.types)], schema=schema)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text) + end
                number(packer.add((doc_id, ids), len(ids) // 4))
                if len(rows) >= ROWS_PER_BATCH:
                    yield taken()
        number(packer.finish())
        yield taken()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with checksums of the ids."""
    pieces = pack_texts(read_table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
