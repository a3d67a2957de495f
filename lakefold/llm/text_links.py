"""Near-duplicate texts by an n-gram Jaccard join with token-combination prefixes.

A text is the set of its word shingles. All sets are ordered alike, rare
shingles first. Two sets with a Jaccard similarity of at least t differ in few
shingles, so it is enough to index the start of each set:

- rare shingles one by one: more of them than a similar set can lack;
- where those run out, pairs of neighbouring frequent shingles, twice as many,
  since one missing shingle breaks up to two pairs.

Similar sets then share an indexed key, and at their first shared key the parts
before it bound how much they differ. Parity sketches bound the difference too:
one of fixed size, and for long texts one that grows with the set. Pairs within
these bounds are verified on the full sets.

Equal sets are indexed once. Sets that share a key are first compared with one
leader per key; only pairs that this leaves in different components are compared
with each other, so a large group of copies does not cost the square of its size.

Null and blank texts have an empty set and link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.components import components
from lakefold.llm.tables import read_table, stored

#: Counters of the shared frequency sketch: its size, whatever the corpus.
SKETCH_SIZE = 1 << 20
SKETCH_SLICES = 64
FREQUENT = 50
#: Bits of the parity sketch of a set.
PARITY_BITS = 1024
#: Size of the filter that spares texts without a candidate the way to the comparison.
FILTER_BITS = 1 << 20
#: Texts that one task compares with the same leader before others take over.
GROUP_TEXTS = 50
#: Letters A-Z in lower case, white space as spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Base of the polynomial that hashes a word, and the coefficient of each byte.
BASE = 0xD1342543DE82EF95
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
BLOCK_BYTES = 1 << 20
SETS = ("doc_id long, n long, key binary, rare long, keys array<long>, parity array<long>, "
        "wide_parity array<long>")


class Shingler:
    """Sets of hashed word shingles.

    A word's hash is a polynomial in its bytes. Differences of running sums give
    it for all words of a text at once.
    """

    def __init__(self, words: int):
        self.words = words
        self._prepare(1 << 16)

    def _prepare(self, length: int) -> None:
        """Powers of the base and of its inverse for blocks of up to ``length`` bytes."""
        self.powers, self.inverses = (np.cumprod(np.full(length + 1, b, dtype=np.uint64))
                                      for b in (BASE, pow(BASE, -1, 1 << 64)))

    def _word_hashes(self, block: bytes) -> np.ndarray:
        if len(block) > len(self.powers):
            self._prepare(2 * len(block))
        symbols = np.frombuffer(block, dtype=np.uint8)
        spaces = np.flatnonzero(symbols == ord(" "))
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(block))
        starts, ends = starts[ends > starts], ends[ends > starts]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[symbols] * self.powers[:len(block)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        return (hashes ^ hashes >> np.uint64(32)) * FACTOR

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the shingles of the whole text."""
        content = (text or "").encode().translate(FOLDED)
        h = np.concatenate([self._word_hashes(block) for block in _blocks(content)])
        size = min(self.words, len(h))
        if not size:
            return h
        # Shorter texts are one shingle; its length is part of the hash.
        mixed = np.full(len(h) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ h[i:len(h) - size + 1 + i]) * FACTOR
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def _blocks(content: bytes) -> Iterator[bytes]:
    """``content`` cut at spaces into blocks of about ``BLOCK_BYTES``, to bound memory."""
    start = 0
    while len(content) - start > BLOCK_BYTES:
        end = content.find(b" ", start + BLOCK_BYTES)
        if end < 0:
            break
        yield content[start:end]
        start = end
    yield content[start:]


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur, in counters that several shingles share."""

    def count(batches):
        shingles, total = Shingler(words), np.zeros(SKETCH_SIZE, dtype=np.uint32)
        for batch in batches:
            found = [shingles(t) for t in batch.column("text").to_pylist()]
            if found:
                at = np.concatenate(found) % np.uint64(SKETCH_SIZE)
                total += np.bincount(at.astype(np.int64), minlength=SKETCH_SIZE).astype(np.uint32)
        if total.any():
            counts = [part.tobytes() for part in np.split(total, SKETCH_SLICES)]
            yield pa.RecordBatch.from_pydict({"slice": list(range(SKETCH_SLICES)), "counts": counts})

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(counts, dtype=np.uint32)
                totals[i] = totals[i] + part if i in totals else part
        yield pa.RecordBatch.from_pydict({"slice": list(totals), "counts": [t.tobytes() for t in totals.values()]},
                                         pa.schema([("slice", pa.int64()), ("counts", pa.binary())]))

    kind = "slice long, counts binary"
    total = np.zeros((SKETCH_SLICES, SKETCH_SIZE // SKETCH_SLICES), dtype=np.uint32)
    for row in (docs.select("text").mapInArrow(count, kind).repartition("slice")
                .mapInArrow(add, kind).toLocalIterator()):
        total[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    return total.ravel()


def index_keys(shingles: np.ndarray, counts: np.ndarray, frequent: float,
               least: float) -> tuple[np.ndarray, int]:
    """The keys of a set that are indexed, in order, and how many are single shingles."""
    n, lacking = len(shingles), (1 - least) * len(shingles)
    order = np.lexsort((shingles, counts))
    ordered = shingles[order]
    rare = int(np.searchsorted(counts[order], frequent, side="right"))
    singles = ordered[:min(rare, math.floor(lacking + 1e-9) + 1)]
    if len(singles) > lacking:
        return singles, len(singles)
    often = ordered[rare:]
    pairs = math.ceil(2 * (lacking - rare)) + 2
    chained = (often[:-1] * FACTOR ^ often[1:])[:pairs] * FACTOR
    return np.concatenate([singles, chained]), rare


def parity_sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, whether their number is odd.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def _index(docs: DataFrame, words: int, least: float) -> DataFrame:
    """One row per document: set size, set checksum, indexed keys and parity sketches."""
    frequencies = _frequencies(docs, words)
    # Counters are shared, so what they hold on average says nothing of a shingle.
    frequent = FREQUENT + 2 * float(frequencies.mean())
    shipped = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches):
        shingles, counts = Shingler(words), shipped.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles(text)
                keys, rare = index_keys(found, counts[(found % np.uint64(SKETCH_SIZE)).astype(np.int64)],
                                        frequent, least)
                wide = parity_sketch(found, 1 << len(found).bit_length()) if len(found) > PARITY_BITS else []
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), rare,
                             keys.view(np.int64), parity_sketch(found, PARITY_BITS), wide))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                [pa.array([], t) for t in kinds], names=["doc_id", "n", "key", "rare", "keys", "parity", "wide_parity"])

    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), longs, longs, longs]
    return stored(docs.select("doc_id", "text").mapInArrow(describe, SETS), "shingle-keys")


def _with_candidates(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and a few more.

    The filter has a fixed size, so it can be sent to all tasks.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS, dtype=bool)
    for row in ids.select(place.alias("bit")).distinct().toLocalIterator():
        bits[row["bit"]] = True
    shipped = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def possible(at):
        import pandas as pd

        return pd.Series(shipped.value[at.to_numpy()])

    return docs.select(F.col("doc_id").alias("id"), "text").where(
        F.col("id").isNotNull() & possible(place))


def _verified(pairs: DataFrame, docs: DataFrame, words: int, least: float) -> DataFrame:
    """The pairs ``leader``, ``id`` whose full sets are similar enough.

    Texts travel to their leader; a leader with many goes to several places.
    """
    pairs = stored(pairs, "candidate-pairs")
    spread = pairs.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("groups"))
    members = pairs.join(spread, "leader").select(
        "id", "leader", F.pmod(F.xxhash64("id"), F.col("groups")).alias("part"), F.lit(1).alias("role"))
    leaders = spread.select(F.col("leader").alias("id"), "leader", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"), F.lit(0).alias("role"))
    places = stored(members.unionByName(leaders), "candidate-places")

    def compare(batches):
        """Rows come sorted: every leader, then the texts to compare with it."""
        shingles, leader, own = Shingler(words), None, None
        for batch in batches:
            good = []
            for i, at, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles(text)
                if role == 0:
                    leader, own = (at, part), found
                elif leader == (at, part):
                    shared = len(np.intersect1d(own, found, assume_unique=True))
                    if 100 * shared >= round(100 * least) * (len(own) + len(found) - shared):
                        good.append((at, i))
            yield pa.RecordBatch.from_arrays([pa.array([g[k] for g in good], pa.int64()) for k in (0, 1)],
                                             names=["leader", "id"])

    texts = _with_candidates(docs, places.select("id")).join(places, "id")
    return stored(texts.select("id", "leader", "part", "role", "text").repartition("leader", "part")
                  .sortWithinPartitions("leader", "part", "role")
                  .mapInArrow(compare, "leader long, id long"), "similar-pairs")


def _most_differing(x: str, y: str, least: float) -> Column:
    """In how many shingles sets of the similarity ``least`` can differ."""
    return (1 - least) / (1 + least) * (F.col(f"{x}.n") + F.col(f"{y}.n")) + 1e-6


def _differ_little(x: str, y: str, least: float) -> Column:
    """Whether sizes and fixed parity sketches of ``x`` and ``y`` allow the similarity ``least``."""
    bits = reduce(Column.__add__, (F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i]))
                                   for i in range(PARITY_BITS // 64)))
    most = _most_differing(x, y, least)
    return (F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")) <= most) & (bits <= most)


def _differ_little_widely(x: str, y: str, least: float) -> Column:
    """The same by the wide sketches, where both sets have one.

    Sets of like size have sketches of equal length, or one of twice the other's,
    whose halves then add up to the shorter length.
    """
    a, b = F.col(f"{x}.wide_parity"), F.col(f"{y}.wide_parity")
    length = F.least(F.size(a), F.size(b))

    def folded(sketch: Column, i: Column) -> Column:
        return F.get(sketch, i).bitwiseXOR(F.coalesce(F.get(sketch, i + length), F.lit(0)))

    bits = F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda total, i:
                       total + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i))))
    return F.when(length > 0, bits <= _most_differing(x, y, least)).otherwise(True)


def _plausible(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs ``leader``, ``id`` that the sketches don't rule out."""
    return (pairs.join(sketches.alias("x"), F.col("leader") == F.col("x.id"))
            .join(sketches.alias("y"), F.col("other") == F.col("y.id"))
            .where(_differ_little("x", "y", least)).where(_differ_little_widely("x", "y", least))
            .select("leader", F.col("other").alias("id")))


def link_texts(docs: DataFrame, words: int, least: float) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``least`` (0.8 or more, in hundredths) is the Jaccard similarity that links
    two texts; ``component_id`` is the smallest id reachable by links. Ids must
    not repeat among texts that differ; rows without an id link with nothing.
    """
    if not 0.8 <= least <= 1:
        raise ValueError("the index holds enough keys for similarities of 0.8 to 1 only")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = _index(docs, words, least)
    usable = rows.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    classes = stored(usable.groupBy("key").agg(F.min("doc_id").alias("id")), "equal-sets")
    one_each = usable.join(classes, (usable["doc_id"] == classes["id"]) & (usable["key"] == classes["key"])
                           ).drop("doc_id", "key")
    sketches = stored(one_each.select("id", "n", "rare", "parity", "wide_parity"), "parity-sketches")
    by_place = Window.partitionBy("key").orderBy("place", "id")
    entries = stored(one_each.select("id", "keys", F.posexplode("keys").alias("place", "key"))
                     .select("id", "key", "place", F.get("keys", F.col("place") - 1).alias("before"))
                     .withColumn("leader", F.first("id").over(by_place))
                     .withColumn("next", F.lead("id").over(by_place))
                     .where((F.col("id") != F.col("leader")) | F.col("next").isNotNull()).drop("next"),
                     "shared-entries")
    stars = entries.where("id <> leader").select("leader", F.col("id").alias("other")).distinct()
    near_leaders = _verified(_plausible(stars, sketches, least), docs, words, least)
    groups = stored(components(near_leaders), "leader-groups")

    placed = (entries.join(groups, "id", "left")
              .withColumn("component", F.coalesce("component_id", "id")))
    mixed = stored(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("key"), "mixed-keys")
    open_entries = stored(placed.join(mixed, "key").join(sketches, "id")
                          .select("id", "n", "key", "before", "component", "parity",
                                  F.least("place", "rare").alias("singles"),
                                  F.greatest(F.col("place") - F.col("rare"), F.lit(0)).alias("pairs")),
                          "open-entries")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    first_shared = (F.col("x.before").isNull() | F.col("y.before").isNull()
                    | (F.col("x.before") != F.col("y.before")))
    differing = (F.col("x.singles") + F.col("y.singles")
                 + F.greatest("x.pairs", "y.pairs") / 2)
    near = differing <= _most_differing("x", "y", least)
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
                  & (F.col("x.component") != F.col("y.component")) & first_shared & near
                  & _differ_little("x", "y", least)).select(
        F.col("x.id").alias("leader"), F.col("y.id").alias("other")).distinct()
    links = near_leaders.unionByName(_verified(_plausible(rest, sketches, least), docs, words, least))
    linked = classes.join(components(links), "id", "left").select(
        "key", F.coalesce("component_id", "id").alias("component_id"))
    return rows.select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key")).join(
        stored(linked, "linked-sets"), "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return link_texts(read_table(spark, folder, "documents"), words=4, least=0.85)


def keep_one_each(docs: DataFrame, words: int, least: float) -> DataFrame:
    """The rows of ``docs`` without near copies of a row with a smaller id.

    Rows without an id are kept. Of equal texts that repeat an id, one is kept; different
    texts under one id all stay or go together.
    """
    groups = link_texts(docs, words, least)
    kept = stored(groups.where(F.col("doc_id") == F.col("component_id"))
                  .select(F.col("doc_id").alias("_id")).distinct(), "kept-ids")
    with_id = docs.where(F.col("doc_id").isNotNull())
    one_each = with_id.join(kept, with_id["doc_id"] == kept["_id"], "left_semi")
    return one_each.dropDuplicates(["doc_id", "text"]).unionByName(docs.where(F.col("doc_id").isNull()))
