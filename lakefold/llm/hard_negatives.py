"""Hard negatives for contrastive training: rows of other labels that resemble an anchor.

An anchor's positives are the rows of its own label with the highest inner products.
For each of them, the negatives are the rows of other labels that come closest to the
anchor while their scores stay within a band below the positive's score; those above
the band may be mislabelled, those below it are too easy.

All anchors are compared with all rows. The rows are dealt into parts of bounded size;
each task packs one part (see ``packed_products``), and the anchors stream past it.
From every part only the best few rows of each anchor go on, and those are compared
again. Two passes are needed, since negatives depend on the final positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.packed_products import PackedVectors
from lakefold.llm.tables import read_table, stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's score.
BAND = (30, 90)
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
#: A part holds about this many components, unless the cluster has more tasks than parts.
PART_VALUES = 1 << 23
SCORES_AT_ONCE = 1 << 22
LONG = np.iinfo(np.int64)


class Part:
    """Some of the rows, in the order of their ids, and keys that rank them for an anchor."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.ids = rows.column("id").to_numpy()
        order = np.argsort(self.ids)
        self.ids, self.labels = self.ids[order], rows.column("label").to_numpy()[order]
        self.vectors = PackedVectors(np.concatenate([_numbers(b) for b in batches])[order])

    def keys(self, anchors: np.ndarray) -> np.ndarray:
        """One integer per anchor and row: higher for a higher score, then for a smaller id."""
        return self.vectors.products(anchors) * len(self.ids) + np.arange(len(self.ids))[::-1]

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, cut to the range of a long."""
        places = len(self.ids) - 1 - (keys % len(self.ids)).astype(np.int64)
        return self.ids[places], np.clip(keys // len(self.ids), LONG.min, LONG.max).astype(np.int64)


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(batch.num_rows, -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Stretches of rows that have the same ``size`` and ``anchor``."""
    for batch in batches:
        size, anchor = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("size", "anchor"))
        cuts = np.flatnonzero((size[1:] != size[:-1]) | (anchor[1:] != anchor[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield int(size[start]), bool(anchor[start]), batch.slice(start, end - start)


def _compare(rows: DataFrame, anchors: DataFrame, parts: int, schema: str,
             choose: Callable[[Part, dict, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """What ``choose`` picks for each anchor from every part of the rows, given their keys."""
    names = [item.split()[0] for item in schema.split(", ")]
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                        F.lit(False).alias("anchor"), "*")
    copies = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                            F.lit(True).alias("anchor"), "*")
    both = (dealt.unionByName(copies, allowMissingColumns=True).withColumn("size", F.size("vector"))
            .repartitionById(parts, F.col("part")).sortWithinPartitions("size", "anchor"))

    def compare(batches):
        waiting, part, of = [], None, None
        for size, is_anchor, run in _runs(batches):
            if size != of:
                waiting, part, of = [], None, size
            if not is_anchor:
                waiting.append(run)
                continue
            if part is None and waiting:
                part, waiting = Part(waiting), []
            if part is None:
                continue
            step = max(1, SCORES_AT_ONCE // len(part.ids))
            for block in (run.slice(i, step) for i in range(0, run.num_rows, step)):
                found = [picked for anchor, keys in zip(block.drop_columns(["vector"]).to_pylist(),
                                                        part.keys(_numbers(block)))
                         for picked in choose(part, anchor, keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[i] for f in found] or [[]]), pa.int64())
                     for i in range(len(names))], names=names)

    return both.mapInArrow(compare, schema)


def _best(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND) -> DataFrame:
    """The ranked negatives of every anchor and positive, with their scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` names some of
    their ids in ``vec_id``. Rows with a null id, label or vector, or a component that
    is null or not finite, take no part. Of rows that repeat an id, one counts, the one
    with the smallest label and vector. Vectors are compared with those of their own
    length. Of equal scores, the smaller id comes first.
    """
    low, high = band
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double") * SCALE) < float("inf"))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
                  .groupBy(F.col("vec_id").cast("long").alias("id"))
                  .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                                      F.col("embedding").alias("vector"))).alias("row"))
                  .select("id", "row.*"), "labelled-vectors")
    chosen = stored(rows.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id"),
                    "anchors")
    values = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(values / PART_VALUES))

    def nearest(part, anchor, keys):
        keys = keys[(part.labels == anchor["label"]) & (part.ids != anchor["id"])]
        if len(keys) > positives:
            keys = np.partition(keys, len(keys) - positives)[-positives:]
        ids, scores = part.read(keys)
        yield np.full(len(ids), anchor["id"]), ids, scores

    def within_band(part, anchor, keys):
        keys = np.sort(keys[part.labels != anchor["label"]])
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            # The lowest key of the first score in the band, and of the first above it.
            ends = np.searchsorted(keys, np.array(
                [-(-low * score // 100) * len(part.ids), (high * score // 100 + 1) * len(part.ids)], keys.dtype))
            ids, scores = part.read(keys[max(ends[0], ends[1] - negatives):ends[1]])
            yield tuple(np.full(len(ids), x) for x in (anchor["id"], positive["positive_id"], score)) + (ids, scores)

    near = _best(_compare(rows, chosen, parts, "anchor_id long, positive_id long, positive_score long", nearest),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    paired = stored(chosen.join(near.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
        F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    return _best(_compare(rows, paired, parts, "anchor_id long, positive_id long, positive_score long, "
                                               "negative_id long, negative_score long", within_band),
                 ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh is first given a wrong label."""
    vectors = read_table(spark, folder, "embeddings").withColumn("label", F.when(
        F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return mine_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0)).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
