"""Drawing the documents of a corpus that resemble a target collection.

Word n-grams fall into buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the corpus, and a document's weight is the
mean gain of its n-grams. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to their
importance. The noise comes from the id, so a draw can be repeated.

All numbers are integers, in thousandths. Weights and noise are both bounded, and
so is the number of different scores, whatever the size of the corpus: documents
are ranked by counting them per score, and no score holds many of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.gram_table import intern_grams, text_grams
from lakefold.llm.tables import read_table, stored

BUCKETS = 10_000
LONGEST = 1         # words in an n-gram
LEAST_WORDS = 20    # of a document that can be drawn
PERCENT = 10        # of those documents are drawn
SEED = 2024


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, grams in text_grams(batch.column(0).to_pylist(), longest):
                table = intern_grams(grams, buckets)
                np.add.at(total, table.buckets, table.counts)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 x the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``docs`` with a struct ``importance``: ``n_words``, ``n_features`` and ``weight``."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts):
        import pandas as pd

        words, features, total = np.zeros((3, len(texts)), dtype=np.int64)
        for owner, size, grams in text_grams(texts, longest):
            table = intern_grams(grams, len(gains))
            np.add.at(total, owner, gains[table.buckets][table.slots])
            features += np.bincount(owner, minlength=len(texts))
            words += np.bincount(owner[size == 1], minlength=len(texts))
        return pd.DataFrame({"n_words": words, "n_features": features,
                             "weight": total // np.maximum(features, 1)})

    return docs.withColumn("importance", measure(F.col("text").cast("binary")))


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
         longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts from 1 in the order of the draw and is null for documents not
    drawn. Of equal scores, the smaller id is drawn first. A text that is null or
    has no words has the weight 0. A null id has no score and is never drawn; rows
    that repeat an id are drawn like any others.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8),
                    16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0 ** 32)))
    scored = stored(weigh(docs.select("doc_id", "text"), gains, longest).select(
        "doc_id", "importance.*", (F.col("importance.weight") + noise).alias("score")), "importance")

    enough = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = (scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
              .select(F.col("score").alias("_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                      F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100).alias("drawn"))
              .where("above < drawn"))
    scores = stored(scores, "drawn-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    reached = scored.join(F.broadcast(scores), enough & (F.col("score") == F.col("_score")), "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = reached.where("above is not null").select(
        *columns, F.when(place <= F.col("drawn"), place).alias("rank"))
    return ranked.unionByName(reached.where("above is null").select(
        *columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for resembling the benchmark texts, and its place in the draw."""
    return draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
