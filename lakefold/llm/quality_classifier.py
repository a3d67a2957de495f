"""Scoring documents for quality with boosted trees over their statistics.

The trees are fitted on a bounded sample of labelled documents; a fifth of all
ids, chosen by checksum, is held out and never learnt from. Only the text is
an input of a score. Null texts count as empty and are scored like any other;
equal texts get equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.boosted_trees import BoostedTrees, fit
from lakefold.llm.tables import read_table

#: At most this many labelled documents are used for fitting.
TRAINING_ROWS = 20_000
LEAST_SCORE = 0.3

UPPER = np.arange(ord("A"), ord("Z") + 1)
LOWER = np.arange(ord("a"), ord("z") + 1)
DIGITS = np.arange(ord("0"), ord("9") + 1)
COMMON_MARKS = np.array([ord(c) for c in ".,;:'\"?-()"])
STATISTICS = ["characters", "words", "word_length", "distinct_words", "upper", "digits", "marks",
              "other_marks", "line_length", "distinct_lines", "middle_word"]


def text_statistics(text: str) -> list[float]:
    """The numbers in STATISTICS: sizes as logarithms, the rest as shares or means."""
    words, lines = text.split(), text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    distinct = set(words)
    n, size = max(len(words), 1), max(len(text), 1)
    upper, digits = counts[UPPER].sum(), counts[DIGITS].sum()
    marks = counts[COMMON_MARKS].sum()
    other = counts[33:127].sum() - upper - counts[LOWER].sum() - digits - marks
    first = words.count(words[len(words) // 2]) if words else 0
    return [np.log1p(len(text)), np.log1p(len(words)), (len(text) - n + 1) / n, len(distinct) / n,
            upper / size, digits / size, marks / size, other / size, np.log1p(size / len(lines)),
            len(set(lines)) / len(lines), first / n]


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fifth that fitting must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _statistics(texts: list[str | None]) -> np.ndarray:
    return np.array([text_statistics(t or "") for t in texts]).reshape(-1, len(STATISTICS))


def fit_classifier(docs: DataFrame, labels: DataFrame,
                   training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on documents with a ``quality`` label, at most ``training_rows`` of them.

    The sample takes the ids with the smallest hashes, so it is the same on
    every run. Without usable labels all documents score one half.
    """
    sample = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def measure(batches):
        for batch in batches:
            rows = _statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.float64()), pa.array(list(rows), pa.list_(pa.float64()))],
                names=["quality", "statistics"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("text", "quality").mapInArrow(measure, "quality double, statistics array<double>")
            .toPandas())
    # The order in which tasks finish must not change the model.
    x = np.array(rows["statistics"].tolist()).reshape(-1, len(STATISTICS))
    y = rows["quality"].to_numpy(dtype=float)
    order = np.lexsort([*x.T, y])
    return fit(x[order], y[order])


def _scorer(model: BoostedTrees):
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(_statistics(texts.tolist())))

    return score


def score_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1."""
    return docs.withColumn("score", _scorer(model)("text"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject, whatever their other columns."""
    return docs.where(_scorer(fit_classifier(docs, labels))("text") >= LEAST_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_classifier(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
