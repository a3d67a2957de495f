"""Naming the language of a text by which language's statistics code it shortest.

For every language of the labelled documents a context tree is trained on a
bounded sample (see ``context_trees``). A text gets the language whose tree needs
the fewest bits for all its bytes; the score is that language's probability if
all were equally likely beforehand. Of equal languages the first by name counts.

Texts that are null or hold no letter are ``und`` with the score 0, and so is
every text if there is nothing to learn from. Only the text decides; a repeated
row gets the same answer again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.context_trees import TreeSet, text_grams
from lakefold.llm.quality_classifier import held_out
from lakefold.llm.tables import read_table

#: About this many documents of each language are learnt from, or all if there are fewer.
TRAINING_DOCUMENTS = 2_000
#: At most this many languages are learnt, those with the most documents.
LANGUAGES = 64
#: All trees together keep at most this many grams, the most frequent of each language.
MODEL_GRAMS = 1 << 20
UNKNOWN = "und"


def fit_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  languages: int = LANGUAGES, model_grams: int = MODEL_GRAMS) -> TreeSet:
    """Trees for the languages in ``lang``, from rows that are not held out.

    The sample is drawn by the hash of the id, so it is the same on every run. Rows without an id, a language or a text teach nothing.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = (usable.groupBy("lang").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(languages).collect())
    if not sizes:
        return TreeSet({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, documents / n)))[F.col("lang")]
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31) < share)

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                for _, grams in text_grams(texts[i] for i in np.flatnonzero(langs == lang)):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                        names=["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (counts.withColumn("place", F.row_number().over(frequent))
            .where(F.col("place") <= model_grams // len(sizes)).drop("place")
            .toArrow().to_pandas())
    return TreeSet({lang: (rows["gram"].to_numpy(), rows["n"].to_numpy())
                    for lang, rows in kept.groupby("lang")})


def name_languages(docs: DataFrame, model: TreeSet) -> DataFrame:
    """``docs`` with a struct ``language`` of ``name`` and ``score``, whatever its other columns."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double")
    def name(texts):
        import pandas as pd

        trees, texts = shipped.value, [t or "" for t in texts]
        rows = [(UNKNOWN, 0.0)] * len(texts)
        lettered = [i for i, t in enumerate(texts) if trees.names and any(map(str.isalpha, t))]
        if lettered:
            bits = trees.text_bits([texts[i] for i in lettered])
            best = bits.argmin(axis=1)
            longer = bits - bits.min(axis=1, keepdims=True)
            for i, b, score in zip(lettered, best, 1 / np.exp2(-longer).sum(axis=1)):
                rows[i] = (trees.names[b], float(score))
        return pd.DataFrame(rows, columns=["name", "score"])

    return docs.withColumn("language", name("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return name_languages(docs.drop("lang"), fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.name").alias("lang_pred"),
        "language.score")
