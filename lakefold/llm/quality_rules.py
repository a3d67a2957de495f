"""Rule-based quality filtering with thresholds learned per language and source.

Fixed cutoffs suit one kind of text. Here every measure of a document is
compared with its own group: mergeable quantile sketches give each source's
median and spread, and documents far above the median are rejected. The sketches
of a language merged together give limits of their own, which count as much as
GROUP_ROWS documents: the fewer a group has, the more they decide. Everything is
built-in DataFrame functions.

A null text has no words. Null languages and sources form groups of their own.
Texts under 50 words, and texts that mostly repeat themselves, always fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.tables import read_table, stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "[#*$%&|<>]"
SPACES = "[ \\t-\\r]+"
LEAST_WORDS = 50

# Measures per word (or line), with the least spread that a group is taken to have.
MEASURES = {
    "symbols": ("_q.n_symbols / _q.n_words", 0.03),
    "word_length": ("_q.word_chars / _q.n_words", 0.25),
    "repeats": ("_q.n_repeat_words / _q.n_words", 0.08),
    "dup_lines": ("_q.n_dup_lines / _q.n_lines", 0.08),
}
SPREADS = 6.0
GROUP_ROWS = 200


def _pairs(values: Column, other: Column) -> Column:
    """Neighbours: each array element with the one that follows it in ``other``."""
    return F.slice(F.arrays_zip(values.alias("a"), other.alias("b")), F.lit(1),
                   F.greatest(F.size(values) - 1, F.lit(0)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_q`` of counts over the whole text.

    A word is a run of characters other than ASCII white space. Repeated words
    are those inside any three-word window that the text has twice or more;
    windows are compared by 64-bit hash. Each array is built in a step of its
    own, so that it is computed once per document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = docs.withColumn("_words", F.array_remove(F.split(text, SPACES), ""))
    n = F.size("_words")
    steps = steps.withColumn("_next", F.slice("_words", F.lit(2), n)).withColumn(
        "_grams", F.when(n < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.slice(F.arrays_zip(F.col("_words").alias("a"), F.col("_next").alias("b"),
                                 F.slice("_words", F.lit(3), n).alias("c")), F.lit(1), n - 2),
            lambda w: F.xxhash64(w["a"], w["b"], w["c"]))))
    steps = steps.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.arrays_zip(F.col("_grams").alias("g"),
                                  F.sequence(F.lit(1), F.size("_grams")).alias("i")))))
    after = F.slice("_sorted", F.lit(2), F.size("_sorted"))
    equal = F.filter(_pairs(F.col("_sorted"), after), lambda p: p["a"]["g"] == p["b"]["g"])
    places = F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(
        *(p[side]["i"] + k for side in ("a", "b") for k in range(3))))))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    steps = steps.withColumn("_lines", lines).withColumn("_q", F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_sorted").isNull(), 0).otherwise(F.size(places)).cast("long")
        .alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines")))
    return steps.drop("_words", "_next", "_grams", "_sorted", "_lines")


def failed() -> Column:
    """Whether a measured document fails whatever its group is like."""
    return ((F.col("_q.n_words") < LEAST_WORDS)
            | (100 * F.col("_q.n_repeat_words") > 50 * F.col("_q.n_words")))


def _limits(sketches: DataFrame) -> DataFrame:
    """Replace each sketch by median + SPREADS x the distance from the 10th percentile."""
    def limit(name: str, least: float) -> Column:
        q = F.kll_sketch_get_quantile_double(F.col(name), F.array(F.lit(0.1), F.lit(0.5)))
        return q[1] + SPREADS * F.greatest(q[1] - q[0], F.lit(least))

    return sketches.withColumn("limits", F.struct(
        *(limit(name, least).alias(name) for name, (_, least) in MEASURES.items()))).drop(*MEASURES)


def thresholds(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Upper limits per (lang, source) of measured documents, a row per group.

    Sketches are random, so the limits are stored: every later task reads the
    same ones.
    """
    per_source = docs.where(~failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _) in MEASURES.items()))
    per_source = stored(per_source, "quality-sketches")
    per_lang = _limits(per_source.groupBy("lang").agg(
        *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)))
    own, shared = _limits(per_source).alias("own"), per_lang.alias("shared")
    return stored(own.join(shared, F.expr("own.lang <=> shared.lang")).select(
        F.col("own.lang").alias("_lang"), F.col("own.source").alias("_source"),
        F.struct(*(((F.col("own.n") * F.col(f"own.limits.{name}") + group_rows * F.col(f"shared.limits.{name}"))
                    / (F.col("own.n") + group_rows)).alias(name) for name in MEASURES)).alias("_limits")),
        "quality-limits")


def judged(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Measured documents with ``_kept``: not failed, and within its group's limits."""
    limits = thresholds(docs, group_rows)
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within &= F.expr(value) <= F.col(f"_limits.{name}")
    joined = docs.join(limits, docs["lang"].eqNullSafe(limits["_lang"])
                       & docs["source"].eqNullSafe(limits["_source"]), "left")
    return joined.withColumn("_kept", F.when(failed(), False).otherwise(
        F.coalesce(within, F.lit(True)))).drop("_lang", "_source", "_limits")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``, any others) that pass the rules."""
    used = ["text", "lang", "source"]
    # Other columns go by numbers meanwhile, so that no name can clash.
    names = {c: c if c in used else f"column_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    kept = judged(stored(measured(plain), "quality-measures")).where("_kept")
    return kept.select(*(F.col(name).alias(c) for c, name in names.items()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed-rule result and final verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judged(stored(measured(docs).drop("text"), "quality-measures")).select(
        "doc_id", *(F.col(f"_q.{name}").alias(name) for name in COUNTS),
        failed().alias("base_failed"), F.col("_kept").alias("kept"))
