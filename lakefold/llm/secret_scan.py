"""Finding credentials in text: fixed patterns, and a random field for what they miss.

Three patterns find assignments, access key ids and long hexadecimal strings.
A linear-chain conditional random field then tags tokens as the begin or inside
of a secret, or outside, from their shape, the words around them and the file
they stand in. It learns from what the patterns find in a bounded sample of
documents. Each of those secrets is also taught in other alphabets and without its
surroundings, so that the field recognises forms that the patterns don't cover.

Every word of a text is a token, and all tokens are decoded together. Null texts
count as empty, and have no secrets. Rows that repeat are scanned like any others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm import spans
from lakefold.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, Sequence, fit
from lakefold.llm.tables import read_table, stored

KINDS = ["assign", "access", "hex", "secret"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: About this many documents are used for fitting.
TRAINING_DOCUMENTS = 20_000
#: Of their stretches with a secret, and of those without, at most this many are learnt from.
TRAINING_STRETCHES = 1_500
NEAR = 3                    # tokens on each side of the one that a stretch is about
CODES = 1 << 14             # hashed names of features; neighbouring words have as many for each place
FEATURES = 4 * CODES
CACHED_WORDS = 1 << 18
QUOTES = "\"'`,;()[]{}<>"
WORD = re.compile(r"\S+")


def pattern_spans(text: str) -> list[spans.Span]:
    """What the fixed patterns find, kind by kind from the left, without overlaps in a kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans.in_order(found, KINDS)


def _code(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % CODES


class _Classes(dict):
    """Characters by class: A and a for letters, 0 for digits, others as they are."""

    def __missing__(self, char: int) -> str:
        c = chr(char)
        self[char] = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return self[char]


CLASSES = _Classes()


def _shape(form: str) -> list[int]:
    """Features of a token, given its characters' classes, and of the value that it may assign."""
    core = form.strip(QUOTES)
    value = re.split("[=:]", core)[-1].strip(QUOTES)
    n, digits = max(len(value), 1), value.count("0")
    classes = f"{digits > 0}{'A' in value[1:]}{'a' in value}"
    turns = len(re.findall("0[aA]|[aA]0|aA", value))
    marks = "".join(sorted({c for c in core if c not in "Aa0"}))[:4]
    names = ["bias", f"quoted {form != core}", f"assigns {value != core}", f"marks {marks}", f"classes {classes}",
             f"digits {digits * 5 // n}", f"size {min(n // 4, 10)}", f"turns {min(turns, 4)}",
             f"shape {classes} {min(n // 4, 6)} {value != core}", f"address {'@' in core or '//' in core}"]
    return list(map(_code, names))


def _file(text: str) -> list[int]:
    return [_code(f"file assigns {'=' in text}"), _code(f"file braces {'{' in text}")]


def _word(word: str) -> int:
    return _code(word.strip(QUOTES).lower())


def features(tokens: list[str], file: list[int]) -> Sequence:
    """The features of every token: its shape, the file's own, and the words around it."""
    words = [_word(token) for token in tokens]
    return [[*_shape(token.translate(CLASSES)), *file,
             *(CODES * place + words[i + step] for place, step in ((1, -1), (2, -2), (3, 1))
               if 0 <= i + step < len(tokens))]
            for i, token in enumerate(tokens)]


class WordScores(dict):
    """What is known of each word met so far: the number of its form, and its code as a neighbour."""

    def __init__(self, model: Crf):
        self.model, self.forms, self.by_form = model, {}, np.zeros((1024, 3))

    def __missing__(self, word: str) -> int:
        form = word.translate(CLASSES)
        number = self.forms.get(form)
        if number is None:
            number = self.forms[form] = len(self.forms)
            if number == len(self.by_form):
                self.by_form = np.concatenate([self.by_form, np.zeros_like(self.by_form)])
            self.by_form[number] = self.model.emission[_shape(form)].sum(axis=0)
        self[word] = number * CODES + _word(word)
        return self[word]

    def of(self, tokens: list[str], file: list[int]) -> np.ndarray:
        """Each token's score in every state: the weights of its ``features``, added up."""
        if len(self) > CACHED_WORDS:
            self.clear()
        known = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        weights, words = self.model.emission, known % CODES
        total = self.by_form[known // CODES] + weights[file].sum(axis=0)
        total[1:] += weights[CODES + words[:-1]]
        total[2:] += weights[2 * CODES + words[:-2]]
        total[:-1] += weights[3 * CODES + words[1:]]
        return total


def _varied(token: str, digits: bool) -> str:
    """A made-up secret of about the same form, with letters only unless it may have ``digits``."""
    return "".join(c if not c.isascii() or not c.isalnum() or c.isdigit() and digits
                   else chr((ord(c) * 7 + 5 * i) % 26 + (97 if i % 6 else 65)) for i, c in enumerate(token))[:24]


def _taught(text: str) -> list[tuple[Sequence, list[int]]]:
    """Stretches of tokens with their states: values that the patterns find are secrets.

    There is a stretch around each secret; the text's checksum picks another one, and
    one around a token with digits, marks or many letters. Long numbers match the
    hexadecimal pattern without being secrets. Each secret is also taught in other
    alphabets and lengths, and long ones broken in two.
    """
    known = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    known += [s[1:] for s in pattern_spans(text) if s[0] != "assign" and not text[s[1]:s[2]].isdigit()]
    known.sort()
    places = [m.span() for m in WORD.finditer(text)]
    tokens, file = [text[a:b] for a, b in places], _file(text)
    states, at = [], 0
    for start, end in places:
        while at < len(known) and known[at][1] <= start:
            at += 1
        states.append(BEGIN if at < len(known) and known[at][0] < end else OUTSIDE)
    taught = []

    def teach(i: int, *parts: str) -> None:
        low, high = max(0, i - NEAR), i + NEAR + 1
        taught.append((features([*tokens[low:i], *parts, *tokens[i + 1:high]], file),
                       [*states[low:i + 1], *[INSIDE] * (len(parts) - 1), *states[i + 1:high]]))

    secrets = [i for i, state in enumerate(states) if state]
    odd = [i for i, token in enumerate(tokens)
           if not states[i] and (len(token) >= 16 or not token.strip(QUOTES + ".:!?").isalpha())]
    picked = zlib.crc32(text.encode("utf-8", "surrogatepass"))
    for some in (range(len(tokens)), odd):
        if some:
            teach(some[picked % len(some)], tokens[some[picked % len(some)]])
    for i in secrets:
        mixed, letters = _varied(tokens[i], True), _varied(tokens[i], False)
        for token in (tokens[i], mixed, letters):
            teach(i, token)
        half = len(tokens[i]) // 2
        if half >= 12:
            teach(i, tokens[i][:half], tokens[i][half:])
        assigned = [f"key={value.strip(QUOTES)[:size]}" for value in (mixed, letters) for size in (12, 18, 24)]
        taught += [(features([token], []), [BEGIN]) for token in (mixed, *assigned)]
        for token in assigned:
            teach(i, token)
    return taught


def found_spans(text: str, known: list[spans.Span], scores: WordScores) -> list[spans.Span]:
    """Stretches that the model tags as secret and no pattern has found."""
    tokens = WORD.findall(text)
    states = scores.model.decode(scores.of(tokens, _file(text))) if tokens else []
    if not any(states):
        return []
    found: list[list[int]] = []
    for m, state in zip(WORD.finditer(text), states):
        if state == BEGIN:
            found.append([*m.span()])
        elif state == INSIDE:
            found[-1][1] = m.end()
    trimmed = []
    for start, end in found:
        token = text[start:end]
        start, end = end - len(token.lstrip(QUOTES)), start + len(token.rstrip(QUOTES))
        if start < end and not spans.overlaps(("secret", start, end), known):
            trimmed.append(("secret", start, end))
    return trimmed


def fit_tagger(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
               stretches: int = TRAINING_STRETCHES) -> Crf:
    """Fit on stretches of about ``documents`` documents, drawn by the hashes of their ids."""
    share = documents / max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31) < share)

    def teach(batches):
        schema = pa.schema([("tokens", pa.list_(pa.list_(pa.int64()))), ("states", pa.list_(pa.int64()))])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                taught = _taught(text or "")
                yield pa.RecordBatch.from_pydict(
                    {"tokens": [t[0] for t in taught], "states": [t[1] for t in taught]}, schema)

    taught = stored(sample.select("text").mapInArrow(
        teach, "tokens array<array<long>>, states array<long>").distinct(), "taught-stretches")
    secret = F.array_contains("states", BEGIN)
    rows = [r for kind in (secret, ~secret)
            for r in taught.where(kind).orderBy(F.xxhash64("tokens"), "tokens", "states").limit(stretches).collect()]
    # Stretches with and without secrets take turns, in the same order on every run.
    rows.sort(key=lambda r: zlib.crc32(repr(r["tokens"]).encode()))
    return fit([(r["tokens"], r["states"]) for r in rows], FEATURES)


def _secrets(text: str | None, scores: WordScores) -> tuple[list[spans.Span], list[spans.Span]]:
    """What the patterns find, and that with what the model adds."""
    known = pattern_spans(text or "")
    return known, spans.in_order(known + found_spans(text or "", known, scores), KINDS)


def scan(docs: DataFrame, model: Crf) -> DataFrame:
    """``docs`` with a column ``secrets``: ``patterns`` and ``all``, spans as text."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("patterns string, all string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shipped.value)
        for texts in batches:
            yield pd.DataFrame([tuple(map(spans.written, _secrets(text, scores))) for text in texts],
                               columns=["patterns", "all"])

    return docs.withColumn("secrets", find("text"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind.

    A column ``n_chars`` is brought in line with the new text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs))

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = WordScores(shipped.value)
        for texts in batches:
            found = (_secrets(text, scores)[1] for text in texts)
            yield pd.Series([spans.masked(t, s) if s else t for t, s in zip(texts, found)], dtype=object)

    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = scan(docs, fit_tagger(docs))
    counts = [F.regexp_count("secrets.patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return rows.select("doc_id", *counts, F.sha2("secrets.patterns", 256).alias("base_sha256"),
                       F.col("secrets.all").alias("spans"))
