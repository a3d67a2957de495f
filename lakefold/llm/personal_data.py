"""Finding personal data, and the terms that give it away.

Patterns find email and IP addresses, card and phone numbers. Masking these is
not enough where other words point to them: a term that in the whole corpus
occurs almost only near one protected value reveals that value. How much it
reveals is their pointwise mutual information, as a share of the value's own
information content. Terms above a threshold are marked wherever they occur.

Null texts count as empty. Rows that repeat get the same places again.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm import spans
from lakefold.llm.tables import read_table, stored

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]|"

NEAR_WORDS = 5          # words on each side of a value that count as near it
LEAST_CONTEXTS = 3      # different surroundings in which a term must meet the value
DISCLOSURE = 0.9        # share of the value's information that a term may reveal
WORDS_AT_ONCE = 1_000_000   # different words that a task remembers
FILTER_BITS = 1 << 20   # size of the filter that finds possible terms in a text


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> list[spans.Span]:
    """From every @, back over the name and on over the domain: linear in the text."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    return found


def pattern_spans(text: str) -> list[spans.Span]:
    """What the patterns find, kind by kind from the left, without overlaps in a kind."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans.in_order(found, KINDS)


def _term(word: str) -> str:
    return word.strip(EDGES).lower()


def _near(text: str, known: list[spans.Span]) -> list[dict]:
    """The terms around every protected value, with a checksum of these surroundings.

    Words that belong to a protected value themselves are no terms.
    """
    rows = []
    starts, reach = [s[1] for s in known], list(accumulate((s[2] for s in known), max))

    def words(low: int, high: int) -> list[tuple[str, bool]]:
        return [(m[0], (i := bisect_left(starts, low + m.end())) == 0 or reach[i - 1] <= low + m.start())
                for m in WORD.finditer(text[low:high])]

    def nearest(edge: int, step: int, size: int = 100) -> list[tuple[str, bool]]:
        """Whole words before or after a place, in a window that grows until it holds enough."""
        far = min(max(edge + step * size, 0), len(text))
        found = words(*sorted((edge, far)))[::step]
        if far in (0, len(text)):
            return found[:NEAR_WORDS]
        # The last one may be cut.
        return found[:NEAR_WORDS] if len(found) > NEAR_WORDS else nearest(edge, step, 4 * size)

    for kind, start, end in known:
        around = nearest(start, -1)[::-1] + nearest(end, 1)
        terms = {_term(word) for word, free in around if free} - {""}
        value = re.sub(r"[ ()-]", "", text[start:end]).lower()
        context = xxhash.xxh3_64_intdigest(" ".join(word for word, _ in around)) >> 1
        rows += [{"value": f"{kind} {value}", "term": t, "context": context} for t in sorted(terms)]
    return rows


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, a checksum of the text, the patterns' spans, and the terms near them."""
    near = pa.list_(pa.struct([("value", pa.string()), ("term", pa.string()), ("context", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()), ("patterns", pa.string()),
                        ("near", near)])

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                known = pattern_spans(text)
                rows.append({"doc_id": doc_id, "text_key": xxhash.xxh3_128_digest(text),
                             "patterns": spans.written(known), "near": _near(text, known)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return stored(docs.mapInArrow(scan, "doc_id long, text_key binary, patterns string, near array<"
                                        "struct<value:string,term:string,context:long>>"), "personal-data")


def _possible(terms: DataFrame):
    """Whether words may be terms of a table, by a filter of fixed size."""
    bits = {r[0] for r in terms.select((F.crc32("term") % FILTER_BITS).alias("bit")).distinct().collect()}
    return terms.sparkSession.sparkContext.broadcast(bits)


def _term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many rows each ``term`` of a table occurs, counted within the tasks first."""
    shipped = _possible(terms)

    def count(batches):
        counts: Counter[str] = Counter()
        known: dict[str, str | None] = {}

        def counted():
            return pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())},
                                              pa.schema([("term", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = set()
                for word in set(text.split()):
                    if word not in known:
                        term = _term(word)
                        known[word] = term if zlib.crc32(term.encode()) % FILTER_BITS in shipped.value else None
                    found.add(known[word])
                counts.update(found)
            if len(known) > WORDS_AT_ONCE:
                del counts[None]
                yield counted()
                known.clear()
                counts.clear()
        del counts[None]
        yield counted()

    counts = texts.select("text").mapInArrow(count, "term string, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("with_term")).join(terms, "term", "left_semi")


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the ``term``s of a table occur: ``doc_id``, ``text_key``, ``term``, ``places``."""
    shipped = _possible(terms)
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()), ("term", pa.string()),
                        ("places", pa.list_(pa.string()))])

    def search(batches):
        possible, seen = shipped.value, {}
        for batch in batches if possible else ():
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                hits = set()
                for word in set(text.split()):
                    if word not in seen:
                        if len(seen) > WORDS_AT_ONCE:
                            seen.clear()
                        seen[word] = zlib.crc32(_term(word).encode()) % FILTER_BITS in possible
                    if seen[word]:
                        hits.add(word)
                places: dict[str, list[str]] = {}
                for m in WORD.finditer(text) if hits else ():
                    if m[0] in hits and (core := m[0].strip(EDGES)):
                        start = m.start() + m[0].index(core)
                        places.setdefault(_term(m[0]), []).append(f"term:{start}:{start + len(core)}")
                key = xxhash.xxh3_128_digest(text) if places else b""
                rows += [{"doc_id": doc_id, "text_key": key, "term": t, "places": p}
                         for t, p in places.items()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = docs.mapInArrow(search, "doc_id long, text_key binary, term string, places array<string>")
    return found.join(terms, "term", "left_semi")


def _found(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``patterns`` and ``all`` for every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = _scan(texts)
    near = rows.select("doc_id", F.explode("near").alias("near")).select("doc_id", "near.*")
    values = near.groupBy("value").agg(F.count_distinct("doc_id").alias("with_value"))
    pairs = stored(near.groupBy("value", "term").agg(
        F.count_distinct("doc_id").alias("together"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS).join(values, "value"), "term-values")
    counts = _term_counts(texts, pairs.select("term").distinct())
    n = F.lit(float(max(rows.count(), 2)))
    information = F.log(n / F.col("with_value"))
    revealed = F.log(F.col("together") * n / (F.col("with_value") * F.col("with_term")))
    revealing = stored(pairs.join(counts, "term").where(
        (information > 0) & (revealed >= DISCLOSURE * information)).select("term").distinct(), "revealing-terms")
    extra = (_occurrences(texts, revealing).distinct().groupBy("doc_id", "text_key")
             .agg(F.array_join(F.flatten(F.collect_list("places")), ",").alias("terms")))

    @F.pandas_udf("string")
    def merged(patterns, terms):
        import pandas as pd

        out = []
        for known, more in zip(patterns, terms):
            base = spans.read(known)
            out.append(known if not more else spans.written(spans.in_order(
                base + [s for s in spans.read(more) if not spans.overlaps(s, base)], KINDS)))
        return pd.Series(out, dtype=object)

    a, b = rows.alias("a"), stored(extra, "term-places").alias("b")
    joined = a.join(b, F.expr("a.doc_id <=> b.doc_id and a.text_key = b.text_key"), "left")
    return joined.select("a.doc_id", "a.text_key", "patterns", merged("patterns", "terms").alias("all"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``patterns`` and ``all``: spans as text, for every row of ``docs``."""
    return _found(docs).drop("text_key")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced by their kind.

    A column ``n_chars`` is brought in line with the new text.
    """
    import pandas as pd

    @F.pandas_udf("binary")
    def key(texts):
        return pd.Series([xxhash.xxh3_128_digest(t or "") for t in texts], dtype=object)

    @F.pandas_udf("string")
    def mask(texts, found):
        return pd.Series([t if t is None or not s else spans.masked(t, spans.read(s))
                          for t, s in zip(texts, found)], dtype=object)

    found = _found(docs).where(F.col("all") != "").dropDuplicates(["doc_id", "text_key"]).alias("f")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       key("text").alias("key"))
    out = rows.join(found, F.expr("id <=> f.doc_id and key = f.text_key"), "left").select(
        "row", mask("row.text", "all").alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by pattern, and all places."""
    rows = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.regexp_count("patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return rows.select("doc_id", *counts, F.sha2("patterns", 256).alias("base_sha256"),
                       F.col("all").alias("spans"))
