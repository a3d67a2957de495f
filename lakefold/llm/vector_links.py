"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine c have the squared distance 2 - 2c. After a common
rotation the coordinates are split into blocks; whatever the vectors are, in at
least one block their squared distance is at most that block's share of the
whole. So each block is joined on its own, within that short range, and the
pairs found are verified exactly. A pair within range in several blocks counts
in the first of them only.

The vectors are packed into parts of bounded size, and every task joins two
parts. They are read from the shared folder where they are needed, so what is
written stays in proportion to the table. For the range join of a block, one part
is halved again and again, each time on another coordinate, and every half goes on
only with those vectors of the other part that are still within range of it.
Equal vectors are joined once, with their number.
Vectors that are null, zero, or hold null or non-finite components link with
nothing; rows with a null id link with nothing either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lakefold.llm.components import components
from lakefold.llm.tables import arrow_batches, read_table, stored

BLOCKS = 4
STRIP_ROWS = 16_384     # vectors in a part
CELL_ROWS = 256         # a part is halved until no more are left
DISTANCES_AT_ONCE = 4_000_000
PAIRS_AT_ONCE = 100_000
LEAST_COSINE = 0.95
#: Rounding differs between ways to compute a distance; pairs this near the limit are verified.
SLACK = 1e-9
#: The same for distances in single precision.
SINGLE_SLACK = 1e-5


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def block_edges(size: int, blocks: int) -> np.ndarray:
    return np.linspace(0, size, min(blocks, size) + 1).astype(int)


def block_distances(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Squared distances of rows of ``x`` and ``y``, one column for each block."""
    return np.add.reduceat((x - y) ** 2, edges[:-1], axis=1)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index connected to each of ``n`` nodes by the links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def cells(part: np.ndarray, home: np.ndarray, others: np.ndarray, spare: np.ndarray,
          axis: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows at home in small groups, each with all the others that may be in range of it.

    ``spare`` is what is left of each other row's squared range after the coordinates
    before ``axis``.
    """
    if len(home) <= CELL_ROWS or axis == part.shape[1]:
        yield home, others
        return
    x, middle = part[others, axis], len(home) // 2
    order = np.argpartition(part[home, axis], middle)
    for half in (home[order[:middle]], home[order[middle:]]):
        left = spare - (x - np.clip(x, part[half, axis].min(), part[half, axis].max())) ** 2
        within = left >= 0
        if within.any():
            yield from cells(part, half, others[within], left[within], axis + 1)


def near_pairs(part: np.ndarray, home: np.ndarray, others: np.ndarray,
               limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of another row and one at home whose squared distance may be within ``limit``."""
    squares, ones = (part ** 2).sum(axis=1)[:, None], np.ones((len(part), 1))
    # The product of these two is the squared distance.
    x = np.hstack([part, squares, ones]).astype(np.float32)
    y = np.hstack([-2 * part, ones, squares]).astype(np.float32)
    found, waiting = [], 0
    for cell, rows in cells(part, home, others, np.full(len(others), limit)):
        step = max(1, DISTANCES_AT_ONCE // len(cell))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            i, j = np.divmod(np.flatnonzero(x[some] @ y[cell].T <= limit + SINGLE_SLACK), len(cell))
            found.append((some[i], cell[j]))
            waiting += len(i)
            if waiting >= PAIRS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*found)))
                found, waiting = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*found)))


def links_in_strip(ids, counts, vectors, home, across, block, edges, least_cosine):
    """Links among the vectors at home or, if ``across``, from the others to them.

    Returns, for each vector with links here, its id, the number of rows it
    links with, and the smallest id that its links reach.
    """
    budget = (2 - 2 * least_cosine) * np.diff(edges) / edges[-1] + SLACK
    order = np.argsort(ids, kind="stable")
    ids, counts, vectors, home = ids[order], counts[order], vectors[order], home[order]
    at_home = np.flatnonzero(home)
    others = np.flatnonzero(~home) if across else at_home
    n_links, pairs = np.zeros(len(ids), dtype=np.int64), []
    for i, j in near_pairs(vectors[:, edges[block]:edges[block + 1]], at_home, others, budget[block]):
        if not across:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[start:start + PAIRS_AT_ONCE], j[start:start + PAIRS_AT_ONCE]
            x, y = vectors[a], vectors[b]
            good = np.einsum("ij,ij->i", x, y) >= least_cosine
            good[good] = (block_distances(x[good], y[good], edges) <= budget).argmax(axis=1) == block
            a, b = a[good], b[good]
            if not len(a):
                continue
            n_links += np.bincount(a, counts[b], len(ids)).astype(np.int64)
            n_links += np.bincount(b, counts[a], len(ids)).astype(np.int64)
            # A spanning forest connects what all the links connect.
            root = _roots(a, b, len(ids))
            joined = np.flatnonzero(root != np.arange(len(ids)))
            pairs.append((joined, root[joined]))
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.array([], int),) * 2
    root = _roots(a, b, len(ids))
    linked = np.flatnonzero(n_links)
    return ids[linked], n_links[linked], ids[root[linked]]


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, blocks: int = BLOCKS,
                 strip_rows: int = STRIP_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors of different lengths
    never link. Rows that repeat an id are linked like any other rows.
    """
    spark = vectors.sparkSession
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    numbers = F.col("embedding").cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0), numbers).alias("embedding"))
    # Two hashes, 128 bits, stand for a vector where rows are only told apart.
    key = F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("check")
    names = ["first_id", "copies", "key", "check"]
    distinct = rows.where(F.col("embedding").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select("embedding", *names[:2], *key)

    def pack(batches):
        """Vectors of one length together, up to ``strip_rows`` in a row."""
        waiting: dict[int, pa.Table] = {}

        def packed(size, rows):
            rows = rows.combine_chunks()
            values = rows.column("embedding").combine_chunks().flatten().to_numpy()
            lists = [pa.array([rows.column(name).to_numpy()]) for name in names]
            return pa.RecordBatch.from_arrays([pa.array([size]), *lists, pa.array([values.tobytes()])],
                                              names=["size", *names, "numbers"])

        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in map(int, np.unique(sizes)):
                rows = pa.Table.from_batches([batch.filter(pa.array(sizes == size))])
                rows = pa.concat_tables([waiting[size], rows]) if size in waiting else rows
                while len(rows) >= strip_rows:
                    yield packed(size, rows.slice(0, strip_rows))
                    rows = rows.slice(strip_rows)
                waiting[size] = rows
        for size, rows in waiting.items():
            if len(rows):
                yield packed(size, rows)

    # Few tasks fill their parts; each writes a bounded number of them.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / (16 * strip_rows)))
    parts = stored(distinct.coalesce(tasks).mapInArrow(
        pack, "size long, first_id array<long>, copies array<long>, key array<long>, check array<long>, "
              "numbers binary").withColumn("part", F.monotonically_increasing_id()), "packed-vectors")
    rotations: dict[int, np.ndarray] = {}

    def rotated(numbers: bytes, size: int) -> np.ndarray:
        if size not in rotations:
            rotations[size] = rotation(size)
        x = np.frombuffer(numbers, np.float32 if single else np.float64).reshape(-1, size).astype(np.float64)
        x /= np.abs(x).max(axis=1)[:, None]
        return x / np.linalg.norm(x, axis=1)[:, None] @ rotations[size]

    def link(batches):
        for pair in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            size, across = pair.column("size")[0].as_py(), pair.column("across")[0].as_py()
            sides = ("a", "b") if across else ("a",)
            ids, copies = (np.concatenate([pair.column(f"{side}_{name}").flatten().to_numpy() for side in sides])
                           for name in ("first_id", "copies"))
            x = np.concatenate([rotated(pair.column(f"{side}_numbers")[0].as_py(), size) for side in sides])
            home = np.arange(len(ids)) < len(pair.column("a_first_id").flatten())
            edges = block_edges(size, blocks)
            for block in range(len(edges) - 1):
                found = links_in_strip(ids, copies, x, home, across, block, edges, least_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["id", "links", "root"])

    # Each task reads the parts that it joins; a shuffle would write every part once for each other one.
    pairs = parts.alias("a").join(parts.alias("b").hint("shuffle_replicate_nl"),
                                  F.expr("a.size = b.size AND a.part <= b.part")).select(
        "a.size", F.expr("a.part < b.part").alias("across"),
        *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ab"
          for name in ("first_id", "copies", "numbers")))
    with arrow_batches(spark, 1):
        found = stored(pairs.mapInArrow(link, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root"))
    members = parts.select(F.explode(F.arrays_zip(*names)).alias("_row")).select("_row.*")
    known = (members.join(counts, F.col("first_id") == counts["id"], "left").drop("id")
             .join(groups, F.col("first_id") == groups["id"], "left")
             .select("key", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"),
                     F.coalesce("component_id", "first_id").alias("_component")))
    keyed = rows.select("vec_id", *(F.when(F.col("embedding").isNotNull(), k).alias(name)
                                    for k, name in zip(key, names[2:])))
    return keyed.join(stored(known, "vector-groups"), ["key", "check"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("_component", "vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
