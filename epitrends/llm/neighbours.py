"""Approximate nearest neighbours by cosine, through an inverted multi-index.

The halves of a vector are quantised on their own, so ``k`` centroids a half
make ``k * k`` cells.  A query walks the cells in the order of the summed
distances of its halves to the two centroids, kept in a heap, until the cells
hold the wanted share of all vectors; these are compared exactly.  The share
sets recall: vectors without any structure need a large one, clustered ones
reach the same recall with little.  Codebooks are fitted on a bounded sample;
every vector is filed.

Cells of one first-half centroid are kept together, in blocks of bounded size.
A query goes to each such block that it reaches, with the summed distance at
which its walk ended, and there takes the cells within that distance.  Vectors
move once; of the queries there is a copy for each block reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrends.llm.batches import stored

FITTED_ON = 20_000
VECTORS_PER_CELL = 4
MOST_CENTROIDS = 1024
SHARE = 0.45
LEAST_COMPARED = 2000
ROWS_PER_BLOCK = 20_000
WALKS_PER_TASK = 200
SCORES_AT_ONCE = 1_000_000


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no missing or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centroids of ``rows`` by Lloyd's method from evenly spaced first choices."""
    centroids = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        count = np.bincount(nearest, minlength=k)
        centroids[count > 0] = sums[count > 0] / count[count > 0, None]
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in the order of ``first[i] + second[j]``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE,
            least: int = LEAST_COMPARED) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a query is
    never its own neighbour.  Scores are cosines in double precision, ties go to
    the smaller ``vec_id``.  Each query is compared with the vectors of its
    nearest cells, at least ``share`` of all and ``least``.  Vectors
    that are missing, zero, of another than the usual length, or hold missing or
    non-finite components take no part, nor do rows without a ``vec_id``.  Of exactly equal vectors the
    ``k + 1`` smallest ids are enough to answer any query; the rest are left
    aside before they are gathered.
    """
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                        .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).distinct()
                        for df in (vectors, queries))
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = F.size("embedding") == sizes["n"]
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = vectors.where(dimension).withColumn("copy", F.row_number().over(copies)) \
        .where(F.col("copy") <= k + 1).drop("copy")
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ON).toPandas()
    unit = _unit(np.stack(sample["embedding"]))
    centroids = int(min(MOST_CENTROIDS, len(unit), max(1, (sizes["count"] / VECTORS_PER_CELL) ** 0.5)))
    half = max(1, unit.shape[1] // 2)
    books = [fit_codebook(part, centroids) for part in (unit[:, :half], unit[:, half:])]

    filed = stored(_filed(entries, books, half))
    held = np.zeros((centroids, centroids), np.int64)
    for row in filed.groupBy("first", "second").count().toLocalIterator():  # a row per cell at most
        held[row["first"], row["second"]] = row["count"]
    queries = queries.where(dimension)
    tasks = max(1, -(-queries.count() // WALKS_PER_TASK))
    probes = _probes(queries.repartition(tasks), books, half, held, max(k + 1, least, share * held.sum()))
    return _reranked(filed, probes, books, half, held, k)


def _filed(entries: DataFrame, books: list[np.ndarray], half: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["embedding"]))
                first, second = (_distances(p, b).argmin(1) for p, b in zip((unit[:, :half], unit[:, half:]), books))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first), pa.array(second), batch["vec_id"], batch["embedding"]],
                    names=["first", "second", "vec_id", "embedding"])

    return entries.mapInArrow(run, "first long, second long, vec_id long, embedding array<double>")


def _probes(queries: DataFrame, books: list[np.ndarray], half: int, held: np.ndarray, wanted: float) -> DataFrame:
    """A row for every query and first-half centroid that it reaches, with the distance where its walk ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch["embedding"]))
            firsts, seconds = _distances(unit[:, :half], books[0]), _distances(unit[:, half:], books[1])
            reach = np.array([_walk(a, b, held, wanted) for a, b in zip(firsts, seconds)])
            rows, centroid = np.nonzero(firsts + seconds.min(1)[:, None] <= reach[:, None])
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(centroid), batch["vec_id"].take(take), batch["embedding"].take(take), pa.array(reach[rows])],
                names=["first", "vec_id", "embedding", "reach"])

    return queries.mapInArrow(run, "first long, vec_id long, embedding array<double>, reach double")


def _walk(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> float:
    """The summed distance of the cell with which ``wanted`` vectors are reached."""
    seen, i, j = 0, 0, 0
    for i, j in cells_by_distance(first, second):
        seen += held[i, j]
        if seen >= wanted:
            break
    return float(first[i] + second[j]) + 1e-9


def _reranked(filed: DataFrame, probes: DataFrame, books: list[np.ndarray], half: int, held: np.ndarray, k: int) -> DataFrame:
    """Exact scores of the vectors in the probed cells.

    A task holds one block of about ``ROWS_PER_BLOCK`` vectors at a time and lets
    the queries that reach it, however many, pass by.
    """
    parts = np.maximum(1, -(-held.sum(1) // ROWS_PER_BLOCK))

    @F.arrow_udf("long")
    def blocks(first: pa.Array) -> pa.Array:
        return pa.array(parts[first.to_numpy()])

    entries = filed.withColumns({"block": F.pmod(F.xxhash64("vec_id"), blocks("first")), "reach": F.lit(None).cast("double")})
    asked = probes.withColumns({
        "block": F.explode(F.sequence(F.lit(0).cast("long"), blocks("first") - 1)), "second": F.lit(None).cast("long")})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, vectors = None, [], None
        for batch in batches:
            keys = [batch["first"].to_numpy(), batch["block"].to_numpy(),
                    batch["reach"].is_valid().to_numpy(zero_copy_only=False)]
            change = np.any([key[1:] != key[:-1] for key in keys], axis=0)
            edges = np.flatnonzero(np.r_[True, change, True]) if batch.num_rows else []
            for lo, hi in zip(edges, edges[1:]):
                first, number, asks = (key[lo] for key in keys)
                if block != (first, number):
                    block, waiting, vectors = (first, number), [], None
                if not asks:
                    waiting.append(batch.slice(lo, hi - lo))
                    continue
                if vectors is None and waiting:
                    vectors = _Vectors(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
                step = max(1, SCORES_AT_ONCE // len(vectors.ids)) if vectors else hi - lo
                for at in range(lo, hi if vectors else lo, step):
                    part = batch.slice(at, min(step, hi - at))
                    queries, reach = _Vectors(part), part["reach"].to_numpy()
                    unit = _unit(queries.matrix)
                    distance = _distances(unit[:, :half], books[0][first, None]) + _distances(unit[:, half:], books[1])
                    inside = (distance <= reach[:, None])[:, vectors.second]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(queries, vectors, inside, k)],
                                                     names=["query_id", "vec_id", "score"])

    # Vectors have no reach, so they come before the queries of their block.
    scored = entries.unionByName(asked).repartition("first", "block").sortWithinPartitions("first", "block", "reach") \
        .mapInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


class _Vectors:
    """Ids, vectors and their lengths of a batch, and the second-half centroids of filed ones."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids, self.matrix = batch["vec_id"].to_numpy(), _matrix(batch["embedding"])
        self.norms = np.sqrt((self.matrix * self.matrix).sum(1))
        self.second = batch["second"].fill_null(-1).to_numpy()


def _best(queries: _Vectors, vectors: _Vectors, inside: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` vectors ``inside`` each query's reach, ties included: query ids, vector ids and scores."""
    close = (queries.matrix @ vectors.matrix.T) / vectors.norms / queries.norms[:, None]
    close[~inside | (queries.ids[:, None] == vectors.ids)] = -np.inf
    least = np.partition(close, -k, 1)[:, -k] if close.shape[1] > k else np.full(len(close), -2.0)
    q, v = np.nonzero(close >= np.maximum(least, -2.0)[:, None] - 1e-9)
    # Summed row by row, so that equal vectors get equal scores wherever they stand.
    scores = (queries.matrix[q] * vectors.matrix[v]).sum(1) / (queries.norms[q] * vectors.norms[v])
    return queries.ids[q], vectors.ids[v], scores


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(1)
