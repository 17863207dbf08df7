"""The documents that rank highest for each item of a query set, by an integer BM25 score.

A document is a vector of term impacts and an item one of term weights; the
score is their product.  Documents are taken in batches and ordered by the
length of their vectors.  A bucket of them is skipped when even its longest
vector, pointing straight at the item, couldn't reach the item's tenth best
score so far (Cauchy-Schwarz).  Inside a bucket, the impacts of the item's
heaviest terms are added up and only the rest is bounded by length.  What is
left gets its exact score in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows, parts

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
QUERY_BYTES = 4_000_000
BUCKET = 512
CELLS = 16_000_000
HEAVIEST = 8
DOCUMENTS, TERMS = -1, -2


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(TERM_BYTES).split() if text else []


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents with a score above 0.

    Equal scores rank by ``doc_id``, a missing one last.  Items and documents
    without terms have no score.  An item that is repeated counts once, a
    repeated document is ranked as often as it occurs.  The items are taken in
    blocks of a few megabytes, each of which goes through all documents.
    """
    asked = items.select("item_id", items["text"].cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    texts = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        best = _search_block(texts, [(r["item_id"], terms(r["text"])) for r in rows], k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    items = sorted((i for i in items if i[1]), key=lambda i: (i[0] is None, i[0] or 0, i[1]))
    vocabulary = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(t for _, t in items))))}
    counts = dict(_counts(texts, vocabulary).collect())  # one row per term of the items, and two totals
    documents, length = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1)))
               for i in range(len(vocabulary))]
    queries = [Query({vocabulary[t]: n * weights[vocabulary[t]] for t, n in Counter(asked).items()}) for _, asked in items]
    ids = [i for i, _ in items]
    schema = pa.schema([("item_id", pa.int64()), ("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        step = max(1, CELLS // max(1, len(vocabulary)))
        for batch in parts(batches):
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                add_best(best, queries, Vectors(part.column(1), vocabulary, documents, length), part.column(0).to_pylist(), k)
        rows = [(ids[i], i, doc, -score) for i, found in enumerate(best) for score, _, _, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, schema)],
                                         schema=schema)

    return texts.mapInArrow(run, "item_id long, item int, doc_id long, score long")


def _counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``term, count``: documents that hold each term, all documents with terms, and the terms of all."""
    def rows(batch: list) -> Iterator[tuple]:
        found: Counter = Counter()
        for text in batch:
            if words := terms(text):
                found[DOCUMENTS] += 1
                found[TERMS] += len(words)
                found.update(vocabulary[w] for w in vocabulary.keys() & set(words))
        yield from found.items()

    return map_rows(texts.select("text"), rows, "term long, count long") \
        .groupBy("term").agg(F.sum("count").alias("count"))


class Query:
    """An item's term weights, the heaviest first, with what is needed to bound a score."""

    def __init__(self, weights: dict[int, int]):
        order = sorted(weights, key=lambda t: (-weights[t], t))
        self.terms = np.array(order, np.int64)
        self.weights = np.array([weights[t] for t in order], np.int64)
        self.length = math.sqrt(sum(w * w for w in weights.values()))
        self.rest = math.sqrt(sum(weights[t] ** 2 for t in order[HEAVIEST:]))


class Vectors:
    """Impacts of a few documents, those with the longest vectors first; only terms of the items have places."""

    def __init__(self, texts: pa.Array, vocabulary: dict[bytes, int], documents: int, length: int):
        found = [terms(t.as_py()) for t in texts]
        counts = [Counter(vocabulary[w] for w in words if w in vocabulary) for words in found]
        sizes = [len(c) for c in counts]
        term = np.fromiter(chain.from_iterable(counts), np.int64, sum(sizes))
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, sum(sizes))
        # m = 1 - b + b * n / average length, in hundredths, for b = 0.75; k1 = 0.8
        norms = np.array([25 + 75 * len(words) * documents // max(1, length) for words in found], np.int64)
        owner = np.repeat(np.arange(len(found)), sizes)
        impact = 1_000_000_000 * times // (1000 * times + 8 * norms[owner])
        lengths = np.sqrt(np.bincount(owner, impact.astype(np.float64) ** 2, len(found)))
        self.order = np.argsort(-lengths, kind="stable")
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(found))
        self.lengths = lengths[self.order]
        self.impacts = np.zeros((len(vocabulary), len(found)), np.int32)
        self.impacts[term, place[owner]] = impact


def add_best(best: list[list[tuple]], queries: list[Query], vectors: Vectors, doc_ids: list, k: int) -> None:
    """Enter the documents that are among the ``k`` best so far of an item."""
    for found, query in zip(best, queries):
        for low in range(0, len(doc_ids), BUCKET):
            least = -found[-1][0] if len(found) == k else 1
            slack = least * (1 - 1e-9)  # bounds are floating-point numbers
            if vectors.lengths[low] * query.length < slack:
                break
            bucket = vectors.impacts[:, low:low + BUCKET]
            heavy = bucket[query.terms[:HEAVIEST]].astype(np.float64)
            rest = np.sqrt(np.maximum(vectors.lengths[low:low + BUCKET] ** 2 - np.einsum("ij,ij->j", heavy, heavy), 0) + 1)
            near = np.flatnonzero(query.weights[:HEAVIEST] @ heavy + query.rest * rest >= slack)
            scores = query.weights @ bucket[np.ix_(query.terms, near)].astype(np.int64)
            if len(good := np.flatnonzero(scores >= least)):
                if len(good) > k:  # those below the k-th best of this bucket can't stay
                    good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                docs = [doc_ids[i] for i in vectors.order[low + near[good]].tolist()]
                found += [(-s, d is None, d or 0, d) for s, d in zip(scores[good].tolist(), docs)]
                found.sort(key=lambda f: f[:3])
                del found[k:]
