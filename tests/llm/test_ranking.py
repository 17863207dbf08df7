"""Ranked search against a direct computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from epitrends.llm import ranking

DOCS = "doc_id long, text string, item_id int, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    found = [(i, terms(t)) for i, t in docs]
    documents, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    df = Counter(t for _, ts in found for t in set(ts))
    out = []
    for item, text in set(items):
        scores = []
        for doc, ts in found:
            tf, score = Counter(ts), 0
            for t in terms(text):
                if tf[t]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                    m = 100 - 75 + 75 * len(ts) * documents // length
                    score += weight * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_equals_all_scores(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(120)] + ["Ünder", "ÀB", "x9"]

    def text(n):
        return "".join(rng.choice(vocabulary[:rng.choice([5, 30, 123])]) + rng.choice([" ", "\n", "-", "_", ", "]) for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(900)]
    docs += docs[:40] + [(1000 + i, docs[3][1]) for i in range(30)]  # repeated rows, and copies that tie
    docs += [(2000, None), (2001, ""), (2002, "-- _"), (None, docs[5][1]), (2003, "w1 " * 40_000)]
    items = [(i, text(rng.choice([1, 8, 40]))) for i in range(25)]
    items += [items[0], (100, None), (101, ""), (102, "unheard"), (103, "ÜNDER ünder àb ÀB W1 w1"), (None, "w2 w3")]
    monkeypatch.setattr(ranking, "CELLS", 20_000)
    found = ranking.search(spark.createDataFrame([(*d, 5, "x") for d in docs], DOCS).repartition(5),
                           spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), k=10)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(docs, items, 10)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 500)
    again = ranking.search(spark.createDataFrame([(*d, 5, "x") for d in docs], DOCS),
                           spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == brute_force(docs, items, 3)


def test_short_vectors_are_skipped(spark):
    queries = [ranking.Query({0: 900, 1: 10})]
    texts = [b"rare"] * 10 + [b"common"] * 2000
    import pyarrow as pa

    vectors = ranking.Vectors(pa.array(texts), {b"rare": 0, b"common": 1}, 2010, 2010)
    looked_at = []

    class Watched(ranking.Vectors):
        def __init__(self):
            self.__dict__.update(vectors.__dict__)

        @property
        def impacts(self):
            looked_at.append(1)
            return vectors.impacts

        @impacts.setter
        def impacts(self, value):
            pass

    best = [[(-10**12, False, i, i) for i in range(10)]]
    ranking.add_best(best, queries, Watched(), list(range(2010)), 10)
    assert looked_at == [] and best == [[(-10**12, False, i, i) for i in range(10)]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs.limit(0), items).collect() == [] == ranking.search(docs, items.limit(0)).collect()
    assert len(ranking.search(docs, items).collect()) == 1
