"""Mixing sources to weights, on small made-up corpora."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from epitrends.llm import mixing

DOCS = "doc_id long, source string, text string, size int, block string"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # A large source, a small one, a missing one, one without words; repeated rows and clashing columns.
    rows = [(i, "big", words(f"b{i}_", 40 + i), 7, "x") for i in range(60)]
    rows += [(100 + i, "small", words(f"s{i}_", 50), 7, "x") for i in range(8)] + [(107, "small", words("s7_", 50), 7, "x")]
    rows += [(None, None, words("n_", 300), 7, None), (200, None, None, 7, None), (200, None, None, 7, None)]
    rows += [(300, "void", "", 7, None), (301, "void", " \t\n", 7, None), (400, "zz", words("z", 5000), 7, None)]
    return spark.createDataFrame(rows, DOCS)


def test_targets_stop_at_three_times_a_source():
    assert mixing.targets({"a": 100, "b": 100, "c": 100, "d": 100}, (5, 2, 1)) == pytest.approx(
        {"a": 400 * 5 / 13, "b": 400 * 2 / 13, "c": 400 / 13, "d": 400 * 5 / 13})
    # "a" may take 30; of the other 980, "b" takes two parts and "c" one.
    assert mixing.targets({"a": 10, "b": 500, "c": 500}, (5, 2, 1)) == pytest.approx(
        {"a": 30, "b": 980 * 2 / 3, "c": 980 / 3})
    assert mixing.targets({"a": 0, "b": 3}, (5, 2)) == {"a": 0, "b": 3}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1000])
def test_permutations_hold_every_number_once(size):
    orders = [mixing.permuted(np.arange(size), size, [seed, 0]).tolist() for seed in range(3)]
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert size < 10 or len(set(map(tuple, orders))) == 3


def test_shards_share_out_the_totals():
    quotas = np.array([50, 0, 333, 7])
    shards = [mixing.shard_counts(quotas, n, 10, 40, seed=3) for n in range(10)]
    assert [int(c.sum()) for _, c in shards] == [40] * 9 + [30]
    so_far = np.zeros(4, int)
    for before, counts in shards:
        assert (before == so_far).all() and (counts >= 0).all()
        so_far += counts
    assert (so_far == quotas).all()
    assert len({tuple(c) for _, c in shards}) > 3


def test_taken_words_come_near_the_targets(docs):
    taken = mixing.taken_words(docs, (5, 2, 1), block=8, shard=50)
    rows = [tuple(r) for r in taken.collect()]
    assert len(rows) == docs.count()
    assert all(0 <= r[4] <= 3 * r[1] for r in rows)
    for source in {r[2:4] for r in rows}:
        assert abs(sum(r[4] for r in rows if r[2:4] == source) - source[1]) <= 12
    sizes = {r[0]: (r[1], r[2]) for r in rows}
    assert sizes[200] == (0, 300) and sizes[301] == (0, 0) and sizes[None] == (300, 300)
    again = mixing.taken_words(docs.repartition(7), (5, 2, 1), block=8, shard=50)
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in again.collect())


def test_the_mixed_text_holds_the_taken_words(docs):
    mixed = mixing.mix(docs, (5, 2, 1), block=8, shard=50).collect()
    places = [(r.shard, r.slot) for r in mixed]
    assert len(set(places)) == len(places) and max(r.slot for r in mixed) == 49
    assert all(len(r.text.split()) <= 8 for r in mixed)
    found = Counter(w.split("_")[0] for r in mixed for w in r.text.split() if "_" in w)
    taken = Counter()
    for r in mixing.taken_words(docs, (5, 2, 1), block=8, shard=50).collect():
        taken["n" if r.doc_id is None else f"b{r.doc_id}" if r.doc_id < 60 else f"s{r.doc_id - 100}"] += r.taken
    assert all(taken[name] == n for name, n in found.items())


def test_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.taken_words(none, (1,)).collect() == [] == mixing.mix(none, (1,)).collect()
