"""Repeated passages and near copies against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epitrends.llm import simhash, suffix_arrays, suffix_automata
from epitrends.llm.passages import SLICE, merged, with_spans

SCHEMA = "doc_id long, text string, spans string, row int"  # names that the operators use themselves


def made_up_docs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(400)]
    docs = []
    for i in range(40):
        at = rng.randrange(300)
        docs.append((i, " ".join(words[at:at + rng.randint(0, 60)] + [rng.choice(words) for _ in range(20)]), "x", 1))
    return docs + [(100, None, None, None), (101, "", None, None), (102, "é" * 90, None, None),
                   (None, docs[3][1], None, None), docs[5], (103, "ab " * 80, None, None), (5, "another text", None, None)]


def covered(n: int, size: int, hit) -> list[bool]:
    inside = [False] * n
    for at in range(n - size + 1):
        if hit(at):
            inside[at:at + size] = [True] * size
    return inside


@pytest.mark.parametrize("crowd", [None, 1])
@pytest.mark.parametrize("later_only", [False, True])
def test_byte_strings(spark, later_only, crowd):
    docs, size = made_up_docs(1), 30
    texts = [(-1 if d[0] is None else d[0], (d[1] or "").encode()) for d in docs]
    count = Counter(t[a:a + size] for _, t in texts for a in range(len(t) - size + 1))
    first: dict = {}
    for i, t in sorted(texts):
        for a in range(len(t) - size + 1):
            first[t[a:a + size]] = min(first.get(t[a:a + size], (i, a)), (i, a))
    expected = []
    for i, t in texts:
        gone = covered(len(t), size, lambda a: (i, a) > first[t[a:a + size]] if later_only else count[t[a:a + size]] > 1)
        expected.append((i, bytes(b for b, g in zip(t, gone) if not g)))
    df = spark.createDataFrame(docs, SCHEMA).repartition(3)
    if crowd is None:
        got = [(r.doc_id, bytes(r.kept)) for r in suffix_arrays.remove_repeats(df, size, later_only).collect()]
    else:  # settle every shared key window by window
        plan = replace(suffix_arrays.repeats(size, later_only), most_slices=crowd)
        got = []
        for r in with_spans(df, plan.repeated(df)).select("row.doc_id", "text", "spans").collect():
            gone = {k for a, b in merged(r.spans) for k in range(a, b)}
            got.append((r.doc_id, bytes(b for k, b in enumerate(bytes(r.text)) if k not in gone)))
    assert sorted((-1 if i is None else i, t) for i, t in got) == sorted(expected)


@pytest.mark.parametrize("later_only", [False, True])
def test_slices_are_shuffled_once(spark, later_only):
    settled = suffix_arrays.repeats(30, later_only)._settle(spark.createDataFrame([], SLICE))
    assert settled._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_word_passages(spark):
    docs, size = made_up_docs(2), 8
    texts = [(-1 if d[0] is None else d[0], (d[1] or "").split()) for d in docs]
    first: dict = {}
    for i, t in texts:
        for a in range(len(t) - size + 1):
            first[tuple(t[a:a + size])] = min(first.get(tuple(t[a:a + size]), (i, a)), (i, a))
    expected = [(i, len(t), " ".join(w for w, gone in zip(t, covered(
        len(t), size, lambda a: (i, a) > first[tuple(t[a:a + size])])) if not gone)) for i, t in texts]
    found = suffix_automata.remove_seen_passages(spark.createDataFrame(docs, SCHEMA).repartition(3), size).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.kept) for r in found) == sorted(expected)


def test_cut_documents_keep_their_columns(spark):
    df = spark.createDataFrame(made_up_docs(3), SCHEMA)
    out = suffix_arrays.without_repeats(df, 30)
    assert out.columns == df.columns and out.count() == df.count()
    assert out.where("doc_id = 100 and text is null").count() == 1


def test_pipeline_cuts_every_copied_passage_of_over_50_words(spark):
    rng = random.Random(9)

    def words(count, letters):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=letters)) for _ in range(count))

    tiny, short, few, unbroken = words(51, 1), words(51, 3), words(20, 7), words(1, 400)
    own = [words(80, 6) for _ in range(8)]
    texts = [f"{own[2 * i]}\n{p}\n{own[2 * i + 1]}" for i, p in enumerate((tiny, short, few, unbroken))]
    copies = [f"{i}<{p}>{i}" for i, p in enumerate((tiny, short, few, unbroken))]
    df = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    assert [got[i] for i in range(8)] == [*texts, "0<>0", "1<>1", copies[2], "3<>3"]


def test_suffix_ranks_order_suffixes():
    text = bytes(random.Random(4).choices(b"ab", k=300))
    ranks = suffix_arrays.suffix_ranks(text, 12)
    prefixes = [text[i:i + 12].ljust(12, b"\0") for i in range(len(text))]
    assert [sorted(set(prefixes)).index(p) for p in prefixes] == np.unique(ranks, return_inverse=True)[1].tolist()


def test_automaton_tells_what_was_seen():
    symbols = random.Random(5).choices(range(3), k=200)
    automaton = suffix_automata.SuffixAutomaton()
    for end in range(1, len(symbols) + 1):
        seen = automaton.add(symbols[end - 1])
        earlier = lambda n: any(symbols[e - n:e] == symbols[end - n:end] for e in range(n, end))
        assert (seen == 0 or earlier(seen)) and not earlier(seen + 1)


def test_close_codes_link_all_pairs_within_the_distance(spark):
    rng = random.Random(6)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        codes |= {code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(3)}
    codes = sorted(codes)
    a, b = np.array([(i, j) for j in range(len(codes)) for i in range(j)
                     if (codes[i] ^ codes[j]).bit_count() <= 2]).T
    expected = simhash.local_roots(len(codes), a, b)
    df = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    place = {c - (c >> 63 << 64): i for i, c in enumerate(codes)}
    links = np.array([(place[r.code], place[r.other]) for r in simhash.close_codes(df, 2).collect()]).T
    assert (simhash.local_roots(len(codes), *links) == expected).all()


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = [(3, text), (1, text), (2, "something else entirely here"), (4, None), (5, ""), (1, text), (None, text)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    kept = simhash.keep_one_of_each(df)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4]
    assert simhash.near_duplicates(df.where(F.lit(False))).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_arrays.remove_repeats(none).count() == suffix_automata.remove_seen_passages(none).count() == 0
