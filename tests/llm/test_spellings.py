"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from epitrends.llm import spellings

DOCS = "doc_id long, text string, word string, n int"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, []
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if near(w, o))
        clear = others and -others[0][0] >= 2 * n
        forms[w] = others[0][1] if clear else None
        out.append([w, n, forms[w], -others[0][0] if clear else None, len(others)])
    for row in out:
        root = row[0]
        while forms[root]:
            root = forms[root]
        row.append(root)
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("common", [2, 20])
def test_equals_a_comparison_of_all_words(spark, common):
    rng = random.Random(common)
    stems = ["".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 9]))) for _ in range(60)]
    stems += ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "Großer", "großes", "ñandu", "x" * 300, "x" * 299]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.choice([0, 3, 30])):
            w = rng.choice(stems[:rng.choice([3, 20, 70])])
            at = rng.randrange(len(w))
            words.append(rng.choice([w, w, w.upper(), w[:at] + w[at + 1:], w[:at] + "b" + w[at:]]))
        texts.append("-".join(words) if rng.random() < 0.5 else " 1".join(words))
    texts += texts[:20] + [None, "", "12 ß"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    got = spellings.variants(docs, common=common).select("word", "n", "form", "form_n", "n_near", "root").collect()
    expected = brute_force(texts)
    assert len(expected) > 100 and any(r[2] for r in expected)
    assert sorted(map(tuple, got), key=repr) == expected


def test_an_empty_table(spark):
    assert spellings.variants(spark.createDataFrame([], DOCS)).collect() == []
