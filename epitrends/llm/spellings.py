"""Groups spelling variants: words one letter apart, each pointing to a clearly more frequent form.

Near words are found through an index of grams of variable length.  A gram
starts at every letter of a word and is as short as possible: it grows only
while too many words share it.  One changed letter touches at most a known
number of a word's grams, so near words share at least one of that many plus
one; only the lists of the rarest ones are merged, and the pairs found there
are checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 5
LEAST_LETTERS = 5  # shorter words may have no gram that a changed letter leaves alone
COMMON = 20
DICTIONARY = 1 << 20


def variants(docs: DataFrame, least_count: int = 3, factor: int = 2, common: int = COMMON) -> DataFrame:
    """``word, n, form, form_n, n_near, root`` for every word of at least five letters and ``least_count`` uses.

    Words are runs of Latin letters in which only A-Z are lower-cased; a
    missing text has none, and a repeated document counts again.  ``form`` is
    the most frequent near word (the first in code-point order, if several are)
    when it has at least ``factor`` times the uses; ``root`` is the last word
    that forms lead to.  Grams grow while more than ``common`` words share them.
    """
    words = stored(word_counts(docs).where(F.col("n") >= least_count))
    counted = near_pairs(words.select("word"), common).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other") \
        .groupBy("word").agg(F.count("other").alias("n_near"),
                             F.min(F.struct(F.negative("other_n").alias("less"), "other")).alias("best"))
    clear = F.negative("best.less") >= factor * F.col("n")
    found = stored(words.join(counted, "word", "left").select(
        "word", "n", F.when(clear, F.col("best.other")).alias("form"), F.when(clear, F.negative("best.less")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")))
    return found.join(roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over whole texts, for words that are long enough."""
    def rows(texts: list) -> Iterator[tuple]:
        found: Counter = Counter()
        for text in texts:
            found.update(LETTERS.findall(text.lower().decode()) if text else ())  # bytes change A-Z only
        return ((w, n) for w, n in found.items() if len(w) >= LEAST_LETTERS)

    return map_rows(docs.select(docs["text"].cast("binary")), rows, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: DataFrame, common: int = COMMON) -> DataFrame:
    """``word, other``: distinct words that one inserted, deleted or replaced letter turns into each other, both ways.

    A changed letter leaves the grams before it at their distance from the
    start and those after it at their distance from the end.  Words of equal
    length are met by the first alone.
    """
    lists = gram_lists(words, common)

    def listed(name: str, shorter: Column) -> DataFrame:
        """Each word under the keys that a near word has too; ``shorter`` is the length of the shorter of the two."""
        keys = F.array(F.hash(F.lit("same"), "gram", "start", "letters"),
                       F.hash(F.lit("start"), "gram", "start", shorter),
                       F.hash(F.lit("end"), "gram", F.col("letters") - F.col("start"), shorter))
        return lists.select(F.col("word").alias(name), F.explode(keys).alias("key"))

    a, b = F.length("word"), F.length("other")
    found = listed("word", F.col("letters")).join(listed("other", F.col("letters") - 1), "key") \
        .where((a < b) | (a == b) & (F.col("word") < F.col("other"))) \
        .where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct()
    back = F.struct(F.col("other").alias("word"), F.col("word").alias("other"))
    return found.select(F.explode(F.array(F.struct("word", "other"), back)).alias("pair")).select("pair.*")


def gram_lists(words: DataFrame, common: int) -> DataFrame:
    """``word, letters, gram, start``: each word in the lists of its rarest grams.

    The dictionary that says how many words share a gram is a table of fixed
    size: grams that fall into one place of it are counted together, which
    makes some grams longer than they need be.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    slots = F.flatten(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda start: F.array(*(
        F.pmod(F.hash(F.substring(marked, start, F.lit(n))), F.lit(DICTIONARY)) for n in range(SHORTEST, LONGEST)))))
    described = words.select("word", slots.alias("slots"))
    counts = described.select(F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("slot").alias("uses")).toArrow()
    dictionary = np.zeros(DICTIONARY, np.int64)
    dictionary[counts["slot"].to_numpy()] = counts["uses"].to_numpy()
    dictionary = np.minimum(dictionary, 2**31 - 1).astype(np.int32)

    def rows(texts: list, slots: list) -> Iterator[tuple]:
        for word, own in zip(texts, slots):
            for start, gram in rarest(word, dictionary[own].tolist(), common):
                yield word, len(word), gram, start

    return stored(map_rows(described, rows, "word string, letters int, gram string, start int"))


def rarest(word: str, uses: list[int], common: int) -> list[tuple[int, str]]:
    """Start and text of the grams in whose lists every near word can be met.

    ``uses`` has the numbers of the grams of 2, 3 and 4 letters from each start
    of the marked word; longer ones rank by their first four.  How long a gram
    grows depends on its own letters alone, so a changed letter touches only
    the grams that hold it.  Grams equal to the last one wanted are all returned.
    """
    marked = f"^{word}$"
    found, edges = [], [0] * (len(marked) + 1)
    for start in range(len(word) + 1):
        n, longest, own = SHORTEST, min(LONGEST, len(marked) - start), uses[3 * start:3 * start + 3]
        while n < longest and own[n - SHORTEST] > common:
            n += 1
        found.append((own[min(n - SHORTEST, 2)], marked[start:start + n]))
        edges[start] += 1
        edges[start + n] -= 1
    last = sorted(found)[max(list(accumulate(edges))[1:-2])]
    return [(start, gram[1]) for start, gram in enumerate(found) if gram <= last]


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a ``form``: the last word of the chain, found by doubling the steps."""
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(onward, "root", "left"))
        if longer.where("further is not null").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
