"""Removes word passages that occurred before, found with suffix automata.

An automaton of everything read so far answers, word by word, how long a
passage ending here has been seen already: the matching statistic.  One
automaton of a whole corpus fits no machine and can't be broadcast, so the
corpus is dealt into shards by the hash of what passages contain; passages that
could be equal meet in one shard, whose automaton is built where they meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.llm.passages import Passages, merged, with_spans, without, word_units


class SuffixAutomaton:
    """Grows by one symbol at a time and tells how much of what was just read had occurred before."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def add(self, symbol: int) -> int:
        """Append ``symbol``; returns the length of the longest passage ending here that also ended earlier."""
        follow, link, length = self.next, self.link, self.length
        state, at = len(follow), self.last
        follow.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[at] + 1 != length[target]:
                copy = len(follow)
                follow.append(follow[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        self.last = state
        return length[link[state]]


def windows_seen_before(pieces: list[bytes], windows: np.ndarray, length: int) -> np.ndarray:
    """For each piece's windows of ``length`` words: whether an equal one starts earlier among the pieces."""
    automaton, symbols, found = SuffixAutomaton(), {}, []
    for number, piece in enumerate(pieces):
        matched = [automaton.add(symbols.setdefault(w, len(symbols))) for w in piece.split()]
        automaton.add(-1 - number)  # passages don't reach across pieces
        found += matched[length - 1:]
    return np.array(found, np.int64) >= length


def repeats(length: int = 20) -> Passages:
    def find(pieces: list[bytes], windows: np.ndarray) -> np.ndarray:
        return windows_seen_before(pieces, windows, length)

    return Passages(length, min(6, length), word_units, find, later_only=True, most_slices=10_000)


def remove_seen_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n_words, removed, kept``.

    A word goes when a window of ``length`` words around it also starts earlier:
    in a document of a smaller ``doc_id``, or further up in the same one.
    Windows are judged on the input.  ``removed`` lists maximal word ranges and
    ``kept`` joins the remaining words by single spaces.  A missing text has no
    words.  Repeated rows hold the same places, so neither comes earlier.
    """
    @F.arrow_udf("struct<n_words:long,removed:array<struct<start:long,end:long>>,kept:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            words, ranges = text.as_py().split(), merged(found.as_py())
            kept = b" ".join(w for part in without(words, ranges) for w in part)
            out.append({"n_words": len(words), "removed": [{"start": a, "end": b} for a, b in ranges],
                        "kept": kept.decode("utf-8", "replace")})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.string())]))

    rows = with_spans(docs, repeats(length).repeated(docs))
    return rows.select("row.doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
