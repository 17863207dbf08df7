"""Removes long repeated byte strings, found in suffix arrays.

In suffix order the best earlier match of a position is the nearest smaller
position before or after it (its longest previous factor).  Here suffixes are
ordered to the depth of the match length: the positions that share that many
bytes form a run, and within it each position's previous smaller one is its
neighbour, so every position but a run's first has an earlier match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.llm.passages import Passages, byte_units, merged, with_spans, without


def suffix_ranks(text: bytes, depth: int) -> np.ndarray:
    """The rank of every suffix of ``text`` by its first ``depth`` bytes; equal prefixes share a rank.

    A suffix shorter than ``depth`` ranks as if zero bytes followed it.
    """
    padded = np.zeros(len(text) + depth + 8, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    span = min(8, depth)
    word = np.zeros(len(text) + depth, np.uint64)
    for i in range(span):
        word = word << np.uint64(8) | padded[i:i + len(word)]
    rank = _dense(word)
    while span < depth:
        step = min(span, depth - span)
        pair = rank.astype(np.int64)
        pair[:-step] = pair[:-step] * len(pair) + rank[step:]
        pair[-step:] *= len(pair)
        rank, span = _dense(pair), span + step
    return rank[:len(text)]


def windows_with_match(pieces: list[bytes], windows: np.ndarray, length: int, later_only: bool) -> np.ndarray:
    """For each piece's first ``windows`` positions: whether ``length`` bytes from there match elsewhere.

    With ``later_only`` the match must lie earlier.
    """
    sizes = np.array([len(p) for p in pieces])
    begin = np.repeat(np.cumsum(sizes) - sizes, windows)
    position = begin + np.arange(len(begin)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank = suffix_ranks(b"".join(pieces), length)[position]
    order = np.argsort(rank, kind="stable")  # the suffix array of these positions; ties by position
    shares = rank[order][1:] == rank[order][:-1]
    found = np.zeros(len(rank), bool)
    found[order[1:]] = shares
    if not later_only:
        found[order[:-1]] |= shares
    return found


def repeats(length: int = 400, later_only: bool = True) -> Passages:
    def find(pieces: list[bytes], windows: np.ndarray) -> np.ndarray:
        return windows_with_match(pieces, windows, length, later_only)

    return Passages(length, min(64, -(-length // 3)), byte_units, find, later_only, most_slices=4000)


def remove_repeats(docs: DataFrame, length: int = 400, later_only: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    Every byte inside a string of ``length`` bytes that occurs elsewhere is
    removed; with ``later_only`` the first occurrence (smallest ``doc_id``, then
    smallest position) stays.  Strings lie within one document and are judged
    on the input.  ``removed`` lists maximal byte ranges and ``kept`` holds the
    remaining bytes.  A missing text counts as empty; repeated rows are
    documents of their own, but none comes before the other.
    """
    @F.arrow_udf("struct<removed:array<struct<start:long,end:long>>,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, found in zip(texts, spans):
            text, ranges = text.as_py(), merged(found.as_py())
            removed.append([{"start": a, "end": b} for a, b in ranges])
            kept.append(b"".join(without(text, ranges)))
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], names=["removed", "kept"])

    rows = with_spans(docs, repeats(length, later_only).repeated(docs))
    return rows.select("row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                       cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def without_repeats(docs: DataFrame, length: int = 400, least_words: int = 0, least_bytes: int = 0) -> DataFrame:
    """``docs`` with later copies of long strings cut out of ``text``; all other columns stay as they are.

    Copies are found from ``length`` bytes on.  A copied stretch is cut if it
    has ``least_words`` words, or ``least_bytes`` bytes however few its words.
    Characters of which only a part is covered go with it.  ``n_chars``, where
    present, is counted anew for changed texts.
    """
    def shortened(text: bytes, spans: list[dict] | None) -> str:
        long = [(a, b) for a, b in merged(spans) if b - a >= least_bytes or len(text[a:b].split()) >= least_words]
        return b"".join(without(text, long)).decode("utf-8", "ignore")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((shortened(t.as_py(), s.as_py()) for t, s in zip(texts, spans)), pa.string())

    rows = with_spans(docs, repeats(length).repeated(docs))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut("text", "spans"))
    return with_new_text(rows.select("row", text.alias("new")), docs.columns)


def with_new_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of ``row`` with ``text`` replaced by ``new`` and ``n_chars`` recounted where the text changed."""
    def column(name: str) -> Column:
        if name == "n_chars":
            same = F.col("new").eqNullSafe(F.col("row.text"))
            return F.when(same, F.col("row.n_chars")).otherwise(F.char_length("new")).alias(name)
        return F.col("new").alias(name) if name == "text" else F.col(f"row.`{name}`")

    return rows.select(*map(column, columns))


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 0, equal for equal values."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    rank = np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return rank
