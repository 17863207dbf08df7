"""Rule checks and a likelihood-ratio test that decide which documents are worth keeping.

The words and word pairs of a text are hashed into buckets.  Two multinomials
over the buckets, one of trusted documents and one of the whole corpus, give
every n-gram a log-likelihood ratio; a document's score is the mean over its
n-grams, so long and short texts are judged alike.  Text that the corpus has
much more of than the trusted documents (tables, symbol noise, shouting)
scores far below zero.  Rare n-grams say little: each ratio is drawn towards
zero unless many occurrences speak against it, so that documents with words of
their own aren't taken for bad ones in a small corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows

SYMBOLS = b"#*$%&|<>"
BUCKET_BITS = 16
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.1
PRIOR_COUNT = 10  # occurrences at the corpus rate that every bucket of the trusted documents is credited with
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class TextCounts:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        """Too short, or mostly made of repeated three-word windows."""
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def count_text(text: bytes | None) -> TextCounts:
    """The rule counts of one text; words are separated by ASCII white space, a missing text has none."""
    text = text or b""
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return TextCounts(len(words), len(b"".join(words).decode("utf-8", "replace")),
                      len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    once: set = set()
    again: set = set()
    for window in windows:
        (again if window in once else once).add(window)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if window in again:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def ngram_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts, and the number of the text each belongs to."""
    words = [(t or b"").split() for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    codes = np.fromiter((crc32(w) for ws in words for w in ws), np.uint64, len(owner))
    spread = np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - BUCKET_BITS)
    single = ((codes + np.uint64(1)) * spread) >> shift
    inside = owner[1:] == owner[:-1]
    pairs = (((codes[:-1] + np.uint64(1)) * spread ^ codes[1:]) * spread >> shift)[inside]
    return np.concatenate([single, pairs]).astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every bucket: trusted documents against all of ``docs``.

    Counts cover every row of ``docs``.  Trusted documents are those whose
    ``doc_id`` is in ``trusted``; of more than ``TRUSTED_DOCUMENTS`` ids those
    with the smallest hashes are taken.  Each task sends one row per bucket at
    most, and the result has a fixed size.  Without trusted documents all ratios are 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", docs["text"].cast("binary").alias("text")).join(F.broadcast(ids), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                buckets, owner = ngram_buckets(part["text"].to_pylist())
                good = np.array(part["trusted"].is_valid())[owner]
                totals[0] += np.bincount(buckets, minlength=totals.shape[1])
                totals[1] += np.bincount(buckets[good], minlength=totals.shape[1])
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         names=["bucket", "raw", "target"])

    sums = marked.select("text", "trusted").mapInArrow(count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = (np.bincount(sums["bucket"], sums[c], 1 << BUCKET_BITS) for c in ("raw", "target"))
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def scores(texts: list[bytes | None], ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's n-grams; 0 for a text without words."""
    buckets, owner = ngram_buckets(texts)
    count = np.bincount(owner, minlength=len(texts))
    return np.bincount(owner, ratios[buckets], len(texts)) / np.maximum(count, 1)


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the rule counts, ``score``, ``base_failed`` and ``kept``.

    A document is kept when it passes the rules and its score is at least
    ``threshold``.  Missing and empty texts fail the rules.
    """
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for i, text, score in zip(ids, texts, scores(texts, ratios).tolist()):
            c = count_text(text)
            yield (i, c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words, c.failed,
                   not c.failed and score >= threshold, score)

    return map_rows(docs.select("doc_id", docs["text"].cast("binary")), rows,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, score double")


def is_kept(text: Column, ratios: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """Condition that holds for the texts that ``judge`` keeps; use it to filter documents in place."""
    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        out: list[bool] = []
        for at in range(0, len(texts), 1000):
            part = texts[at:at + 1000].to_pylist()
            out += [score >= threshold and not count_text(t).failed
                    for t, score in zip(part, scores(part, ratios).tolist())]
        return pa.array(out, pa.bool_())

    return kept(text.cast("binary"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that are labelled good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
