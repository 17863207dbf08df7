"""Mixes the sources of a corpus to given weights, in shards that many writers can fill at once.

The words of a source, document after document, form one long row that is cut
into blocks of equal length (the last may be shorter).  The mix is a row of
slots, each taking one block.  How many slots each source gets in a shard is a
multinomial draw whose totals are fixed to the targets: shards are halved again
and again, and each half draws its share of what is left.  A source's slots run
through its blocks in a pseudorandom order, and in another one each time they
start over.  All of this follows from the sizes and a seed, so every task works
out its own shards, and blocks meet their slots by a join on their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows, stored

BLOCK_WORDS = 32
SHARD_SLOTS = 4096
ROWS_PER_PART = 1_000
WORD = r"[^\x20\x09-\x0D]+"
Source = str | None


def place(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id, source, size, place`` and ``keep``: a document's words, and those of its source before them.

    A missing text has no words, a missing source is a source of its own, and
    repeated rows are documents of their own.  The order within a source is that
    of a hash, so it doesn't depend on how the table is split.
    """
    sized = stored(docs.select(
        "doc_id", "source", *keep,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("_mix")))
    parts = sized.count() // ROWS_PER_PART + 1
    dealt = sized.withColumn("_part", F.pmod("_mix", F.lit(parts)))
    sums = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_sum"))
    before = sums.select(
        F.col("source").alias("_source"), F.col("_part").alias("_of"),
        (F.sum("_sum").over(Window.partitionBy("source").orderBy("_part")) - F.col("_sum")).alias("_before"))
    so_far = Window.partitionBy("source", "_part").orderBy("_mix", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("_within", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of"))
    return stored(within.join(before, same).select(
        "doc_id", "source", *keep, "size", (F.col("_before") + F.col("_within")).alias("place")))


def source_sizes(placed: DataFrame) -> dict[Source, int]:
    """Words of each source, in code-point order with a missing source last; one row per source is fetched."""
    sizes = {r["source"]: r["size"] for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return {source: sizes[source] for source in sorted(sizes, key=lambda s: (s is None, s or ""))}


def targets(sizes: dict[Source, int], weights: Sequence[float], most: float = 3.0) -> dict[Source, float]:
    """Words that the mix takes of each source: all sizes together, shared out by weight.

    ``weights`` are dealt to the sources in their order, from the start again
    where they are fewer.  No target exceeds ``most`` times its source's size;
    what is cut off is shared among the others by weight.
    """
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sizes)}
    found: dict[Source, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in sizes if s not in found]:
        share = left / sum(weight[s] for s in open_)
        full = {s: most * sizes[s] for s in open_ if share * weight[s] > most * sizes[s]}
        found |= full or {s: share * weight[s] for s in open_}
        left -= sum(full.values())
    return {source: found[source] for source in sizes}


def draw(spark: SparkSession, sizes: dict[Source, int], wanted: dict[Source, float],
         block: int = BLOCK_WORDS, shard: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """``shard, slot, source, block``: which block each slot of the mix takes.

    The planner knows only how many shards there are and would broadcast the
    slots; a hint has them joined by a shuffle.
    """
    names = [s for s in sizes if sizes[s]]
    blocks = [-(-sizes[s] // block) for s in names]
    quotas = np.array([round(wanted[s] * n / sizes[s]) for s, n in zip(names, blocks)], np.int64)
    shards = -(-int(quotas.sum()) // shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            before, counts = shard_counts(quotas, number, shards, shard, seed)
            slots = np.random.default_rng([seed, 1, number]).permutation(int(counts.sum()))
            order = [block_order(np.arange(first, first + n), blocks[i], seed + i)
                     for i, (first, n) in enumerate(zip(before.tolist(), counts.tolist()))]
            sources = pa.array(names, pa.string()).take(pa.array(np.repeat(np.arange(len(names)), counts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), number)), pa.array(slots), sources, pa.array(np.concatenate(order))],
                names=["shard", "slot", "source", "block"])

    return spark.range(shards).mapInArrow(run, "shard long, slot long, source string, block long").hint("merge")


def shard_counts(quotas: np.ndarray, number: int, shards: int, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before shard ``number`` and in it, when ``quotas`` are dealt to all shards at random."""
    before, counts, low, high = np.zeros_like(quotas), quotas, 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 0, low, high])
        first = _drawn(counts, (middle - low) * size, rng)
        if number < middle:
            counts, high = first, middle
        else:
            before, counts, low = before + first, counts - first, middle
    return before, counts


def _drawn(counts: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each kind are among ``draws`` taken from ``counts`` without putting any back."""
    found, rest = np.zeros_like(counts), int(counts.sum())
    for i, good in enumerate(counts.tolist()):
        rest -= good
        if max(good, rest) < 10**9:
            found[i] = rng.hypergeometric(good, rest, draws)
        else:  # beyond what numpy draws exactly, by the normal distribution that the counts approach
            total = good + rest
            spread = (draws * good / total * rest / total * (total - draws) / (total - 1)) ** 0.5
            found[i] = min(max(round(rng.normal(draws * good / total, spread)), draws - rest, 0), draws, good)
        draws -= int(found[i])
    return found


def block_order(turns: np.ndarray, blocks: int, seed: int) -> np.ndarray:
    """The block of each turn: every ``blocks`` turns run through all blocks in a new order."""
    found = np.empty(len(turns), np.int64)
    rounds = turns // blocks
    for number in np.unique(rounds).tolist():
        of_round = rounds == number
        found[of_round] = permuted(turns[of_round] % blocks, blocks, [seed, number])
    return found


def permuted(index: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends ``index``.

    Four Feistel rounds permute the numbers of an even count of bits; those
    that land outside the range go through again until they are inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng([2, *seed]).integers(1, 2**63, 4, np.uint64)
    found, waiting = index.astype(np.uint64), np.arange(len(index))
    while len(waiting):
        left, right = found[waiting] >> half, found[waiting] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ mixed >> np.uint64(32) & mask
        found[waiting] = left << half | right
        waiting = waiting[found[waiting] >= size]
    return found.astype(np.int64)


def pieces(placed: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """``placed`` with a row for each block that holds words of the document, and how many: ``block, length``."""
    end = F.col("place") + F.col("size")
    spans = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("place") / block), F.floor((end - 1) / block))))
    return spans.withColumn("length", F.least((F.col("block") + 1) * block, end) - F.greatest(F.col("block") * block, "place"))


def taken_words(docs: DataFrame, weights: Sequence[float], most: float = 3.0, block: int = BLOCK_WORDS,
                shard: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document ``mix`` takes, repeats counted.

    ``source_size`` and ``target`` are those of the document's source.
    """
    spark, placed = docs.sparkSession, place(docs)
    sizes = source_sizes(placed)
    wanted = targets(sizes, weights, most)
    draws = draw(spark, sizes, wanted, block, shard, seed).groupBy("source", "block").agg(F.count("slot").alias("times")).hint("merge")
    parts = pieces(placed, block)
    row = ["doc_id", "source", "size", "place"]
    met = parts.join(draws, _same(parts, draws, "source", "block"), "left") \
        .select(*(parts[c] for c in row), (F.col("length") * F.coalesce("times", F.lit(0))).alias("taken"))
    taken = met.groupBy(*row).agg(F.sum("taken").alias("taken")) \
        .unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    sources = spark.createDataFrame([(s, sizes[s], wanted[s]) for s in sizes], "source string, source_size long, target double")
    return taken.join(sources, _same(taken, sources, "source")).select("doc_id", "size", "source_size", "target", "taken")


def _same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition under which a missing source equals a missing source."""
    return reduce(and_, (left[k].eqNullSafe(right[k]) for k in keys))


def mix(docs: DataFrame, weights: Sequence[float], most: float = 3.0, block: int = BLOCK_WORDS,
        shard: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``shard, slot, source, text``, with one block of words in each slot."""
    placed = place(docs, "text")
    sizes = source_sizes(placed)

    def rows(sources: list, places: list, texts: list) -> Iterator[tuple]:
        for source, at, text in zip(sources, places, texts):
            words, start = re.findall(WORD, text or ""), 0
            while start < len(words):
                number = (at + start) // block
                end = (number + 1) * block - at
                yield source, number, at + start, " ".join(words[start:end])
                start = end

    parts = map_rows(placed.select("source", "place", "text"), rows, "source string, block long, at long, words string") \
        .groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("parts"))
    slots = draw(docs.sparkSession, sizes, targets(sizes, weights, most), block, shard, seed)
    return slots.join(parts, _same(slots, parts, "source", "block")) \
        .select("shard", "slot", slots["source"], F.array_join("parts.words", " ").alias("text"))
