"""Near-duplicate documents by SimHash, linked through a Gray-ordered hierarchical index.

A document's fingerprint has one bit per majority vote of its shingles' hashes.
Two fingerprints within ``max_distance`` bits of each other differ in at most
that many of ``max_distance + 3`` blocks, so they agree on at least three: every
distinct fingerprint is filed under each choice of three blocks, the shared
masked pattern at the top of the index.  Inside a pattern the fingerprints are
sorted by Gray rank, which puts codes with long common patterns side by side,
and runs of eight are factored into nodes that keep the bits all members share.
A search compares node with node and drops both groups as soon as the bits
known to differ exceed the limit.  Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import map_groups, map_rows, stored
from epitrends.llm.components import components

FANOUT = 8
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer than ``shingle`` words counts as one shingle; a
    missing text or one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:])], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, code)`` for every row of ``docs``; ``code`` holds the 64 bits as a signed long."""
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for i, text in zip(ids, texts):
            code = fingerprint(text, shingle)
            yield i, code - (code >> 63 << 64)

    return map_rows(docs.select("doc_id", docs["text"].cast("binary")), rows, "doc_id long, code long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``code`` and ``component_id``.

    Documents are in one component when a chain of fingerprints, each within
    ``max_distance`` bits of the next, leads from one to the other;
    ``component_id`` is the smallest ``doc_id`` in it.  Repeated rows give
    repeated results.  A missing ``doc_id`` never names a component unless all
    of its documents lack one.  Other columns are ignored.
    """
    codes = stored(fingerprints(docs, shingle))
    firsts = codes.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = components(close_codes(codes.select("code").distinct(), max_distance)) \
        .withColumnsRenamed({"node": "code"})
    rooted = firsts.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return codes.join(rooted.join(smallest, "root").select("code", "component_id"), "code", "left") \
        .select("doc_id", "code", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component its smallest ``doc_id`` stays.

    Of rows that repeat a kept ``doc_id`` one stays.  Rows without a ``doc_id``
    can't be told apart and all stay.  Columns are returned as they came.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named, shingle, max_distance).where("doc_id = component_id") \
        .select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .union(docs.where("doc_id is null"))


def close_codes(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(code, other)`` that connect all distinct codes within ``max_distance`` bits.

    Within one shared pattern only a spanning set of links is returned, not
    every pair.
    """
    filed = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern"))
                      for i, m in enumerate(block_masks(max_distance))))
    rows = codes.select("code", F.inline(filed))

    def search(table: pa.Table) -> pa.Table:
        code = table["code"].to_numpy()
        group = _group_numbers(table["mask"].to_numpy(), table["pattern"].to_numpy())
        order = np.lexsort((gray_rank(code.view(np.uint64)), group))
        code, group = code[order], group[order]
        a, b = close_pairs(code.view(np.uint64), group, max_distance)
        root = local_roots(len(code), a, b)
        linked = np.flatnonzero(root != np.arange(len(code)))
        return pa.table({"code": code[linked], "other": code[root[linked]]})

    return map_groups(rows, ["mask", "pattern"], search, "code long, other long").distinct()


def block_masks(max_distance: int) -> list[int]:
    """Masks (as signed longs) of every choice of three blocks out of ``max_distance + 3``."""
    blocks = max_distance + 3
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [m - (m >> 63 << 64) for m in (sum(c) for c in combinations(masks, 3))]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of codes of one group that differ in at most ``limit`` bits.

    ``group`` numbers the groups from 0 in the order of the rows.
    """
    levels = [(codes, codes, np.arange(len(codes)), group)]  # bits all members have, bits any has, first child
    while len(levels[-1][3]) > 1 and (levels[-1][3][1:] == levels[-1][3][:-1]).any():
        every, some, _, of = levels[-1]
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(starts, np.diff(np.r_[starts, len(of)]))
        heads = np.flatnonzero(place % FANOUT == 0)
        levels.append((np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads), heads, of[heads]))
    top = len(levels) - 1
    found_a, found_b = [], []
    waiting = [(top, np.arange(len(levels[top][0])), np.arange(len(levels[top][0])))] if len(codes) else []
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            found_a.append(a[a < b])
            found_b.append(b[a < b])
            continue
        if len(a) * FANOUT * FANOUT > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        heads, below = levels[level][2], levels[level - 1]
        ends = np.r_[heads[1:], len(below[0])]
        wide = ends[b] - heads[b]
        count = (ends[a] - heads[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        x, y = heads[a][pair] + step // wide[pair], heads[b][pair] + step % wide[pair]
        ordered = x <= y
        x, y = x[ordered], y[ordered]
        every, some = below[0], below[1]
        differ = np.bitwise_count((every[x] & ~some[y]) | (every[y] & ~some[x]))
        near = differ <= limit
        waiting.append((level - 1, x[near], y[near]))
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (np.empty(0, np.int64),) * 2


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` rows joined by the pairs ``a, b``: the smallest row of each row's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def _group_numbers(*keys: np.ndarray) -> np.ndarray:
    change = np.zeros(len(keys[0]), bool)
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.cumsum(change)
