"""Finds the places where passages of a fixed length repeat, across a whole corpus.

A passage is a window of ``length`` units (bytes or words).  Each window is
filed under the smallest hash among its shingles, so equal windows always meet
under one key, and neighbouring windows mostly share theirs: a text falls into
slices, each a run of windows with one key.  Then

1. slices that are equal as a whole are settled by their digests;
2. of the slices that share a key but differ, one of each kind is compared with
   the others (and one that holds its key twice with itself) by the caller's method (a suffix array or a suffix automaton),
   many small groups at a time;
3. keys under which more different slices meet than one comparison should hold
   are settled window by window, by digests, with the same result.

Rows without a ``doc_id`` come before all others.  Rows that repeat a
``doc_id`` with another text are told apart by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrends.llm.batches import map_groups, map_rows, same_document, stored

MIX = np.uint64(0x9E3779B97F4A7C15)
POSITION_BITS = 21
UNITS_AT_ONCE = 1 << POSITION_BITS - 1
TAG_BITS = 24
SLICE = "key long, digest long, doc_id long, place long, windows int, state int"
OPEN, SETTLED, FOLDED = 0, 1, 2  # folded: the slice may repeat within itself


@dataclass(frozen=True)
class Units:
    """Texts laid end to end, as units: ``starts`` and ``ends`` are byte offsets, None for single bytes."""

    buffer: bytes
    bounds: np.ndarray  # first unit of each text, then the number of units
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    codes: np.ndarray | None = None

    def hashes(self, lo: int, hi: int) -> np.ndarray:
        if self.codes is not None:
            return self.codes[lo:hi]
        return (np.frombuffer(self.buffer, np.uint8, hi - lo, lo).astype(np.uint64) + np.uint64(1)) * MIX

    def cut(self, first: int, end: int) -> bytes:
        """The bytes of units ``first`` to ``end`` (exclusive)."""
        return self.buffer[first:end] if self.starts is None else self.buffer[self.starts[first]:self.ends[end - 1]]


def byte_units(texts: list[bytes]) -> Units:
    return Units(b"".join(texts), np.cumsum([0, *map(len, texts)]))


def word_units(texts: list[bytes]) -> Units:
    """Words between ASCII white space; the buffer joins them by single spaces."""
    split = [t.split() for t in texts]
    words = [w for ws in split for w in ws]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return Units(b" ".join(words), np.cumsum([0, *map(len, split)]), np.r_[0, ends[:-1] + 1][:len(words)], ends,
                 (np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)) * MIX)


@dataclass(frozen=True)
class Passages:
    """What repeats and how it is compared.

    ``find(pieces, windows)`` gets byte slices in corpus order, many of them,
    with the number of windows in each; it says for every window whether an
    earlier (``later_only``) or any other equal window is among them.
    """

    length: int
    shingle: int
    units: Callable[[list[bytes]], Units]
    find: Callable[[list[bytes], np.ndarray], np.ndarray]
    later_only: bool
    most_slices: int

    def repeated(self, docs: DataFrame) -> DataFrame:
        """``doc_id, tag, spans``: for texts with repeated windows, ``spans`` lists unit ranges they cover.

        With ``later_only`` the first window of each kind isn't counted as
        repeated.  Ranges may overlap.
        """
        texts = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
        settled = stored(self._settle(map_rows(texts, self._slices, SLICE)))
        differing = settled.where("others > 1")
        spans = settled.where("repeated").select("doc_id", "place", "windows") \
            .union(self._compare(texts, differing.where(F.col("others") <= self.most_slices)))
        crowded = differing.where(F.col("others") > self.most_slices)
        if not crowded.isEmpty():
            single = self._of_documents(texts, crowded, self._single_windows, SLICE)
            spans = spans.union(self._settle(single).where("repeated").select("doc_id", "place", "windows"))
        return spans.groupBy("doc_id", _tag_of_place().alias("tag")).agg(F.collect_list(F.struct(
            _start_of_place().alias("start"), (_start_of_place() + F.col("windows") + self.length - 1).alias("end"),
        )).alias("spans"))

    def _slices(self, ids: list, texts: list) -> Iterator[tuple]:
        """Slices of a batch; those equal to an earlier one of the batch are settled on the spot."""
        texts = [t or b"" for t in texts]
        units = self.units(texts)
        owner, first, windows, key, folded = (np.concatenate(c) for c in zip(
            *(self._runs(units, lo) for lo in range(0, max(1, int(units.bounds[-1])), UNITS_AT_ONCE))))
        digest = np.array([_digest(units.cut(a, a + n + self.length - 1))
                           for a, n in zip(first.tolist(), windows.tolist())], np.int64)
        doc = np.array([-(1 << 63) if i is None else i for i in ids], np.int64)[owner]
        start = first - units.bounds[owner]
        order = np.lexsort((start, doc, digest, key))
        same = np.zeros(len(order), bool)
        same[1:] = (key[order][1:] == key[order][:-1]) & (digest[order][1:] == digest[order][:-1])
        head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
        if self.later_only:  # rows that repeat a doc_id hold the same place, which is not a later one
            same &= (doc[order] != doc[head]) | (start[order] != start[head])
            copied = np.zeros(len(order), bool)
        else:
            copied = np.zeros(len(order), bool)
            copied[head[same]] = True
        done = np.zeros(len(order), bool)
        done[order] = same
        joins = np.zeros(len(order), bool)  # settled slices that go on where the last one ended become one row
        joins[1:] = done[1:] & done[:-1] & (owner[1:] == owner[:-1]) & (first[1:] == first[:-1] + windows[:-1])
        heads = np.flatnonzero(~joins)
        windows = np.add.reduceat(windows, heads) if len(heads) else windows
        tags = [_tag(t) for t in texts]
        for at, n in zip(heads.tolist(), windows.tolist()):
            place = int(start[at]) << TAG_BITS | tags[owner[at]]
            i = ids[owner[at]]
            if done[at]:
                yield _digest(b"%d %d" % (i or 0, place)), 0, i, place, n, SETTLED
            else:
                yield int(key[at]), int(digest[at]), i, place, n, FOLDED if folded[at] else OPEN
                if copied[at]:
                    yield _digest(b"%d %d" % (i or 0, place)), 0, i, place, n, SETTLED

    def _runs(self, units: Units, lo: int) -> tuple[np.ndarray, ...]:
        """Runs of windows that start in one stretch: owner, first unit, number, key, and if it holds the key twice."""
        total = int(units.bounds[-1])
        hi = min(total, lo + UNITS_AT_ONCE + self.length - 1)
        n = hi - lo - self.length + 1
        if n <= 0:
            return (np.empty(0, np.int64),) * 5
        shingles = _shingle_hashes(units.hashes(lo, hi), self.shingle)
        left, right = _smallest_places(shingles, self.length - self.shingle + 1)
        key = shingles[left].view(np.int64)
        texts = np.arange(len(units.bounds) - 1)
        inside = np.clip(units.bounds, lo, hi) - lo
        owner = np.repeat(texts, np.diff(inside))
        whole = owner[:n] == owner[self.length - 1:self.length - 1 + n]
        change = np.ones(n, bool)
        change[1:] = (key[1:] != key[:-1]) | (owner[1:n] != owner[:n - 1]) | (whole[1:] != whole[:-1])
        place = np.arange(n)
        change |= (place - np.maximum.accumulate(np.where(change, place, 0))) % (4 * self.length) == 0
        first = np.flatnonzero(change)
        windows = np.diff(np.r_[first, n])
        first, windows = first[whole[first]], windows[whole[first]]
        return owner[first], first + lo, windows, key[first], left[first] != right[first + windows - 1]

    def _settle(self, slices: DataFrame) -> DataFrame:
        """Slices with ``repeated``, and ``others``: how many different slices share the key.

        ``others`` is set on the first of each kind only, and is 2 at least where a slice may repeat itself.  Rows with neither are left out.
        Dealt by key, slices lie right for both windows and move only once.
        """
        kind = Window.partitionBy("key", "digest").orderBy("doc_id", "place")
        in_key = Window.partitionBy("key")
        is_first = F.row_number().over(kind) == 1
        if self.later_only:
            head = F.struct(F.first("doc_id").over(kind).alias("d"),
                            F.shiftright(F.first("place").over(kind), TAG_BITS).alias("s"))
            repeated = ~head.eqNullSafe(F.struct(F.col("doc_id").alias("d"), _start_of_place().alias("s")))
        else:
            repeated = ~is_first | F.lead("place").over(kind).isNotNull()
        return slices.repartition("key").withColumn("first", is_first) \
            .withColumn("repeated", (F.col("state") == SETTLED) | repeated) \
            .withColumn("others", F.when(F.col("first"), F.greatest(
                F.sum(F.col("first").cast("int")).over(in_key), F.when(F.col("state") == FOLDED, 2)))) \
            .where("repeated or others > 1").select("key", "doc_id", "place", "windows", "repeated", "others")

    def _compare(self, texts: DataFrame, slices: DataFrame) -> DataFrame:
        """Repeated windows of slices that share a key but differ."""
        def search(table: pa.Table) -> pa.Table:
            table = table.filter(_first_of_place(table))  # repeated rows bring their pieces again
            windows = table["windows"].to_numpy()
            found = self.find(table["piece"].to_pylist(), windows)
            owner = np.repeat(np.arange(len(windows)), windows)
            change = np.ones(len(found), bool)
            change[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(change)
            length = np.diff(np.r_[first, len(found)])[found[first]]
            first = first[found[first]]
            begin = np.cumsum(windows) - windows
            rows = owner[first]
            place = table["place"].to_numpy()[rows] + ((first - begin[rows]) << TAG_BITS)
            return pa.table({"doc_id": table["doc_id"].combine_chunks().take(pa.array(rows)),
                             "place": place, "windows": length.astype(np.int32)})

        pieces = self._of_documents(texts, slices, self._pieces,
                                    "key long, doc_id long, place long, windows int, piece binary")
        return map_groups(pieces, ["key"], search, "doc_id long, place long, windows int",
                          order=("doc_id", "place"), max_rows=50_000, max_bytes=3_000_000)

    def _of_documents(self, texts: DataFrame, slices: DataFrame, rows: Callable, schema: str) -> DataFrame:
        """``rows`` of every text that has ``slices``, given with them."""
        wanted = slices.groupBy("doc_id", _tag_of_place().alias("tag")) \
            .agg(F.collect_set(F.struct("key", "place", "windows")).alias("slices"))
        tagged = texts.withColumn("tag", tag(F.col("text")))
        joined = tagged.join(wanted, same_document(tagged, wanted, ("doc_id", "tag"))) \
            .select(tagged["doc_id"], "text", "slices")
        return map_rows(joined, rows, schema)

    def _pieces(self, ids: list, texts: list, slices: list) -> Iterator[tuple]:
        for i, text, wanted in zip(ids, texts, slices):
            units = self.units([text])
            for s in wanted:
                at = s["place"] >> TAG_BITS
                yield s["key"], i, s["place"], s["windows"], units.cut(at, at + s["windows"] + self.length - 1)

    def _single_windows(self, ids: list, texts: list, slices: list) -> Iterator[tuple]:
        for i, text, wanted in zip(ids, texts, slices):
            units = self.units([text])
            for s in wanted:
                for place in range(s["place"], s["place"] + (s["windows"] << TAG_BITS), 1 << TAG_BITS):
                    window = units.cut(place >> TAG_BITS, (place >> TAG_BITS) + self.length)
                    other = xxhash.xxh64_intdigest(window)
                    yield _digest(window), other - (other >> 63 << 64), i, place, 1, OPEN


def tag(text: Column) -> Column:
    """A short hash that tells apart texts under one doc_id."""
    return F.pmod(F.xxhash64(text), F.lit(1 << TAG_BITS))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` as bytes (missing: empty), and ``spans`` or NULL."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.withColumn("tag", tag(F.col("text")))
    return rows.join(spans, same_document(rows, spans, ("doc_id", "tag")), "left").select("row", "text", "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges made into maximal ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(units: list | bytes, spans: list[tuple[int, int]]) -> list:
    """The stretches of ``units`` between the spans."""
    edges = [0, *(edge for span in spans for edge in span), len(units)]
    return [units[a:b] for a, b in zip(edges[::2], edges[1::2])]


def _first_of_place(table: pa.Table) -> pa.Array:
    first = np.zeros(len(table), bool)
    first[:1] = True
    for column in ("key", "doc_id", "place"):
        values = table[column].fill_null(-(1 << 63)).to_numpy()
        first[1:] |= values[1:] != values[:-1]
    return pa.array(first)


def _tag(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text, 42) % (1 << 64) & ((1 << TAG_BITS) - 1)


def _tag_of_place() -> Column:
    return F.col("place").bitwiseAND(F.lit((1 << TAG_BITS) - 1))


def _start_of_place() -> Column:
    return F.shiftright("place", TAG_BITS)


def _digest(data: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(data)
    return value - (value >> 63 << 64)


def _shingle_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` codes in a row, by doubling."""
    span = 1
    while 2 * span <= size:
        codes = codes[:-span] * MIX + codes[span:]
        codes ^= codes >> np.uint64(29)
        span *= 2
    if span < size:
        codes = codes[:len(codes) - (size - span)] * MIX + codes[size - span:]
    codes = (codes ^ codes >> np.uint64(32)) * MIX
    return codes ^ codes >> np.uint64(29)


def _smallest_places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of the smallest value among every ``size`` hashes in a row.

    Hashes compare by their upper bits; the lower ones carry the place.
    """
    low = np.uint64((1 << POSITION_BITS) - 1)
    upper, place = hashes & ~low, np.arange(len(hashes), dtype=np.uint64)
    return tuple((flip ^ (_window_minimum(upper | (place ^ flip), size) & low)).astype(np.int64)
                 for flip in (np.uint64(0), low))


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row, by doubling."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:]) if span < size else values
