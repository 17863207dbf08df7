"""Packs tokenised documents into training sequences with next to no empty places.

The packing works on the histogram of piece lengths, which has at most one row
per possible length whatever the corpus holds.  For each sequence the longest
waiting piece is set, a bitset subset-sum over the other available lengths
finds the fullest combination that fits beside it (minimum bin slack), and that
combination is taken out as often as the histogram allows.  Pieces then look up
their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows, stored

ROWS_PER_RANKING = 10_000
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, with the ids of recent words at hand.

    It suits tokenizers that drop white space, whose ids are those of the
    white-space separated words one after the other, and byte-level ones, which
    join one space to the word after it.  Where a tokenizer ignores case and
    parts words from the symbols behind them, "Word", "word," and "word" are
    tokenised once.
    """

    LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
    SYMBOLS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    # In UTF-8 the letters beyond z are \xc3 and a second byte.
    PLAIN_WORD = re.compile(rb"([A-Za-z\xc3\x80-\x96\x98-\xb6\xb8-\xbf]*+)([!-/:-@\[-`{-~]*+)")
    SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.parts_words = not self.keeps_space and self._parts_plain_words()
        self.known: dict[bytes | str, bytes] = {}

    def _parts_plain_words(self) -> bool:
        """Whether plain words have the ids of their lower-case letters and then those of the symbols behind."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not normalizer or not splitter:
            return False
        letters = "".join(c for c in map(chr, range(256)) if re.match(f"[{self.LETTERS}]", c))
        folded = "".join(c.lower() if c.isascii() else c for c in letters)
        apart = all(any(at == len(letters) for _, (at, _) in splitter.pre_tokenize_str(letters + s)) for s in self.SYMBOLS)
        added = (t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        return apart and normalizer.normalize_str(letters) == normalizer.normalize_str(folded) \
            and not any(map(self.PLAIN_WORD.fullmatch, added))

    def words(self, text: bytes) -> list[bytes] | list[str]:
        return self.SPACED_WORDS.findall(text.decode()) if self.keeps_space else text.split()

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        for text in texts:
            words = self.words(text or b"")
            known = self.known
            new = set(words).difference(known)
            if new:
                if len(known) > CACHED_WORDS:
                    known.clear()
                    new = set(words)
                if self.parts_words:
                    self._learn_parts(new)
                else:
                    self._learn(new)
            yield b"".join(map(known.__getitem__, words))

    def _learn_parts(self, new: set[bytes]) -> None:
        known, plain, parts = self.known, [], set()
        for word in new:
            if found := self.PLAIN_WORD.fullmatch(word):
                letters, symbols = found.groups()
                letters = letters.lower()
                plain.append((word, letters, symbols))
                parts.add(letters)
                parts.add(symbols)
            else:
                parts.add(word)
        self._learn(parts.difference(known))
        for word, letters, symbols in plain:
            known[word] = known[letters] + known[symbols]

    def _learn(self, new: set[bytes] | set[str]) -> None:
        coded_words = self.tokenizer.encode_batch_fast(
            list(new) if self.keeps_space else [w.decode() for w in new], add_special_tokens=False)
        for word, coded in zip(new, coded_words):
            ids = coded.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens and an end mark, cut where too long.

    Only documents of more than ``capacity`` tokens are cut.  A missing or
    empty text is its end mark alone.  ``ids`` holds little-endian unsigned
    32-bit numbers.  Repeated rows are packed as documents of their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for i, coded in zip(ids, word_encoder(tokenizer_file).encode(texts)):
            coded += end
            for piece, at in enumerate(range(0, len(coded), 4 * capacity)):
                part = coded[at:at + 4 * capacity]
                yield i, piece, at // 4, len(part) // 4, part

    return map_rows(docs.select("doc_id", docs["text"].cast("binary")), rows,
                    "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each needs a ``length`` from 1 to ``capacity``.

    Offsets of a sequence leave no gaps.  All other columns pass through, but
    places from an earlier packing are replaced; pieces of one length are
    interchangeable.
    """
    pieces = stored(pieces.drop("sequence_id", "offset")).select("length", F.struct("*").alias("piece"))
    counts = pieces.groupBy("length").count().collect()  # one row per length at most
    slots = fill_sequences({r["length"]: r["count"] for r in counts}, capacity)
    keys = np.array([(length << 40) + rank for length, rank, _, _ in slots], np.int64)
    sequences = np.array([s[2] - s[1] for s in slots], np.int64)
    offsets = np.array([s[3] for s in slots], np.int64)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy()
        slot = np.searchsorted(keys, (length.to_numpy() << 40) + ranks, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[slot] + ranks), pa.array(offsets[slot])],
                                          names=["sequence_id", "offset"])

    ranked = _ranked(pieces, sum(r["count"] for r in counts))
    return ranked.withColumn("_place", place("length", "_rank")).select("piece.*", "_place.*")


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns sorted runs ``(length, first rank, first sequence, offset)``: the
    piece of that rank lies in that sequence, the next in the next one.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        chosen = [longest, *fullest_combination(left, longest, capacity - longest)]
        need = {length: chosen.count(length) for length in set(chosen)}
        times = min(left[length] // n for length, n in need.items())
        offset = 0
        for length in chosen:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        for length, n in need.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return sorted(runs)


def fullest_combination(left: dict[int, int], taken: int, room: int) -> list[int]:
    """Lengths, among those left beside one ``taken`` piece, whose sum comes closest to ``room`` from below."""
    reachable = 1  # bit s is set when some combination adds up to s
    steps: list[tuple[int, int]] = []
    within = (1 << room + 1) - 1
    for length in sorted((n for n in left if n <= room), reverse=True):
        for _ in range(min(left[length] - (length == taken), room // length)):
            wider = (reachable | reachable << length) & within
            if wider == reachable:
                break
            steps.append((length, reachable))
            reachable = wider
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``_rank``, from 0 among the pieces of equal length.

    Lengths are ranked in parts of about ``ROWS_PER_RANKING`` rows, so that a
    length which many copies share is spread over tasks.
    """
    parts = total // ROWS_PER_RANKING + 1
    mixed = pieces.withColumn("_mix", F.xxhash64("piece")).withColumn("_part", F.pmod("_mix", F.lit(parts)))
    before = mixed.groupBy("length", "_part").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_mix")) - 1
    return mixed.join(before, ["length", "_part"]).withColumn("_rank", within + F.col("_before"))
