"""Encodes text into SentencePiece ids and decodes them, for models of either kind.

An Aho-Corasick automaton over the pieces reports, at every character, all
pieces that end there.  One pass relaxes the best score of each position
through them.  In a unigram model scores are log-probabilities and every piece
competes.  In a BPE model scores are merge ranks, and a piece may follow another
only where merging the two side by side would leave them apart; that admits a
single path, the one the merges themselves would build.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from epitrends.llm.batches import parts

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000


class KnownWords(dict):
    """Ids of words by text, worked out at first sight; starts anew when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class PieceCodec:
    """Encoder and decoder of one model file; recent words are kept with their ids."""

    def __init__(self, model_file: str, merges: bool | None = None):
        model = SentencePieceProcessor(model_file=model_file)
        self.model = model
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        ranked = all(score == int(score) for score in self.scores.values())
        self.merges = ranked if merges is None else merges  # merge ranks are whole numbers, log-probabilities aren't
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = model.is_byte(self.bytes[0])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Words can be encoded one by one unless some piece reaches from one into the next.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.chunks = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.by_words = not crossing
        self.known_chunks = KnownWords(self._encode_chunk)
        self.known_words = KnownWords(lambda word: self._encode_chunk(SPACE + word))
        self.stay_apart = lru_cache(maxsize=300_000)(self._stay_apart)
        self.surface = [self._surface(i) for i in range(model.get_piece_size())]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit numbers; none for a missing or empty text."""
        if not text:
            return b""
        text = self.model.normalize(text)
        if self.by_words and text.startswith(SPACE) and SPACE * 2 not in text:
            return b"".join(map(self.known_words.__getitem__, text[1:].split(SPACE)))
        return b"".join(map(self.known_chunks.__getitem__, self.chunks.findall(text)))

    def _encode_chunk(self, chunk: str) -> bytes:
        return array("i", self._ids(self.segment(chunk))).tobytes()

    def segment(self, word: str) -> list[str]:
        """The best sequence of pieces; characters that no piece covers stand alone."""
        if self.merges and self.scores.keys() >= set(word):
            return self._merged(word)
        scores, merges = self.scores, self.merges
        best = [0.0] + [float("-inf")] * len(word)
        last = [""] * (len(word) + 1)

        def relax(end: int, piece: str, score: float) -> None:
            start = end - len(piece)
            total = best[start] + score
            if total > best[end] and (not merges or not start or self.stay_apart(last[start], piece)):
                best[end], last[end] = total, piece

        done = 0
        for at, piece in self.automaton.iter(word):
            while done < at:  # all pieces that end before this one are in
                done += 1
                if word[done - 1] not in scores:
                    relax(done, word[done - 1], self.unknown_score)
            relax(at + 1, piece, scores[piece])
        while done < len(word):
            done += 1
            if word[done - 1] not in scores:
                relax(done, word[done - 1], self.unknown_score)
        return self._path(last)

    def _merged(self, word: str) -> list[str]:
        """``segment`` for merge ranks and known characters: the first piece admitted at a position is the only one."""
        last, stay_apart = [""] * (len(word) + 1), self.stay_apart
        for at, piece in self.automaton.iter(word):
            if not last[at + 1]:
                start = at + 1 - len(piece)
                if not start or last[start] and stay_apart(last[start], piece):
                    last[at + 1] = piece
        return self._path(last)

    @staticmethod
    def _path(last: list[str]) -> list[str]:
        pieces, at = [], len(last) - 1
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first."""
        text = b"".join([self.surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") and self.model.normalize("a").startswith(SPACE) else text

    def _ids(self, pieces: list[str]) -> list[int]:
        ids = [self.ids.get(piece, -1) for piece in pieces]
        if -1 not in ids:
            return ids
        unknown = (lambda p: [self.bytes[b] for b in p.encode()]) if self.has_bytes else lambda p: [self.model.unk_id()]
        return [i for piece, known in zip(pieces, ids) for i in ([known] if known >= 0 else unknown(piece))]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces in score order ends in just these two."""
        parts = [*left, *right]
        while len(parts) > 1:
            joined = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            top = max(joined)
            if top == float("-inf"):
                break
            at = joined.index(top)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def _surface(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return (" ⁇ " if self.model.is_unknown(i) else self.model.id_to_piece(i).replace(SPACE, " ")).encode()


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per worker process, kept from task to task."""
    return PieceCodec(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids``: the piece ids of every text; an empty list for a missing or empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            coded = [codec(model_file).encode(t) for t in part["text"].to_pylist()]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``; missing ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            texts = [codec(model_file).decode(np.array([] if i.values is None else i.values, np.int64)) for i in part["ids"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
