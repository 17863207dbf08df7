"""Finds credentials in text: three fixed patterns, and strings that compression shows to be novel.

Besides assignments, cloud access ids and long hexadecimal runs, a string is
reported when it stands just after a sensitive word and zstandard, primed with
common identifiers and the text around the string, saves next to nothing over
the same characters in random order: names, paths and words repeat something
already seen, keys don't.  Of what compression finds, names that are merely new
to the text are told from keys by their letter pairs.

Limits of that search: a string needs 16 characters, as shorter ones give
compression too little to go by, and must start within ``REACH`` characters
after the sensitive word.  About 1 in 100 random keys of 16 letters and digits
reads like words and is missed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that announce a credential, and the string that may be one.
SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key"
                       r"|(?<![a-z])(?:passphrase|pwd|credentials?|bearer|authorization|private_?key|access_?key"
                       r"|client_?secret|auth|signature|session_?id|cookie)(?![a-z])", re.I | re.A)
SENSITIVE_WORDS = (*ASSIGN_WORDS, "passphrase", "pwd", "credential", "bearer", "auth", "private", "access", "client",
                   "signature", "session", "cookie")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}", re.A)
REACH = 60
SURROUNDINGS = 400
NOVEL_SHARE = 0.8
LEAST_BYTES = 0.4  # a character; random digits, the smallest alphabet of keys, need 0.415
# The letter pairs that make up four fifths of English words and names in code; random letters hit a fifth of them.
WORD_PAIRS = frozenset("""
ab ac ad ai al am an ap ar as at be bl ca ce ch ck cl co ct de di do ea ec ed ee ef el em en ep er es et ex fi
fo ge ha he hi ho ia ic id ie il im in io ir is it ke la le li ll lo ls ly ma me mi mo mp na nc nd ne ng ni no
ns nt oc od ol om on op or os ot ou ow pa pe pl po pp pr pt ra re rg ri ro rr rs rt se si so sp ss st su ta te
th ti to tr ts tt tu ty ue ul um un up ur us ut va ve wi""".split())
WORDLIKE_SHARE = 0.6
# Names that are common in code and configuration and give nothing away.
IDENTIFIERS = b"""access_token refresh_token client_id client_secret authorization_code session_id private_key
public_key api_endpoint base_url username password credentials configuration environment production development
application/json content-type user-agent x-api-key bearer signature algorithm sha256 hmac base64 encode decode
get_session set_cookie http_only example placeholder changeme default undefined null true false localhost
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx 0000000000000000"""


@dataclass(frozen=True)
class Secret:
    """A span of a text in code points, end exclusive; ``value`` is where the part to hide starts."""

    kind: str
    start: int
    end: int
    value: int


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a text by start, then kind; spans of different kinds may overlap."""
    if not text:
        return []
    lowered = text.lower()
    found = []
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [Secret("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 8]
    found += [Secret("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if any(w in lowered for w in SENSITIVE_WORDS):
        found += _novel(text, found)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def novel_bytes(candidate: bytes, surroundings: bytes) -> int:
    """Bytes that the candidate adds to a frame primed with the identifiers and its surroundings."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + surroundings, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)
    return len(compressor.compress(candidate)) - len(compressor.compress(b""))


def is_novel(candidate: str, surroundings: str) -> bool:
    """Whether the candidate takes as many bytes as a random string of its own characters.

    Random keys take fewer bytes than characters once they are long, by the size of their alphabet.
    """
    shuffled = "".join(random.Random(0).sample(candidate, len(candidate)))
    own = novel_bytes(shuffled.encode(), b"")
    return own >= LEAST_BYTES * len(candidate) \
        and novel_bytes(candidate.encode(), surroundings.encode()) >= NOVEL_SHARE * own


def reads_like_words(candidate: str) -> bool:
    """Whether the candidate is mostly letters, in pairs that are common in words."""
    pairs = re.findall("(?=([a-z]{2}))", candidate.lower())
    return len(pairs) >= WORDLIKE_SHARE * len(candidate) \
        and sum(p in WORD_PAIRS for p in pairs) >= WORDLIKE_SHARE * len(pairs)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of spans.

    Whole texts are searched; a missing or empty text has no secrets, and
    repeated rows give repeated results.
    """
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for i, text in zip(ids, texts):
            yield i, [{"kind": s.kind, "start": s.start, "end": s.end, "value": s.value} for s in find_secrets(text)]

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, secrets array<struct<kind:string,start:long,end:long,value:long>>")


def redact(text: str | None, mark: str = "[REDACTED]") -> str | None:
    """The text with the value of every secret replaced by ``mark``; overlapping values become one mark."""
    parts, at = [], 0
    for start, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def redacted(text: Column) -> Column:
    """``redact`` as a column expression."""
    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return hide(text)


def _novel(text: str, known: list[Secret]) -> list[Secret]:
    found: list[Secret] = []
    judged: set[int] = set()
    taken = bytearray(len(text))
    for s in known:
        taken[s.start:s.end] = b"x" * (s.end - s.start)
    for word in SENSITIVE.finditer(text):
        for near in CANDIDATE.finditer(text, word.end(), word.end() + REACH + 16):  # 16: the shortest candidate
            start = near.start()
            if start in judged or found and start < found[-1].end:
                continue
            judged.add(start)
            end = CANDIDATE.match(text, start).end()
            if taken.find(b"x", start, end) >= 0:
                continue
            around = text[max(0, start - SURROUNDINGS):start] + text[end:end + SURROUNDINGS]
            if is_novel(text[start:end], around) and not reads_like_words(text[start:end]):
                found.append(Secret("novel", start, end, start))
    return found
