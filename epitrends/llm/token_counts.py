"""Token totals by source, language and tokenizer version, kept current from changes.

A change carries a document as it was and as it is now; an insert has no
before, a delete no after.  Both sides are tokenised and count with opposite
signs, so a batch boils down to small signed sums.  These are appended to the
store and count once the batch is entered in its list of commits; of several
commits of one batch only the last counts, so a repeated or restarted commit
changes nothing, and a repetition with the same changes ends before any text is
tokenised.  Totals are the sums over all batches.

A text is split only once, whatever the number of tokenizers: its pieces are
counted for all documents of a group, and each different piece is tokenised once.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrends.llm.batches import map_rows
from epitrends.llm.packing import WordEncoder, word_encoder
from epitrends.sources.tables import path_exists

CACHED_CHARACTERS = 27_000_000
GROUPS = ["source", "lang", "tokenizer"]


def inserts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a new document."""
    return docs.select(F.lit(None).cast("struct<source:string,lang:string,text:string>").alias("before"),
                       image().alias("after"))


def image() -> Column:
    """What counting needs of a document: source, language and text."""
    return F.struct(*(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))


def deltas(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Signed sums ``source, lang, tokenizer, documents, tokens`` of changes ``before, after``.

    ``tokenizers`` names the versions and their files.  A missing text counts
    as a document without tokens; missing sources and languages are groups.
    """
    signed = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")))).alias("side")) \
        .where("side.doc is not null").select("side.sign", "side.doc.*")

    def rows(signs: list, sources: list, langs: list, texts: list) -> Iterator[tuple]:
        groups: dict[tuple, tuple[Counter, list]] = {}
        for sign, source, lang, text in zip(signs, sources, langs, texts):
            pieces, documents = groups.setdefault((sign, source, lang), (Counter(), []))
            pieces.update(WordEncoder.SPACED_WORDS.findall(text or ""))
            documents.append(sign)
        for (sign, source, lang), (pieces, documents) in groups.items():
            for version, tokens in zip(tokenizers, token_counter(tuple(tokenizers.values())).count(pieces)):
                yield source, lang, version, sum(documents), sign * tokens

    counted = map_rows(signed.select("sign", "source", "lang", "text"), rows,
                       "source string, lang string, tokenizer string, documents long, tokens long")
    return counted.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenCounter:
    """Numbers of tokens of text pieces by several tokenizers, with those of recent pieces at hand.

    A piece's numbers are kept in one integer, ``BITS`` for each tokenizer, so
    that millions of pieces fit and are added up for all tokenizers at once.
    """

    BITS = 48

    def __init__(self, tokenizer_files: tuple[str, ...]):
        self.tokenizers = [word_encoder(file).tokenizer for file in tokenizer_files]
        self.known: dict[str, int] = {}
        self.characters = 0

    def count(self, pieces: dict[str, int]) -> list[int]:
        """Each tokenizer's tokens of all pieces, which occur so many times."""
        if self.characters > CACHED_CHARACTERS:
            self.known.clear()
            self.characters = 0
        if new := [p for p in pieces if p not in self.known]:
            self.characters += sum(map(len, new))
            numbers = [0] * len(new)
            for i, tokenizer in enumerate(self.tokenizers):
                coded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                numbers = [n + (len(c) << self.BITS * i) for n, c in zip(numbers, coded)]
            self.known.update(zip(new, numbers))
        total = sum(n * self.known[p] for p, n in pieces.items())
        return [total >> self.BITS * i & (1 << self.BITS) - 1 for i in range(len(self.tokenizers))]


@lru_cache(maxsize=1)
def token_counter(tokenizer_files: tuple[str, ...]) -> TokenCounter:
    """One counter per worker process, kept from task to task."""
    return TokenCounter(tokenizer_files)


def commit(changes: DataFrame, tokenizers: dict[str, str], store: str, batch: int) -> None:
    """Count ``changes`` as batch number ``batch`` of the store, in place of any earlier commit of it.

    The entry in the list of commits is a single row written last: before it
    the batch counts as it did, and sums of a commit that broke off never count.
    Where the batch's newest entry stands for the same changes and tokenizers,
    there is nothing to do.
    """
    spark = changes.sparkSession
    digest = changes.agg(F.sum(F.xxhash64("before", "after").cast("decimal(38,0)")), F.count(F.lit(1))).first()
    contents = repr((*map(str, digest), sorted(tokenizers.items())))
    if path_exists(spark, f"{store}/commits"):
        newest = spark.read.schema(COMMITS).parquet(f"{store}/commits").where(F.col("batch") == batch) \
            .agg(F.max_by("contents", "attempt")).first()[0]
        if newest == contents:
            return
    attempt = time.time_ns()
    mark = {"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt).cast("long")}
    deltas(changes, tokenizers).withColumns(mark).write.mode("append").parquet(f"{store}/sums")
    spark.createDataFrame([(batch, attempt, contents)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


COMMITS = "batch long, attempt long, contents string"


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; emptied groups are left out."""
    valid = spark.read.schema(COMMITS).parquet(f"{store}/commits") \
        .groupBy("batch").agg(F.max("attempt").alias("attempt"))
    schema = "source string, lang string, tokenizer string, documents long, tokens long, batch long, attempt long"
    return spark.read.schema(schema).parquet(f"{store}/sums").join(valid, ["batch", "attempt"]).groupBy(*GROUPS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
        .where("documents != 0 or tokens != 0")
