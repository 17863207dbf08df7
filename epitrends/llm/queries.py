"""Queries over the given tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``.  Where an operator returns texts or spans, the query
derives compact columns (counts and digests) from them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrends.llm import (mixing, neighbours, packing, pages, quality, ranking, secrets, sentencepieces, simhash,
                           suffix_arrays, suffix_automata)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.decode(sentencepieces.encode(read(spark, data_dir, "documents"), model), model)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id among its near copies (2 bits or fewer apart)."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and verdict; the labelled good documents are the trusted ones."""
    docs = read(spark, data_dir, "documents")
    ratios = quality.log_ratios(docs, quality.trusted_documents(read(spark, data_dir, "labels")))
    return quality.judge(docs, ratios)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.scan(read(spark, data_dir, "documents"))

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans(F.filter("secrets", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), word_tokenizer(tokenizer_dir))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The word-level BPE file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur more than once in the corpus."""
    found = suffix_arrays.remove_repeats(read(spark, data_dir, "documents"), length=400, later_only=False)
    return found.select("doc_id", "n_bytes", _covered("removed").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that occurred earlier in the corpus."""
    found = suffix_automata.remove_seen_passages(read(spark, data_dir, "documents"), length=20)
    return found.select("doc_id", "n_words", _covered("removed").alias("n_removed"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    return pages.extract(read(spark, data_dir, "pages")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2 and 1 in turn."""
    return mixing.taken_words(read(spark, data_dir, "documents"), weights=(5, 2, 1), most=3.0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return ranking.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)
