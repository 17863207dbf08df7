"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, sf_dir)`` and works on all rows
that the one before it kept; ``sf_dir`` holds the input tables.  All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrends.llm import packing, quality, secrets, simhash, suffix_arrays
from epitrends.llm.queries import read, word_tokenizer
from epitrends.sources.tables import run_folder, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and read like the labelled good ones."""
    ratios = quality.log_ratios(docs, quality.trusted_documents(read(spark, sf_dir, "labels")))
    return docs.where(quality.is_kept(docs["text"], ratios))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHashes are linked at two bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the later copies of passages of over 50 words, or of 400 bytes where words are long.

    51 words have 101 bytes at least: a letter each and the spaces between.
    """
    return suffix_arrays.without_repeats(docs, length=101, least_words=51, least_bytes=400)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with credentials replaced by a mark."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), secrets.redacted(docs["text"]).alias("new"))
    return suffix_arrays.with_new_text(rows, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces, ids included, with their places in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the shared folder and read again."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
