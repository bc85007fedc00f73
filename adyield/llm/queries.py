"""Corpus jobs over the ``documents`` table of a folder.

Every job reads all rows and whole texts. Tokenizer files lie in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import (
    exact_dedup, fill_in_middle, licences, linked_shards, minhash, mixing, sampled_pieces, sharding, simhash, token_counts, token_files, toxicity,
    vector_codes,
)
from adyield.llm.shared import documents, stored
from adyield.runtime import fresh_folder

END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, to find documents that exceed a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as compressed token files and returns their index."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.index_token_files(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixing.taken_words(documents(spark, tables_dir))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licences.scan_licences(documents(spark, tables_dir))


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(documents(spark, tables_dir))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of each document: its pieces, their number, and whether they decode to the text."""
    sampled = sampled_pieces.sample_pieces(F.col("text"), F.col("doc_id"), tokenizer_file("piece_bpe_32k.model"))
    found = documents(spark, tables_dir).select("doc_id", sampled.alias("sampled"))
    return found.select("doc_id", "sampled.pieces", F.size("sampled.pieces").alias("n_pieces"), "sampled.lossless")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups by SimHash: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=3, max_distance=3)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 shards of equal size, with equal texts together where they fit."""
    return sharding.shard_documents(documents(spark, tables_dir), shards=40)


def near_copy_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 shards of equal size that hold near copies together, so that each can be cleaned alone.

    One row per ``doc_id``: ``doc_id, size, component_id, shard``.
    """
    docs = documents(spark, tables_dir)
    groups = near_copies(spark, tables_dir).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    groups = stored(groups, "near-copy-groups")
    nodes = docs.groupBy(F.col("doc_id").alias("node")).agg(F.sum(sharding.stored_size(F.col("text"))).alias("size"))
    placed, _ = linked_shards.shard_linked(nodes, groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")), shards=40)
    return placed.join(groups, placed["node"].eqNullSafe(groups["doc_id"])).select("doc_id", "size", "component_id", "shard")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the ``labels`` table."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return toxicity.score_documents(documents(spark, tables_dir), labels)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree in 80% of their union."""
    return minhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=2, percent=80)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of the ``embeddings`` table and the error they make."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return vector_codes.report_codes(*vector_codes.compress(vectors, parts=8, entries=16, rounds=6))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, with a proof that it can be undone."""
    return fill_in_middle.report_middles(fill_in_middle.move_middles(documents(spark, tables_dir), seed=7))
