"""A training-data pipeline: from raw documents to sampled token sequences.

Toxic documents go, then copies and near-copies; what is left is mixed by source
and segmented. Every stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import exact_dedup, mixing, sampled_pieces, simhash, toxicity
from adyield.llm.queries import tokenizer_file
from adyield.llm.shared import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 in a model learnt from the ``labels`` table."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return toxicity.without_toxic(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until their sources reach their target weights."""
    return mixing.mix(docs)


def segment(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with one sampled segmentation each."""
    found = sampled_pieces.sample_pieces(F.col("text"), F.col("doc_id"), tokenizer_file("piece_bpe_32k.model"))
    kept = [c for c in docs.columns if c not in ("pieces", "lossless")]
    return docs.select(*kept, found.alias("found")).select(*kept, "found.pieces", "found.lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", segment),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each to the written result of the one before."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
