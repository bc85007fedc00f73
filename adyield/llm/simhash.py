"""Near-duplicate groups by 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.shared import connected_components, ship_package, stored

SEED = 42
BLOCK_WORDS = 1 << 17


def fingerprint_of(text: str, shingle_words: int) -> int:
    """Unsigned fingerprint: a bit is 1 if set in over half of the shingle hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK_WORDS):
        part = words[start : min(count, start + BLOCK_WORDS) + shingle_words - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        begins = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[min(shingle_words, len(part)) - 1 :].tolist()
        hashes = [xxhash.xxh64_intdigest(joined[b:e], SEED) for b, e in zip(begins, ends)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Signed 64-bit SimHash of lower-cased (A-Z) word shingles, repeats included.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle is one shingle; NULL, empty and blank texts have fingerprint 0.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprint(F.coalesce(text, F.lit("")))


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds each fingerprint once, in column ``fingerprint``. Pairs
    that differ in up to three bits agree in at least five of their eight
    bytes, position by position, hence in three bytes of the first or of the
    second half. The inverted index therefore lists fingerprints under the
    eight byte triples of the halves, where random fingerprints rarely meet.
    Pairs that meet are tallied over all eight positions; those that reach the
    guaranteed number of equal bytes are verified bit by bit.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3: the index relies on five equal bytes of eight")
    value = F.col("fingerprint")
    triples = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
    masks = [sum(0xFF << (8 * i) for i in t) for t in triples]
    keys = F.array(*(F.struct(F.lit(n).alias("posting"), value.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bytes"))
                     for n, m in enumerate(masks)))
    postings = prints.select(value, F.explode(keys).alias("key"))
    left = postings.select("key.posting", "key.bytes", value.alias("a"))
    right = postings.select("key.posting", "key.bytes", value.alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum(
        (F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)
    )
    met = (left["posting"] == right["posting"]) & (left["bytes"] == right["bytes"]) & (F.col("a") < F.col("b"))
    return (
        left.join(right, met & (equal_bytes >= 8 - max_distance) & (F.bit_count(differing) <= max_distance))
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links. ``fingerprint`` is written as 16 hexadecimal digits. Equal
    fingerprints are merged before the search, so a group of copies costs one
    entry. Rows without a ``doc_id`` never name a group that has another.
    """
    marked = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(prints, max_distance))
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each near-duplicate group.

    Columns stay as they are. Rows that share a ``doc_id`` stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")
