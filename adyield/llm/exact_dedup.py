"""Exact deduplication through a minimal perfect hash index of known digests.

The index splits the distinct SHA-256 digests into blocks by hash. Each block
is one row: a minimal perfect hash function (hash and displace) and, in slot
order, the full digests with the ``doc_id`` that stays and the number of
copies. A lookup computes a slot and compares all 32 bytes stored there, so a
digest that the index does not hold is never taken for one that it does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.shared import ship_package, stored

DIGESTS_PER_BLOCK = 50_000
LOOKUPS_PER_TASK = 200_000
MAX_HOT_BLOCKS = 1_000
NO_ID = -(1 << 63)


def digest(text: Column) -> Column:
    """Binary SHA-256 of the text in UTF-8; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def block_of(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int")


def _hashes(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = digests.reshape(-1, 32).view("<u8")
    return words[:, 0], words[:, 1], words[:, 2] | np.uint64(1)


def _slots(second: np.ndarray, third: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
    """Slots that change independently for every digest as ``shift`` does."""
    mixed = second + shift * third
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(n)


def displacements(digests: np.ndarray) -> np.ndarray:
    """One number per bucket that sends the distinct ``digests`` to distinct slots
    ``0 .. n-1``. Buckets of one digest name their slot directly, as ``-slot - 1``."""
    first, second, third = _hashes(digests)
    n = len(first)
    buckets = max(1, n // 3)
    of = (first % np.uint64(buckets)).astype(np.int64)
    order, sizes = np.argsort(of, kind="stable"), np.bincount(of, minlength=buckets)
    begins = np.cumsum(sizes) - sizes
    taken, shifts = np.zeros(n, dtype=bool), np.zeros(buckets, dtype=np.int64)
    free = None
    for bucket in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[bucket])
        if size == 0:
            break
        keys = order[begins[bucket] : begins[bucket] + size]
        if size == 1:
            free = iter(np.flatnonzero(~taken).tolist()) if free is None else free
            shifts[bucket] = -next(free) - 1
            continue
        start, found = 0, -1
        while found < 0:
            tries = np.arange(start, start + 32, dtype=np.uint64)[:, None]
            slots = _slots(second[keys], third[keys], tries, n)
            ordered = np.sort(slots, axis=1)
            fits = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            found = int(fits.argmax()) if fits.any() else -1
            start += 32
        shifts[bucket] = start - 32 + found
        taken[slots[found]] = True
    return shifts


def slots_of(digests: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The slot of each digest; any slot for digests outside the indexed set."""
    first, second, third = _hashes(digests)
    shift = shifts[(first % np.uint64(len(shifts))).astype(np.int64)]
    hashed = _slots(second, third, shift.clip(min=0).astype(np.uint64), n)
    return np.where(shift < 0, -shift - 1, hashed.astype(np.int64))


def _packed(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 32)


def build_index(entries: DataFrame, blocks: int) -> DataFrame:
    """One row per block from distinct ``digest`` values with ``keep_id`` and ``copies``."""
    ship_package(entries.sparkSession)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        digests = _packed(group["digest"])
        shifts = displacements(digests)
        at = np.argsort(slots_of(digests, shifts, len(digests)))
        keep = group["keep_id"].fillna(NO_ID).to_numpy(np.int64)
        return pd.DataFrame({
            "block": [int(group["block"].iat[0])],
            "shifts": [shifts.tobytes()],
            "digests": [digests[at].tobytes()],
            "keep_ids": [keep[at].tobytes()],
            "copies": [group["copies"].to_numpy(np.int64)[at].tobytes()],
        })

    keep = F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id")
    return entries.select("digest", keep, "copies", block_of(F.col("digest"), blocks).alias("block")).groupBy(
        "block"
    ).applyInPandas(build, "block int, shifts binary, digests binary, keep_ids binary, copies binary")


def look_up(rows: DataFrame, index: DataFrame, blocks: int, hot: dict[int, int], shares: int) -> DataFrame:
    """``rows`` (``doc_id``, ``digest``) with the ``keep_id`` and ``copies`` of their
    index entry, NULL where the index has none, and ``first``: false for repeats of
    a row under one ``doc_id``.

    The rows of a block are dealt out over ``shares`` tasks, those of the blocks in
    ``hot`` over as many as they name, and each task gets a copy of the block.
    """
    ship_package(rows.sparkSession)

    def find(group: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"doc_id": group["doc_id"], "digest": group["digest"]})
        out["keep_id"], out["copies"] = pd.Series(pd.NA, out.index, "Int64"), pd.Series(pd.NA, out.index, "Int64")
        out["first"] = ~out.duplicated()
        if len(block) and len(group):
            entry = block.iloc[0]
            known, asked = np.frombuffer(entry["digests"], np.uint8).reshape(-1, 32), _packed(group["digest"])
            at = slots_of(asked, np.frombuffer(entry["shifts"], np.int64), len(known))
            found = (known[at] == asked).all(axis=1)
            keep = np.frombuffer(entry["keep_ids"], np.int64)[at]
            out["keep_id"] = pd.Series(keep, out.index, "Int64").where(found & (keep != NO_ID))
            out["copies"] = pd.Series(np.frombuffer(entry["copies"], np.int64)[at], out.index, "Int64").where(found)
        return out

    pairs = [x for block, n in hot.items() for x in (F.lit(block), F.lit(n))]
    of_block = F.coalesce(F.create_map(*pairs)[F.col("block")], F.lit(shares)) if pairs else F.lit(shares)
    dealt = rows.select("doc_id", "digest", block_of(F.col("digest"), blocks).alias("block")).withColumn(
        "share", F.pmod(F.xxhash64("doc_id"), of_block).cast("int")
    )
    copied = index.withColumn("share", F.explode(F.sequence(F.lit(0), (of_block - 1).cast("int"))))
    return dealt.groupBy("block", "share").cogroup(copied.groupBy("block", "share")).applyInPandas(
        find, "doc_id long, digest binary, keep_id long, copies long, first boolean"
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of rows with the same text, byte for byte, the one with the largest
    ``doc_id`` stays; NULL text equals empty text and a missing ``doc_id`` is
    below all others. Of rows repeated under one ``doc_id`` a single one stays.
    The digests that occur more than once are indexed; rows that the index does
    not know are groups of their own.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest")), "digests")
    entries = stored(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")).where("copies > 1"),
        "repeated-digests",
    )
    total, known = rows.count(), entries.count()
    blocks = max(1, math.ceil(known / DIGESTS_PER_BLOCK))
    # A block is hot when its copies exceed one thousandth of all rows, so there are at most a thousand.
    limit = max(LOOKUPS_PER_TASK, total // MAX_HOT_BLOCKS)
    shares = max(1, math.ceil(total / blocks / LOOKUPS_PER_TASK))
    weights = entries.groupBy(block_of(F.col("digest"), blocks).alias("block")).agg(F.sum("copies").alias("n"))
    hot = {r["block"]: shares + math.ceil(r["n"] / limit) for r in weights.where(F.col("n") > limit).collect()}
    index = stored(build_index(entries, blocks), "digest-index")
    alone = F.col("copies").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return look_up(rows, index, blocks, hot, shares).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, chosen as in ``mark_copies``. Columns stay as they are."""
    def key(doc_id: Column) -> Column:
        return F.coalesce(doc_id.cast("long"), F.lit(NO_ID)).alias("key")

    kept = mark_copies(docs).where("kept").select(key(F.col("doc_id")), F.unhex("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key(docs["doc_id"]), digest(docs["text"]).alias("digest"))
    # The join leaves rows grouped by both keys, so repeats under one doc_id go without another shuffle.
    return rows.join(kept, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("row.*")
