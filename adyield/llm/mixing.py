"""Mixing sources to target weights.

Every source is cut into blocks by a hash of ``doc_id``. A plan drawn from one
row per source and block size fixes how often each block is taken and how many
of a source's blocks each output shard gets. The rest are joins with that plan.
"""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: tuple[float, ...], max_repeats: float) -> dict:
    """Target words per source: all words shared by weight, none above
    ``max_repeats`` times its own size, the excess shared again among the others.

    Sources take the repeating ``weights`` in code point order, NULL last.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, open_, out = float(sum(sizes.values())), set(ordered), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_repeats * sizes[s]}
        for s in full or open_:
            out[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(out[s] for s in full)
        open_ -= full or open_
    return out


def draws(blocks: dict[int, int], target: float, seed: str) -> list[int]:
    """Block numbers in the order drawn: whole permuted passes over a source while
    they fit into ``target`` words, then each block of one more pass that still fits,
    and last the block, if any, that brings the total nearest to it."""
    rng, out, left, size = random.Random(seed), [], target, sum(blocks.values())
    order = sorted(blocks)
    while size and left >= size:
        rng.shuffle(order)
        out += order
        left -= size
    rng.shuffle(order)
    rest = []
    for block in order:
        if 0 < blocks[block] <= left:
            out.append(block)
            left -= blocks[block]
        else:
            rest.append(block)
    nearest = min(rest, key=lambda b: abs(left - blocks[b]), default=None)
    if nearest is not None and abs(left - blocks[nearest]) < left:
        out.append(nearest)
    return out


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks of each source for each shard: a tree of multivariate hypergeometric
    draws, each splitting its blocks between two halves of the shards."""
    if shards == 1:
        return [counts]
    half = shards // 2
    first = rng.multivariate_hypergeometric(counts, int(counts.sum()) * half // shards, method="marginals")
    return split_quotas(first, half, rng) + split_quotas(counts - first, shards - half, rng)


def block_of(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, shards: int = 64, seed: int = 0) -> DataFrame:
    """``of, at, source_size, target, shards`` for every source and block of ``docs``.

    ``shards`` lists the output shard of each time the mix takes the block, and
    is empty if it takes none. Sizes and targets are in words. NULL sources
    form one source. Only sums per source and block (``BLOCKS`` per source)
    reach the planner, however many rows there are, and equal tables give equal
    plans in whatever order their rows lie.
    """
    sums = docs.groupBy("source", block_of(F.col("doc_id"), seed).alias("block")).agg(F.sum(word_count(F.col("text"))).alias("size"))
    blocks: dict = {}
    for r in sums.collect():
        blocks.setdefault(r["source"], {})[r["block"]] = r["size"]
    ordered = sorted(blocks, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(blocks[s].values()) for s in ordered}
    wanted = targets(sizes, weights, max_repeats)
    drawn = {s: draws(blocks[s], wanted[s], f"{seed}/{s}") for s in ordered}
    counts = np.array([len(drawn[s]) for s in ordered], dtype=np.int64)
    quotas = split_quotas(counts, shards, np.random.default_rng(seed)) if ordered else []
    plan = []
    for number, s in enumerate(ordered):
        homes = (shard for shard, quota in enumerate(quotas) for _ in range(quota[number]))
        taken: dict = {b: [] for b in blocks[s]}
        for b, shard in zip(drawn[s], homes):
            taken[b].append(shard)
        rows = [{"at": b, "shards": found} for b, found in taken.items()]
        plan.append({"of": s, "source_size": sizes[s], "target": wanted[s], "blocks": rows})
    schema = "array<struct<of:string,source_size:long,target:double,blocks:array<struct<at:int,shards:array<int>>>>>"
    sources = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), schema)))
    return sources.select("of", "source_size", "target", F.inline("blocks"))


def taken_words(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes of a document, repeats included.
    """
    plan = plan_mix(docs, seed=seed, **options)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    same = sized["source"].eqNullSafe(plan["of"]) & (block_of(sized["doc_id"], seed) == plan["at"])
    return sized.join(plan, same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")
    )


def mix(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed documents, repeated as often as the mix takes them, in shard order
    and shuffled within each shard. Columns stay as they are."""
    plan = plan_mix(docs, seed=seed, **options).select("of", "at", F.posexplode("shards").alias("copy", "shard"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.source").eqNullSafe(plan["of"]) & (block_of(F.col("row.doc_id"), seed) == plan["at"])
    place = F.xxhash64("row.doc_id", "copy", F.lit(seed))
    placed = rows.join(plan, same).select("row", "shard", place.alias("place"))
    return placed.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")
