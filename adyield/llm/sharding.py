"""Putting documents into shards of equal size, linked documents together."""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.shared import stored

UNITS_PER_SHARD = 1024
LARGE = 64
ROWS_PER_RUN = 100_000


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for NULL, plus 16 for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def place_large(groups: dict[int, dict[int, int]], loads: list[int], capacity: float) -> dict[tuple[int, int], int]:
    """A shard for each part of each group (``{link: {part: size}}``), largest groups
    first. ``loads`` grows by what is placed.

    A group goes whole to the fullest shard that has room for it. If none has, it
    fills the emptiest shard and what is left of it is placed the same way, so it
    lies on as few shards as their room allows.
    """
    out = {}
    for link in sorted(groups, key=lambda g: (-sum(groups[g].values()), g)):
        left = sorted(groups[link].items(), key=lambda p: (-p[1], p[0]))
        while left:
            size = sum(n for _, n in left)
            fits = [s for s, load in enumerate(loads) if load + size <= capacity]
            shard = max(fits, key=lambda s: loads[s]) if fits else min(range(len(loads)), key=lambda s: loads[s])
            rest = []
            for part, n in left:
                if fits or loads[shard] + n <= capacity:
                    out[link, part] = shard
                    loads[shard] += n
                else:
                    rest.append((part, n))
            if len(rest) == len(left):  # not even the emptiest shard has room for a part
                part, n = rest.pop(0)
                out[link, part] = shard
                loads[shard] += n
            left = rest
    return out


def admit(units: dict[int, int], loads: list[int], capacity: float) -> dict[int, int]:
    """A shard for each unit that fits on the shard it asks for, ``unit // UNITS_PER_SHARD``,
    largest first. ``loads`` grows by what is admitted."""
    out = {}
    for unit in sorted(units, key=lambda u: (-units[u], u)):
        shard = unit // UNITS_PER_SHARD
        if loads[shard] + units[unit] <= capacity:
            out[unit] = shard
            loads[shard] += units[unit]
    return out


def fill_evenly(units: dict[int, int], loads: list[int]) -> dict[int, int]:
    """A shard for each unit: largest units first, each to the emptiest shard.
    ``loads`` grows by what is placed."""
    heap = [(load, s) for s, load in enumerate(loads)]
    heapq.heapify(heap)
    out = {}
    for unit in sorted(units, key=lambda u: (-units[u], u)):
        load, shard = heap[0]
        out[unit] = shard
        loads[shard] = load + units[unit]
        heapq.heapreplace(heap, (loads[shard], shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    The law is ``bytes``: shards hold near equal sums of ``size``. Documents
    with equal texts are linked; NULL counts as empty text. Balanced label
    propagation gathers them: rows start on the shard of their hash, and each
    group asks for the shard that holds most of it. All rows of a group are
    neighbours of each other, so the labels settle in one step. Groups that find
    their shard full move on whole to the emptiest. Only a group of more than
    1/``LARGE`` of a shard may be split, and only if no shard has room for it.
    Unlinked documents then fill the shards up evenly. ``slot`` numbers the rows
    of a shard from 0. Every row counts, also one repeated under its ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select("doc_id", stored_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.sha2(text, 256)).alias("link")),
        "sized-documents",
    )
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("start")
    cells = rows.groupBy("link", start).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    capacity = (total["size"] or 0) / shards
    by_link = Window.partitionBy("link")
    most = F.max(F.struct("size", (-F.col("start")).alias("shard"))).over(by_link)
    groups = cells.select(
        "link", F.col("start").alias("from"), F.sum("n").over(by_link).alias("rows"), F.sum("size").over(by_link).alias("all"),
        (-most["shard"]).alias("wanted"),
    ).where("rows > 1")

    # Rows are placed in units: parts of one large group, small groups that ask for the same shard, or unlinked rows.
    units = UNITS_PER_SHARD * shards
    large = F.col("all") > capacity / LARGE
    parts = F.ceil(F.col("all") * UNITS_PER_SHARD / F.lit(max(capacity, 1.0)))
    unit = (
        F.when(large, F.pmod(F.xxhash64("doc_id", F.lit(1)), parts))
        .when(F.col("all").isNotNull(), F.col("wanted") * UNITS_PER_SHARD + F.pmod(F.xxhash64("group"), F.lit(UNITS_PER_SHARD)))
        .otherwise(units + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(units)))
    )
    groups = stored(groups.withColumnRenamed("link", "group"), "linked-cells")
    settled = stored(
        rows.withColumn("start", start)
        .join(groups, (rows["link"] == groups["group"]) & (F.col("start") == groups["from"]), "left")
        .select("doc_id", "size", "text_crc32", F.when(large, F.col("group")).alias("whole"), unit.cast("int").alias("unit")),
        "settled-documents",
    )
    hot, linked, free = {}, {}, {}
    for r in settled.groupBy("whole", "unit").agg(F.sum("size").alias("size")).collect():
        held = hot.setdefault(r["whole"], {}) if r["whole"] is not None else linked if r["unit"] < units else free
        held[r["unit"]] = r["size"]
    loads = [0] * shards
    homes = place_large(hot, loads, capacity)
    homes |= {(None, u): s for u, s in admit(linked, loads, capacity).items()}
    late = {u: size for u, size in linked.items() if (None, u) not in homes}
    homes |= {(None, u): s for held in (late, free) for u, s in fill_evenly(held, loads).items()}
    filled = json.dumps([{"whole_of": g, "of": u, "to": s} for (g, u), s in homes.items()])
    fill = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(filled), "array<struct<whole_of:long,of:int,to:int>>")))
    # Slots count through runs of rows, which many tasks number at once.
    runs = math.ceil(total["n"] / shards / ROWS_PER_RUN) or 1
    sharded = settled.join(fill, settled["whole"].eqNullSafe(fill["whole_of"]) & (settled["unit"] == fill["of"])).select(
        "doc_id", "size", "text_crc32", F.col("to").alias("shard"),
        F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(runs)).alias("run"),
    )
    sharded = stored(sharded, "sharded-documents")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sharded.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1
    return sharded.withColumn("within", within).join(firsts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("within")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
