"""Shards for documents that a table of links connects, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.shared import discard, stored

ROUNDS = 12
SLACK = 0.05
PARTS = 1024
POSITIONS = 1 << 30


def _ballot(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Per linked node: its ``shard``, the shard ``to`` that most neighbours are on, how many
    more are there than at home (``gain``), and how many links are ``cut``."""
    votes = links.join(placed.select(F.col("node").alias("b"), F.col("shard").alias("at")), "b").groupBy("a", "at").agg(F.count("*").alias("n"))
    here = F.coalesce(F.max(F.when(F.col("at") == F.col("shard"), F.col("n"))), F.lit(0))
    best = F.max(F.struct("n", (-F.col("at")).alias("to")))
    counted = votes.join(placed, votes["a"] == placed["node"]).groupBy("node", "size", "shard").agg(
        best.alias("best"), here.alias("here"), F.sum("n").alias("all")
    )
    return counted.select("node", "size", "shard", (-F.col("best.to")).alias("to"), (F.col("best.n") - F.col("here")).alias("gain"),
                          (F.col("all") - F.col("here")).alias("cut"))


def _admitted(wishes: DataFrame, placed: DataFrame, capacity: float, turn: int) -> DataFrame:
    """``node, to`` for the wishes that fit: on each shard those with the largest gain, up to its capacity."""
    loads = placed.groupBy("shard").agg(F.sum("size").alias("load")).select(F.col("shard").alias("to"), "load")
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(PARTS)).alias("part")
    asked = wishes.select("node", "size", "to", F.length(F.bin("gain")).alias("level"), part)
    # At most PARTS rows for each shard and level.
    in_order = Window.partitionBy("to").orderBy(F.desc("level"), "part")
    cells = asked.groupBy("to", "level", "part").agg(F.sum("size").alias("size")).withColumn("taken", F.sum("size").over(in_order))
    fits = cells.join(loads, "to", "left").where(F.col("taken") + F.coalesce("load", F.lit(0)) <= capacity)
    return asked.join(fits.select("to", "level", "part"), ["to", "level", "part"], "left_semi").select("node", "to")


def _by_room(node: Column, room: list[float]) -> Column:
    """A shard for an unlinked node, each as likely as its share of the room."""
    ends, total = [], 0.0
    for free in room:
        total += free
        ends.append(total)
    at = F.pmod(F.xxhash64(node, F.lit(-1)), F.lit(POSITIONS)) / POSITIONS * total
    return F.least(F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= at)), F.lit(len(room) - 1))


def shard_linked(nodes: DataFrame, links: DataFrame, shards: int = 40, rounds: int = ROUNDS) -> tuple[DataFrame, list[int]]:
    """Puts linked documents on common shards while sizes stay even.

    ``nodes`` has one row per document (``node``, an integer, and ``size``), ``links``
    pairs of them (``a``, ``b``); repeated, reversed and self links and links to unknown
    nodes add nothing. Returns ``node, size, shard`` and the number of links between
    different shards before each round and after the last.

    Linked documents start on the shard of their hash. In each round half of those that
    have more neighbours on another shard ask for it, since two neighbours that
    both move would only swap places. A shard takes those who gain most until it is
    full: at its even share of all sizes or, if nearly all documents are linked,
    slightly above it. Unlinked documents then fill up what room is left.
    """
    a, b = F.col("a"), F.col("b")
    known = nodes.select("node")
    pairs = links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    pairs = pairs.join(known.withColumnRenamed("node", "a"), "a", "left_semi").join(known.withColumnRenamed("node", "b"), "b", "left_semi")
    both = stored(pairs.select("a", "b").union(pairs.select(b, a)), "shard-links")
    linked = nodes.join(both.select(a.alias("node")).distinct(), "node", "left_semi")
    placed = stored(linked.select("node", "size", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")), "linked-nodes")
    total = nodes.agg(F.sum("size")).first()[0] or 0
    capacity = max(total, (placed.agg(F.sum("size")).first()[0] or 0) * (1 + SLACK)) / shards

    cuts = []
    for turn in range(rounds + 1):
        ballot = stored(_ballot(placed, both), "shard-votes")
        cut, wishing = ballot.agg(F.sum("cut"), F.count(F.when(F.col("gain") > 0, 1))).first()
        cuts.append((cut or 0) // 2)
        if turn == rounds or not wishing:
            discard(ballot)
            break
        asks = (F.col("gain") > 0) & (F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(2)) == 0)
        moves = _admitted(ballot.where(asks), placed, capacity, turn)
        after = stored(placed.join(moves, "node", "left").select("node", "size", F.coalesce("to", "shard").alias("shard")), "linked-nodes")
        discard(ballot, placed)
        placed = after
    discard(both)

    loads = dict(placed.groupBy("shard").agg(F.sum("size")).collect())
    room = [max(total / shards - loads.get(shard, 0), 0.0) for shard in range(shards)]
    free = nodes.join(placed.select("node"), "node", "left_anti")
    return placed.union(free.select("node", "size", _by_room(F.col("node"), room).cast("int"))), cuts
