"""Compact codes for vectors: product quantization with exact whole-number codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook. Codebooks are learnt by Lloyd's
algorithm. The parts of all vectors live in blocks, each owned by one (position,
entry, salt). In every round the owners compare their members with the new
codebooks; members that stay are written where they are, and only those that
change entry pass through a shuffle to their new owners.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.shared import ship_package, stored
from adyield.runtime import fresh_folder, remove_own

SCALE = 4096
LARGEST = 1 << 15  # of a component: squares and their sums then stay exact in 64 bits
MEMBERS_PER_BLOCK = 1 << 17
BLOCK = "position int, entry int, salt int, members binary, n long, sums array<long>"
MOVES = pa.schema([
    ("moved", pa.bool_()), ("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()),
    ("members", pa.binary()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
])


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are numbers below 32,768 in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    distances = np.stack([np.square(parts - entry).sum(axis=1) for entry in entries], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, width)


def _rows(moved: bool, position: int, salt: int, parts: np.ndarray, entries: np.ndarray) -> Iterator[dict]:
    """One row per entry with the parts that belong to it."""
    for entry in np.unique(entries).tolist():
        mine = parts[entries == entry]
        yield {"moved": moved, "position": position, "entry": entry, "salt": salt, "members": mine.astype("<i4").tobytes(),
               "n": len(mine), "sums": mine.sum(axis=0).tolist()}


def first_moves(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """All parts on their way to the owners of their nearest entries, packed batch by batch."""
    positions, _, size = codebooks.shape

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for salt, batch in enumerate(batches, TaskContext.get().partitionId()):
            parts = whole_numbers(batch.column(0), positions * size)
            for at in range(positions):
                mine = parts[:, at * size : (at + 1) * size]
                yield pa.RecordBatch.from_pylist(list(_rows(True, at, salt % salts, mine, nearest(mine, codebooks[at])[0])), MOVES)

    return vectors.mapInArrow(place, "moved boolean, " + BLOCK)


def next_moves(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members of each block under new codebooks: one row for those that stay,
    and one for each entry that others move to."""
    size = codebooks.shape[2]

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                parts = np.frombuffer(block["members"], "<i4").astype(np.int64).reshape(-1, size)
                found, at = nearest(parts, codebooks[block["position"]])[0], (block["position"], block["salt"])
                stay = found == block["entry"]
                rows = [*_rows(False, *at, parts[stay], found[stay]), *_rows(True, *at, parts[~stay], found[~stay])]
                yield pa.RecordBatch.from_pylist(rows, MOVES)

    return blocks.mapInArrow(reassign, "moved boolean, " + BLOCK)


def settle(moves: DataFrame) -> DataFrame:
    """One block for what arrives at each owner."""
    def own(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame({
            "position": [first["position"]], "entry": [first["entry"]], "salt": [first["salt"]],
            "members": [b"".join(rows["members"])], "n": [rows["n"].sum()], "sums": [np.sum(list(rows["sums"]), axis=0)],
        })

    return moves.drop("moved").groupBy("position", "entry", "salt").applyInPandas(own, BLOCK)


def updated(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Entries moved to the mean of their members, rounded down; unused ones stay.
    The driver gets one number per component of the codebooks."""
    summed = blocks.select("position", "entry", "n", F.posexplode("sums").alias("at", "part"))
    out = codebooks.copy()
    for row in summed.groupBy("position", "entry", "at").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():
        out[row["position"], row["entry"], row["at"]] = row["total"] // row["n"]
    return out


def learn_codebooks(vectors: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (position, entry, component) after ``rounds`` of Lloyd's algorithm over
    all rows of ``vectors``, whose only column holds usable vectors of one length."""
    spark = vectors.sparkSession
    ship_package(spark)
    salts = -(-vectors.count() // MEMBERS_PER_BLOCK) or 1
    moves, folders = first_moves(vectors, codebooks, salts), []
    for _ in range(rounds):
        path = fresh_folder(spark, "vector-parts")
        moves.write.partitionBy("moved").parquet(os.path.join(path, "moves"))
        written = spark.read.schema("moved boolean, " + BLOCK).parquet(os.path.join(path, "moves"))
        settle(written.where("moved")).write.parquet(os.path.join(path, "arrived"))
        blocks = written.where("not moved").drop("moved").union(spark.read.schema(BLOCK).parquet(os.path.join(path, "arrived")))
        for old in folders:  # the blocks of the round before, which this function wrote
            remove_own(spark, old)
        folders = [path]
        codebooks = updated(codebooks, blocks)
        moves = next_moves(blocks, codebooks)
    for old in folders:
        remove_own(spark, old)
    return codebooks


def first_codebooks(rows: DataFrame, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as whole numbers."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    numbers = np.floor(np.array([r["embedding"] for r in first], np.float64).reshape(-1, width) * SCALE).astype(np.int64)
    return numbers.reshape(-1, parts, width // parts).swapaxes(0, 1)


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` without their vectors, with ``code`` (two hexadecimal digits a part) and
    ``error``, the squared distance between a vector and its code's."""
    ship_package(rows.sparkSession)
    positions, _, size = codebooks.shape

    @F.pandas_udf("code string, error long")
    def codes(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        numbers = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE).astype(np.int64)
        found = [nearest(numbers[:, i * size : (i + 1) * size], codebooks[i]) for i in range(positions)]
        digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [d.tobytes().hex() for d in digits], "error": sum(error for _, error in found)})

    kept = [c for c in rows.columns if c != "embedding"]
    return rows.select(*kept, codes("embedding").alias("found")).select(*kept, "found.code", "found.error")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows (``vec_id, label, code, error``) and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components count as ``floor(4096 * x)``. Codebooks start as the parts
    of the vectors with the smallest ids (of equal ids, the smallest vectors);
    with fewer rows than ``entries``, they are as short. Rows are left out if
    their vector is NULL or empty, has a component that is NULL, not finite or
    32,768 or more in size, or differs in length from the one with the smallest id.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256: a code has two hexadecimal digits a part")
    rows = vectors.select("vec_id", "embedding", "label").where(usable(F.col("embedding")))
    first = rows.agg(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id", "embedding"))).first()[0]
    width = first or parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("embedding") == width)
    codebooks = first_codebooks(rows, width, parts, entries)
    if codebooks.shape[1]:
        codebooks = learn_codebooks(rows.select("embedding"), codebooks, rounds)
    return stored(encode(rows, codebooks), "vector-codes"), codebooks


def report_codes(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, code, error, label_error`` (summed over rows of equal label, NULLs
    together) and ``codebooks_sha256``, over all components in decimal digits."""
    import hashlib

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
