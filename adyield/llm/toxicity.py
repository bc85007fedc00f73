"""Toxicity scores from a sparse logistic model over hashed word n-grams.

Training runs FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps all but the telling features at zero, so that the weights which
go out to the scoring tasks stay small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.shared import ship_package

BITS = 20
BATCH_CHARS = 1_000_000
UNTRAINED = {0: -4.0}
WORD = re.compile(r"[^\W\d_]+")


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text as (text number, feature number), repeats included.

    Features are single words, their first four and first five letters (which
    stand for a stem), pairs of neighbouring words, and pairs with one word
    skipped between them. Feature 0 is the bias that every text has.
    """
    words = [WORD.findall(t.lower()) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    codes, known = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    rows, found = [np.arange(len(texts), dtype=np.int64)], [np.zeros(len(texts), dtype=np.int64)]

    def add(at: np.ndarray, hashes: np.ndarray) -> None:
        rows.append(at)
        found.append((hashes >> np.uint64(64 - BITS)).astype(np.int64))

    if len(codes):
        whole = pd.util.hash_array(known, categorize=False)
        add(owner, whole[codes])
        for letters in (4, 5):
            stems = np.array([w[:letters] for w in known], dtype=object)
            add(owner, (pd.util.hash_array(stems) * np.uint64(2 * letters + 1))[codes])
        spread = whole[codes]
        for gap in (1, 2):
            same = owner[gap:] == owner[:-gap]
            pair = (spread[:-gap] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(gap)) ^ spread[gap:]
            add(owner[gap:][same], (pair * np.uint64(0xD6E8FEB86659FD93))[same])
    return np.concatenate(rows), np.concatenate(found)


def once(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and feature once, in order."""
    both = np.unique(owner << BITS | found)
    return both >> BITS, both & ((1 << BITS) - 1)


def batches(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of bounded total length, longer for a single long text."""
    batch, chars = [], 0
    for text in texts:
        batch.append(text)
        chars += len(text)
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def fit_ftrl(
    found: np.ndarray, ends: np.ndarray, labels: np.ndarray, epochs: int = 3,
    alpha: float = 0.3, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
) -> np.ndarray:
    """Weights of a logistic model. ``found`` holds the feature numbers of all rows
    in one array, ``ends`` where each row ends in it."""
    z, n, penalty = np.zeros(1 << BITS), np.zeros(1 << BITS), np.full(1 << BITS, l1)
    penalty[0] = 0.0  # the bias may take any value

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for start, end, label in zip([0, *ends[:-1].tolist()], ends.tolist(), labels):
            at = found[start:end]
            zi, ni = z[at], n[at]
            w = weights(zi, ni, penalty[at])
            step = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] = zi + step - (np.sqrt(ni + step * step) - np.sqrt(ni)) / alpha * w
            n[at] = ni + step * step
    return weights(z, n, penalty)


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000) -> dict[int, float]:
    """Non-zero weights from ``doc_id, text, toxic``; rows without a label are left out.

    At most ``max_rows`` rows, the first by a hash of ``doc_id``, are used: the
    fit is one task of bounded size. Without any usable row, no text counts as toxic.
    """
    ship_package(labelled.sparkSession)

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["place", "text"])
        labels, parts, sizes = sample["toxic"].to_numpy(float), [], []
        for batch in batches(sample["text"]):
            owner, found = once(*features(batch))
            parts.append(found.astype(np.int32))
            sizes.append(np.bincount(owner, minlength=len(batch)))
        del sample
        weights = fit_ftrl(np.concatenate(parts), np.cumsum(np.concatenate(sizes)), labels)
        at = np.flatnonzero(weights)
        return pd.DataFrame({"feature": at, "weight": weights[at]})

    place = F.xxhash64("doc_id").alias("place")
    sample = labelled.where(F.col("toxic").isNotNull()).select(place, F.coalesce("text", F.lit("")).alias("text"), "toxic")
    fitted = sample.orderBy("place").limit(max_rows).groupBy().applyInPandas(fit, "feature long, weight double")
    return {r["feature"]: r["weight"] for r in fitted.collect()} or UNTRAINED


def toxicity(text: Column, weights: dict[int, float], session) -> Column:
    """Probability, 0 to 1, that a whole text is toxic. NULL counts as empty."""
    ship_package(session)
    table = np.zeros(1 << BITS, dtype=np.float32)
    table[list(weights)] = list(weights.values())
    shared = session.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = []
        for batch in batches(texts):
            owner, found = features(batch)
            telling = shared.value[found] != 0
            owner, found = once(owner[telling], found[telling])
            sums.append(np.bincount(owner, shared.value[found], minlength=len(batch)))
        total = np.concatenate(sums) if sums else np.zeros(0)
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int) -> dict[int, float]:
    """Weights learnt from the labels of documents that are not held out."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_rows)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows)


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only the text is scored, and ``predicted`` is 1 from a score of 0.5. At most
    ``max_rows`` labelled documents train the model.
    """
    score = toxicity(F.col("text"), learn(docs, labels, max_rows), docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that score below 0.5. Columns stay as they are."""
    return docs.where(toxicity(F.col("text"), learn(docs, labels, max_rows), docs.sparkSession) < 0.5)
