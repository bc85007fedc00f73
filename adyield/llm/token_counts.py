"""Token counts of whole documents under a SentencePiece BPE model."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.shared import ship_package

BATCH_CHARS = 2_000_000


@lru_cache(maxsize=2)
def load_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def inner_pairs(path: str) -> frozenset[str]:
    """Every pair of adjacent characters inside some vocabulary piece."""
    model = load_model(path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return frozenset(piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1))


def chunked_ids(text: str, path: str, chunk_chars: int, overlap_chars: int) -> Iterator[list[int]]:
    """The ids of ``text``, a stretch at a time, from overlapping chunks.

    Merges only ever build vocabulary pieces, so none crosses a position whose
    two neighbouring characters are adjacent in no piece: both sides encode
    there as they do in the whole text. Two chunks are spliced at such a
    position when both encodings also begin a token on it. The overlap doubles
    until it holds one, and the chunk itself doubles when the overlap fills it.
    """
    model, pairs = load_model(path), inner_pairs(path)

    def encode(start: int, end: int) -> tuple[list[int], list[int]]:
        found = model.encode(text[start:end], return_type="offset_mapping")
        return found["ids"], [start + first for first, _ in found["offsets"]]

    start, done, size = 0, 0, chunk_chars
    ids, begins = encode(start, start + size)
    while start + size < len(text):
        end, overlap, cut = start + size, overlap_chars, None
        while cut is None and overlap < size:
            following = encode(end - overlap, end - overlap + size)
            shared = set(begins).intersection(following[1])
            cut = max(
                (p for p in shared if p > done and p > end - overlap
                 and text[p - 1 : p + 1].replace(" ", "▁") not in pairs),
                default=None,
            )
            reached, overlap = end - overlap, overlap * 2
        if cut is None:
            size *= 2
            ids, begins = encode(start, start + size)
            continue
        yield [i for i, p in zip(ids, begins) if done <= p < cut]
        start, done, size, (ids, begins) = reached, cut, chunk_chars, following
    yield [i for i, p in zip(ids, begins) if p >= done]


def token_count(text: Column, model_path: str, chunk_chars: int = 1 << 16, overlap_chars: int = 256) -> Column:
    """Number of tokens of each whole text, without begin or end tokens.

    Texts longer than ``chunk_chars`` are encoded in overlapping chunks, so a
    text of any length needs the memory of one chunk. NULL and empty texts
    have 0 tokens.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for texts in batches:
            counts, waiting, chars = [0] * len(texts), [], 0

            def flush():
                for at, ids in zip(waiting, model.encode([texts.iat[i] for i in waiting], num_threads=1, return_type="numpy")):
                    counts[at] = len(ids)

            for at, value in enumerate(texts):
                if len(value) > chunk_chars:
                    counts[at] = sum(map(len, chunked_ids(value, model_path, chunk_chars, overlap_chars)))
                elif value:
                    waiting.append(at)
                    chars += len(value)
                    if chars > BATCH_CHARS:
                        flush()
                        waiting, chars = [], 0
            if waiting:
                flush()
            yield pd.Series(counts, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Repeated rows are counted one by one, an empty table gives an empty result.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
