"""Token ids of documents in compressed files, with access to single documents.

The files are Parquet tables, so any store that Spark writes to can hold them.
Each row of ``blocks`` holds a run of documents in ascending ``doc_id`` order:
one zstandard frame per document, all compressed with one shared dictionary, and
the offsets of the frames. A reader gets at a short document without touching
its neighbours. ``dictionary`` holds the dictionary, and every block its hash.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.shared import ship_package

SAMPLE_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
MAX_WORDS = 300_000
WORD_START = re.compile(r"(?<=\S)(?= )")
UNEVEN = re.compile(r"\s\s")
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(path)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer's split pattern never joins a space to the character before it
    unless that is white space too, so the ids of a text are those of its
    stretches between such places. A single line break between other characters
    is a stretch of its own, and so is what follows the letters of a word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = " " + "".join(c for c in map(chr, range(0x250)) if LATIN.fullmatch(c))
        self.spelling = {ord(c): split.pre_tokenize_str(c)[0][0] for c in letters}
        self.line_break = self.ids("\n")
        self.after_space = Words(lambda word: self.ids_of(" ", word))
        self.at_start = Words(lambda word: self.ids_of("", word))
        self.endings = Words(self.ids)

    def ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids_of(self, space: str, word: str) -> bytes:
        """The ids of a word, its leading letters apart from the rest if the pattern parts them."""
        head = LATIN.match(word)
        if not head or word[head.end() : head.end() + 1].isalpha():
            return self.ids(space + word)
        if head.end() < len(word):
            known = self.after_space if space else self.at_start
            return known[head.group()] + self.endings[word[head.end() :]]
        found = self.tokenizer.model.tokenize((space + word).translate(self.spelling))
        return array(self.code, [token.id for token in found]).tobytes()

    def encode_text(self, text: str) -> bytes:
        after_space, at_start = self.after_space.__getitem__, self.at_start
        if UNEVEN.search(text):
            first, *rest = WORD_START.split(text)
            return self.ids(first) + b"".join([after_space(word[1:]) for word in rest])
        found = []
        for line in text.split("\n"):
            words = line.split(" ")
            found.append(at_start[words[0]])
            found.extend(map(after_space, words[1:]))
            found.append(self.line_break)
        found.pop()
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, two bytes each if the vocabulary allows, else four."""
        for words in (self.after_space, self.at_start, self.endings):
            words.make_room()
        return [self.encode_text(text) for text in texts]


class Words(dict):
    """Ids by word, found out when first asked for. When there are too many, those that
    aren't asked for again are dropped."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        self[word] = ids = self.find(word) if ids is None else ids
        return ids

    def make_room(self) -> None:
        if len(self) > MAX_WORDS:
            self.older = dict(self)
            self.clear()


def wide(ids: bytes, code: str) -> np.ndarray:
    """Ids as unsigned 32-bit numbers, little-endian."""
    return np.frombuffer(ids, np.dtype(code).newbyteorder("<")).astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer_path: str, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A zstandard dictionary trained on the ids of at most ``sample`` whole documents,
    the first by a hash of ``doc_id``. Tables too small to train on give an empty one."""
    ship_package(docs.sparkSession)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        samples = load_encoder(tokenizer_path).encode(sorted(rows["text"]))
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
        except zstandard.ZstdError:
            data = b""
        return pd.DataFrame({"dictionary": [data]})

    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id").select("text")
    found = texts.groupBy().applyInPandas(train, "dictionary binary").first()
    return bytes(found["dictionary"]) if found else b""


BLOCKS = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("code", pa.string()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every whole text, adds ``end_id``, and writes the files below ``path``.

    NULL counts as empty text. Rows are in ascending ``doc_id`` order over all
    blocks and files; repeated rows are written one by one.
    """
    dictionary = train_dictionary(docs, tokenizer_path)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    kept = spark.range(1).select(F.lit(digest).alias("dictionary_hash"), F.lit(dictionary).alias("dictionary"))
    kept.write.parquet(os.path.join(path, "dictionary"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        encoder = load_encoder(tokenizer_path)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        end = array(encoder.code, [end_id]).tobytes()
        ids, offsets, frames, tokens = [], [0], [], 0

        def full() -> pa.RecordBatch:
            row = [part, block, digest, encoder.code, tokens, ids, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pydict()
                for doc_id, found in zip(rows["doc_id"], encoder.encode(rows["text"])):
                    found += end
                    frames.append(compress(found))
                    ids.append(doc_id)
                    offsets.append(offsets[-1] + len(frames[-1]))
                    tokens += len(found) // len(end)
                    if offsets[-1] >= BLOCK_BYTES:
                        yield full()
                        ids, offsets, frames, tokens, block = [], [0], [], 0, block + 1
        if ids:
            yield full()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    layout = "part int, block int, dictionary_hash string, code string, n_tokens long, doc_ids array<long>, offsets array<long>, frames binary"
    ordered.mapInArrow(pack, layout).write.parquet(os.path.join(path, "blocks"))


def load_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(os.path.join(path, "dictionary")).first()
    return row["dictionary_hash"], bytes(row["dictionary"])


def read_frame(row: dict, at: int, dictionary: tuple[str, bytes]) -> np.ndarray:
    """The ids of document number ``at`` of a block row, end id included."""
    return next(read_frames(row, [at], dictionary))


def read_frames(row: dict, places, dictionary: tuple[str, bytes]) -> Iterator[np.ndarray]:
    import zstandard

    digest, data = dictionary
    if row["dictionary_hash"] != digest:
        raise ValueError(f"block {row['part']}/{row['block']} needs dictionary {row['dictionary_hash']}, not {digest}")
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None).decompress
    frames, offsets = memoryview(row["frames"]), row["offsets"]
    for at in places:
        yield wide(expand(frames[offsets[at] : offsets[at + 1]]), row["code"])


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it, end ids included, and
    ``ids_crc32`` is over its ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(spark)
    dictionary = load_dictionary(spark, path)
    blocks = spark.read.parquet(os.path.join(path, "blocks"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, sums = [], []
                for ids in read_frames(row, range(len(row["doc_ids"])), dictionary):
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.tobytes()))
                count = len(sizes)
                before = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()), pa.array([row["block"]] * count, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"],
                )

    # Blocks are summed up within their part of the files, and parts among each other.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("block_start")).join(parts, "part")
    layout = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long"
    return blocks.mapInArrow(read, layout).join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
