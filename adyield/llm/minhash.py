"""Near-duplicates by the Jaccard similarity of their word shingles.

Candidates come from MinHash signatures of 70 symbols, 11 bits each. Signatures
that differ in at most 27 symbols must differ in at most one symbol of some
chunk of five (14 chunks with two each would make 28), so they agree in the other
four. Every signature is listed under all 70 such groups of four, and no pair
within the distance is lost. Of texts with a similarity of exactly 0.8, one pair
in 10,000 lies beyond it; of more similar ones far fewer. Candidates are then
confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.shared import connected_components, discard, ship_package, stored

CHUNKS, CHUNK_SYMBOLS = 14, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DIFFERING = 2 * CHUNKS - 1
LEAST_PERCENT = 80
BLOCK = 4096
# A chunk is one number: its symbols lie 12 bits apart, each below a bit that is left free.
SYMBOL_BITS, STRIDE = 11, 12
ALL_SYMBOLS = sum(((1 << SYMBOL_BITS) - 1) << (STRIDE * i) for i in range(CHUNK_SYMBOLS))
FREE_BITS = sum(1 << (STRIDE * i + SYMBOL_BITS) for i in range(CHUNK_SYMBOLS))


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < shingle_words:
        return np.array([xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - shingle_words + 1
    mixed = np.zeros(count, np.uint64)
    for at in range(shingle_words):
        mixed = (mixed ^ hashed[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def set_digest(hashes: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 11 bits of the least value that each of 70 hash functions gives to the
    set, as one number per chunk."""
    draw = np.random.default_rng(70).integers(0, 1 << 32, (2, SYMBOLS, 1), np.uint32)
    factors, offsets = draw[0] | np.uint32(1), draw[1]
    short, space = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((SYMBOLS, min(BLOCK, len(hashes))), np.uint32)
    least = np.full(SYMBOLS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), BLOCK):
        part = short[at : at + BLOCK]
        values = np.multiply(part, factors, out=space[:, : len(part)])
        values += offsets
        np.minimum(least, values.min(axis=1), out=least)
    symbols = (least & np.uint32((1 << SYMBOL_BITS) - 1)).astype(np.int64).reshape(CHUNKS, CHUNK_SYMBOLS)
    return (symbols << (STRIDE * np.arange(CHUNK_SYMBOLS))).sum(axis=1)


def sketch(text: Column, shingle_words: int = 2) -> Column:
    """``n_shingles``, ``set_id`` (a 64-bit digest of the shingle set, NULL for an
    empty one) and ``signature`` of a text; NULL counts as empty."""
    ship_package(SparkSession.active())

    # Arrow in and out: one text and its shingles are Python objects at a time.
    @F.arrow_udf("n_shingles long, set_id long, signature array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for text in texts:
            found = shingle_hashes(text.as_py(), shingle_words)
            sizes.append(len(found))
            digests.append(set_digest(found) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "signature"])

    return sketches(F.coalesce(text, F.lit("")))


def full_set(text: Column, shingle_words: int = 2) -> Column:
    """``set_id`` as in ``sketch`` and the hashes of the whole shingle set."""
    ship_package(SparkSession.active())

    @F.arrow_udf("set_id long, hashes array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        digests, hashes, ends = [], [np.zeros(0, np.int64)], [0]
        for text in texts:
            found = shingle_hashes(text.as_py(), shingle_words)
            digests.append(set_digest(found))
            hashes.append(found.view(np.int64))
            ends.append(ends[-1] + len(found))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(hashes)))
        return pa.StructArray.from_arrays([pa.array(digests, pa.int64()), lists], ["set_id", "hashes"])

    # Spark would compute it again for each filter on its result if it might repeat it.
    return sets.asNondeterministic()(F.coalesce(text, F.lit("")))


def chunk_keys(signature: Column) -> Column:
    """One key for each chunk and each symbol of it that may differ: ``chunk``, ``wrong``
    (the number of that symbol) and ``others``, the rest of the chunk."""
    masks = [ALL_SYMBOLS ^ (((1 << SYMBOL_BITS) - 1) << (STRIDE * i)) for i in range(CHUNK_SYMBOLS)]
    return F.flatten(F.transform(signature, lambda chunk, at: F.array(*(
        F.struct(at.alias("chunk"), F.lit(wrong).alias("wrong"), chunk.bitwiseAND(F.lit(mask)).alias("others"))
        for wrong, mask in enumerate(masks)
    ))))


def differing(a: Column, b: Column) -> Column:
    """How many symbols of a chunk differ. Adding the largest symbol to a difference
    sets the free bit above it, unless it is 0."""
    return F.bit_count((a.bitwiseXOR(b) + F.lit(ALL_SYMBOLS)).bitwiseAND(F.lit(FREE_BITS)))


def close(a: Column, b: Column) -> Column:
    """Whether two signatures differ in at most ``MAX_DIFFERING`` symbols."""
    return sum(differing(a[at], b[at]) for at in range(CHUNKS)) <= MAX_DIFFERING


def agree(a: Column, b: Column, percent: int, slack: Column | int = 0) -> Column:
    """Whether two full sets share at least ``percent`` hundredths of their union, or
    would if they had ``slack`` more elements in common."""
    # The intersection is written once: Spark computes repeated expressions ahead of the conditions before them.
    return (100 + percent) * (F.size(F.array_intersect(a, b)).cast("long") + slack) >= percent * (F.size(a) + F.size(b)).cast("long")


def first_common_key(a: Column, b: Column, chunk: Column, wrong: Column) -> Column:
    """True under one of the keys that two signatures share: that of the first chunk
    with at most one differing symbol and, if none differs there, of its first symbol."""
    here = differing(F.get(a, chunk), F.get(b, chunk))
    earlier = F.exists(F.sequence(F.lit(0), F.lit(CHUNKS - 1)), lambda at: (at < chunk) & (differing(F.get(a, at), F.get(b, at)) < 2))
    return ((here == 1) | (wrong == 0)) & ~earlier


def similar_sets(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, root`` for the shingle sets that are linked with others.

    ``sets`` has one row per distinct set: ``set_id, signature, first_id``.
    A key that many sets share isn't turned into all their pairs. Its sets are
    first compared with one of them, the one that has most company under its keys:
    mostly the text that the others were made from. Under each key, only sets of
    different components are then left to compare, and the join in which they
    meet returns nothing but the links between them.
    """
    key = ["chunk", "wrong", "others"]
    postings = sets.select("set_id", F.inline(chunk_keys(F.col("signature"))))
    met = stored(postings.join(postings.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1"), key), "minhash-keys")

    # The full sets of all that share a key, each from one text that has it.
    wanted = sets.join(met.select("set_id").distinct(), "set_id", "left_semi").select("first_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    found = texts.select(full_set(F.col("text"), shingle_words).alias("s")).select("s.*").dropDuplicates(["set_id"])
    full = stored(found.join(sets.select("set_id", "signature"), "set_id"), "shingle-sets")

    def side(name: str, sets: DataFrame = full) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.struct("signature", "hashes").alias(f"of_{name}"))

    near = close(F.col("of_a.signature"), F.col("of_b.signature"))
    same = agree(F.col("of_a.hashes"), F.col("of_b.hashes"), percent)

    company = met.join(met.groupBy("set_id").agg(F.sum("n").alias("company")), "set_id")
    leads = company.groupBy(*key).agg(F.max(F.struct("company", "set_id"))["set_id"].alias("a"))
    stars = met.join(leads, key).select("a", F.col("set_id").alias("b")).where("a != b").distinct()
    links = stars.join(side("b"), "b").join(side("a"), "a").where(near & same).select("a", "b")
    roots = stored(connected_components(links), "minhash-components")

    placed = met.join(roots, met["set_id"] == roots["node"], "left").select(*key, "set_id", F.coalesce("root", "set_id").alias("root"))
    parts = placed.groupBy(*key, "root").agg(F.count("*").alias("n")).groupBy(*key)
    split = parts.agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    open_keys = stored(placed.join(split.drop("parts"), key), "minhash-open-keys")
    discard(met)
    # Halves of the hashes make these rows half as large. A few elements of a set may then fall together.
    halves = full.select("set_id", "signature", F.transform("hashes", lambda x: F.shiftright(x, 32).cast("int")).alias("hashes"))
    rough = agree(F.col("of_a.hashes"), F.col("of_b.hashes"), percent, 2 + F.size("of_a.hashes") / 1000)
    small = open_keys.where("root != largest").select(*key, F.col("set_id").alias("a"), F.col("root").alias("root_a")).join(side("a", halves), "a")
    every = open_keys.select(*(F.col(c).alias(f"{c}_b") for c in key), F.col("set_id").alias("b"), F.col("root").alias("root_b")).join(side("b", halves), "b")
    same_key = (F.col("chunk") == F.col("chunk_b")) & (F.col("wrong") == F.col("wrong_b")) & (F.col("others") == F.col("others_b"))
    roots_differ = F.col("root_a") != F.col("root_b")
    once = first_common_key(F.col("of_a.signature"), F.col("of_b.signature"), F.col("chunk"), F.col("wrong"))
    across = small.join(every, same_key & roots_differ & near & once & rough)
    across = across.select("a", "b", "root_a", "root_b").join(side("b"), "b").join(side("a"), "a").where(same)
    merged = connected_components(across.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).select(
        F.col("node").alias("root"), F.col("root").alias("merged")
    )
    discard(full, open_keys)
    known = roots.select("node", "root").union(merged.select("root", "root")).distinct()
    return known.join(merged, "root", "left").select("node", F.coalesce("merged", "root").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 2, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of distinct shingles share at least
    ``percent`` hundredths of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks the row that has it.
    Texts without words have an empty set and no links. Rows with equal sets
    are merged before the search, so a group of copies costs one entry. Rows
    that share a ``doc_id`` are compared one by one; rows without one never name
    a group that has another and are kept only in groups without any.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} or more: signatures of less similar texts differ in more symbols")
    rows = stored(docs.select("doc_id", sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"), "minhash")
    first = rows.where("set_id is not null").groupBy("set_id")
    sets = stored(first.agg(F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature")), "minhash-sets")
    roots = stored(similar_sets(docs, sets, shingle_words, percent), "minhash-roots")
    placed = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    named = placed.join(placed.groupBy("root").agg(F.min("first_id").alias("group_id")), "root").select("set_id", "group_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
