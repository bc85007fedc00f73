"""Document fingerprints from spot signatures, and their comparison.

A spot signature is a common word together with the next content words after
it. Running prose is full of such spots while menus, tables and boilerplate
have few, so a document's set of signatures stands for its prose. Texts with few
spots are compared by their content words instead. Everything here is DataFrame
expressions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.shared import connected_components, stored

# The anchors: frequent function words of English, French, German and Spanish, and
# frequent characters of scripts without spaces, whose words are single characters.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "au", "avec", "dans", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "al", "con", "de", "el", "es", "lo", "los", "no", "para", "por", "se", "su", "y",
    "的", "了", "是", "在", "不", "和", "有", "の", "に", "は", "を", "が", "と", "で",
    "เ", "แ", "โ", "ไ", "ใ", "ເ", "ແ", "ໂ", "ໄ", "ໃ", "\u17d2", "\u103a",
)
# Thai and Lao, Myanmar, Khmer, Japanese syllables, Chinese characters.
WITHOUT_SPACES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
# ASCII white space, control characters and punctuation, and the punctuation of East Asian scripts.
WORD_ENDS = r"[\x00-/:-@\[-`{-\x7f\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]+"


FEW_SPOTS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def signatures(text: Column, chain: int = 2) -> Column:
    """``spots, words`` of a whole text: sorted distinct 64-bit hashes of its spot
    signatures, and of its content words.

    Words are lower-cased and end at white space and punctuation; in scripts
    without spaces every character is a word. The start of the text is an anchor
    too; an anchor that fewer than ``chain`` content words follow has no
    signature. A text without content words has the hash of the text itself in
    ``words``, which is never empty. NULL counts as empty.
    """
    common = ("", *COMMON_WORDS)
    whole = F.coalesce(text, F.lit(""))
    spaced = F.regexp_replace(F.lower(F.concat(F.lit(" "), whole)), f"([{WITHOUT_SPACES}])", " $1 ")
    words = F.split(spaced, WORD_ENDS)

    def parts(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*common), i))).alias("anchors"),
            F.filter(words, lambda w: ~w.isin(*common)).alias("content"),
        )

    def spots(p: Column) -> Column:
        # The j-th anchor, at word i, follows j other anchors: the next content word is number i - j.
        return F.array_compact(F.transform(
            p["anchors"],
            lambda i, j: F.when(
                i - j + chain <= F.size(p["content"]),
                F.xxhash64(F.get(p["words"], i), *(F.get(p["content"], i - j + k) for k in range(chain))),
            ),
        ))

    def content(p: Column) -> Column:
        hashes = F.transform(p["content"], lambda w: F.xxhash64(w))
        return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(whole)))

    def both(p: Column) -> Column:
        return F.struct(
            F.sort_array(F.array_distinct(spots(p))).alias("spots"), F.sort_array(F.array_distinct(content(p))).alias("words")
        )

    return _let(words, lambda w: _let(parts(w), both))


def has_spots(signatures: Column) -> Column:
    """Whether a text has enough spots to be compared by them."""
    return F.size(signatures["spots"]) >= FEW_SPOTS


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: the size of the set that stands for the document, its
    spots or else its content words, and the SHA-256 of the members."""
    members = F.when(has_spots(signatures), signatures["spots"]).otherwise(signatures["words"])
    return F.concat_ws("-", F.size(members), F.sha2(F.array_join(members.cast("array<string>"), " "), 256))


def overlap(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets that are not both empty, 0 to 1.

    It never exceeds the ratio of the set sizes, so pairs whose ratio is below
    ``at_least`` get 0 without a comparison.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < large * at_least, 0.0).otherwise(shared / (small + large - shared))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Similarity of two texts by their ``signatures``, 0 to 1: that of their spots
    if both have enough of them, otherwise that of their content words.
    ``at_least`` is that of ``overlap``."""
    return F.when(has_spots(a) & has_spots(b), overlap(a["spots"], b["spots"], at_least)).otherwise(
        overlap(a["words"], b["words"], at_least)
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b``, with ``a < b``, for all pairs of different ``sets`` (``set, members, seeks``)
    whose overlap reaches ``threshold`` and of which at least one ``seeks`` others.

    Sets are partitioned by length so that similar ones lie in the same or in
    neighbouring partitions, and within a partition they meet only under their
    rarest members: two sets that reach the threshold must share one of those.
    """
    sets = sets.withColumn("n", F.size("members"))
    members = sets.select("set", "n", "seeks", F.explode("members").alias("member"))
    counts = members.groupBy("member").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("set").orderBy("uses", "member"))
    rare = members.join(counts, "member").withColumn("rank", rank).where(
        F.col("rank") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    )
    # Lengths within one partition, or in neighbouring ones, are those that the threshold allows.
    partition = F.floor(F.log(F.col("n")) / F.lit(-math.log(threshold)) + 1e-9).alias("part")
    left = rare.where("seeks").select("member", F.col("set").alias("x"), F.col("n").alias("n_x"), partition)
    right = rare.select("member", F.col("set").alias("y"), F.col("n").alias("n_y"), F.explode(F.array(partition, partition + 1, partition - 1)).alias("part"))
    fits = (F.col("x") != F.col("y")) & (F.least("n_x", "n_y") >= F.greatest("n_x", "n_y") * threshold - 1e-9)
    pairs = left.join(right, ["part", "member"]).where(fits).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    members_a = sets.select(F.col("set").alias("a"), F.col("members").alias("members_a"))
    members_b = sets.select(F.col("set").alias("b"), F.col("members").alias("members_b"))
    alike = overlap(F.col("members_a"), F.col("members_b"), threshold - 1e-9) >= threshold - 1e-9
    return pairs.join(members_a, "a").join(members_b, "b").where(alike).select("a", "b")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, links`` for every row of ``docs``.

    Documents are linked when their likeness reaches ``threshold``; ``class_id``
    is the smallest ``doc_id`` reachable over links and ``links`` counts the
    other documents a document is linked with. Documents with enough spots are
    compared among each other by their spots, all others with every document by
    content words. Equal sets are merged before either comparison.
    """
    found = docs.select("doc_id", signatures(F.col("text")).alias("found"))
    rows = stored(
        found.select(
            "doc_id", "found.*", has_spots(F.col("found")).alias("prose"),
            F.xxhash64("found.spots").alias("spot_set"), F.xxhash64("found.words", F.lit("words")).alias("word_set"),
        ),
        "spots",
    )
    # A document stands under its own set: that of its spots if it has enough of them, otherwise that of its words.
    own = F.when(F.col("prose"), F.col("spot_set")).otherwise(F.col("word_set"))
    kinds = stored(rows.groupBy(own.alias("own"), "word_set", "prose").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "spot-kinds")
    spot_sets = rows.where("prose").groupBy(F.col("spot_set").alias("set")).agg(F.first("spots").alias("members"), F.lit(True).alias("seeks"))
    word_sets = rows.groupBy(F.col("word_set").alias("set")).agg(F.first("words").alias("members"), F.max(~F.col("prose")).alias("seeks"))
    by_spots = stored(similar_sets(stored(spot_sets, "spot-sets"), threshold), "spot-links")
    word_sets = stored(word_sets, "word-sets")
    by_words = stored(similar_sets(word_sets, threshold), "word-links")

    # Every set that another one is linked with, itself included.
    def around(links: DataFrame, sets: DataFrame) -> DataFrame:
        return links.union(links.select("b", "a")).union(sets.select(F.col("set").alias("a"), F.col("set").alias("b")))

    spot_sizes = kinds.where("prose").groupBy(F.col("own").alias("b")).agg(F.sum("n").alias("n"))
    word_sizes = kinds.groupBy(F.col("word_set").alias("b")).agg(F.sum("n").alias("n"), F.sum(F.when(~F.col("prose"), F.col("n")).otherwise(0)).alias("few"))
    near_spots = around(by_spots, spot_sets).join(spot_sizes, "b").groupBy(F.col("a").alias("own")).agg(F.sum("n").alias("by_spots"))
    near_words = around(by_words, word_sets).join(word_sizes, "b").groupBy(F.col("a").alias("word_set")).agg(F.sum("n").alias("all"), F.sum("few").alias("few"))
    partners = F.when(F.col("prose"), F.coalesce("by_spots", F.lit(0)) + F.col("few")).otherwise(F.col("all")) - 1

    # Documents with enough spots are linked over words only with those that lack them.
    few = word_sets.where("seeks").select(F.col("set").alias("b"))
    over_words = around(by_words, word_sets).join(few, "b")
    mixed = kinds.select("own", "word_set").join(over_words, F.col("word_set") == F.col("a")).select(F.col("own").alias("a"), "b")
    roots = connected_components(by_spots.union(mixed.where("a != b")))
    placed = (
        kinds.join(roots, kinds["own"] == roots["node"], "left")
        .join(near_spots, "own", "left")
        .join(near_words, "word_set")
        .select("own", "word_set", "first_id", F.coalesce("root", "own").alias("root"), partners.alias("links"))
    )
    classes = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return rows.select("doc_id", own.alias("own"), "word_set").join(placed.join(classes, "root"), ["own", "word_set"]).select("doc_id", "class_id", "links")
