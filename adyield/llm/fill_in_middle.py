"""Fill-in-the-middle training texts: a stretch of whole lines moves to the end.

A model that reads such texts learns to write what belongs between a given
prefix and suffix. Lines are counted first; one match of a pattern with that
row's counts then takes the text apart and puts it together again. The
quantifiers are possessive, so the match never goes back over lines and needs no
more memory for texts with many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def between(text: Column, start: str, end: str | None) -> Column:
    """What ``text`` has after the mark ``start``, up to the mark ``end`` if one is named."""
    after = F.substring_index(text, start, -1)
    return F.substring_index(after, end, 1) if end else after


def parts_of(output: Column, form: Column) -> dict[str, Column]:
    """``prefix, middle, suffix`` of an output; NULL for plain ones. No text that was
    taken apart has a mark of its own, so marks are where they were put."""
    psm, spm = form == "psm", form == "spm"
    return {
        "prefix": F.when(psm, between(output, PREFIX, SUFFIX)).when(spm, between(output, PREFIX, MIDDLE)),
        "middle": F.when(psm | spm, between(output, MIDDLE, None)),
        "suffix": F.when(psm, between(output, SUFFIX, MIDDLE)).when(spm, between(output, SUFFIX, PREFIX)),
    }


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = parts_of(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))


def move_middles(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, output`` for every row of ``docs``: its number of lines and its training text.

    Of the texts, ``percent`` hundredths are taken apart, and ``spm_percent``
    hundredths of those get their suffix first (``spm``), the others their prefix
    (``psm``). Both cuts fall before, between or after lines, so each part may be
    empty. Empty texts, NULL included, and texts that have a mark already stay as
    they are (``plain``). Draws depend on the seed and ``doc_id``: rows repeated
    under one id get the same, and so do all rows without one.
    """
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    first, second, third, fourth = draws(F.col("doc_id"), seed)
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"),
        F.when((F.col("text") == "") | marked | (third % 100 >= percent), "plain")
        .when(fourth % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
    )
    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    placed = counted.withColumns({"a": F.least(*cuts), "b": F.greatest(*cuts)})
    line = F.lit(f"(?:{LINE}){{")
    pattern = F.concat(F.lit(r"(?s)\A("), line, "a", F.lit("}+)("), line, F.col("b") - F.col("a"), F.lit(r"}+)(.*)\z"))
    order = F.when(F.col("form") == "spm", ORDERS["spm"]).otherwise(ORDERS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return placed.select("doc_id", "n", "form", output.alias("output"))


def report_middles(moved: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``: sizes and
    digests that show that every text can be rebuilt from its output."""
    output, form = F.col("output"), F.col("form")
    parts = parts_of(output, form)
    return moved.select(
        "doc_id", "n", "form",
        F.length(parts["prefix"]).cast("long").alias("prefix_chars"),
        F.length(parts["middle"]).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )
