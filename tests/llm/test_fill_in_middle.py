"""Fill-in-the-middle texts against a plain version on texts made up for the test."""

import hashlib
import re
from collections import Counter

from adyield.llm import fill_in_middle

SCHEMA = "doc_id long, text string, n string, form int, output int, a int"


def plain(doc_id, text, percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < spm_percent:
        return doc_id, len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    texts = [None, "", "\n", "\n\n", "one", "a\nb", "a\nb\n", "x <P> y\nz", "<S", "<\n<M", "$1\n\\$2\n{3}", "é\r\n😀 b\n日本\n\x00", "line\n" * 200_000, "x" * 300_000]
    out = [(i, t) for i, t in enumerate(texts * 6)]
    return out + out[:3] + [(None, "no\nid\nhere"), (None, None)]


def test_texts_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in rows()], SCHEMA).repartition(3)
    for percent, spm in ((100, 50), (40, 100), (0, 50)):
        got = fill_in_middle.move_middles(docs, 7, percent, spm).collect()
        assert Counter(map(tuple, got)) == Counter(plain(*r, percent, spm) for r in rows())
    assert fill_in_middle.move_middles(docs.limit(0)).count() == 0


def test_outputs_can_be_undone(spark):
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in rows()], SCHEMA)
    got = fill_in_middle.report_middles(fill_in_middle.move_middles(docs)).collect()
    assert Counter((r.doc_id, r.restored_sha256) for r in got) == Counter((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows())
    for r in got:
        assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")
    sizes = {r.doc_id: (r.prefix_chars, r.middle_chars) for r in got if r.form != "plain"}
    for i, t in rows():
        _, _, form, output = plain(i, t)
        if form != "plain":
            prefix = output.split("<P>")[1].split("<S>" if form == "psm" else "<M>")[0]
            assert sizes[i] == (len(prefix), len(output.split("<M>")[1]))
