"""Corpus operators against brute-force versions on small rows made up for the test."""

import hashlib
import itertools
import math
import os
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adyield.llm import (
    exact_dedup, licences, mixing, sampled_pieces, sharding, simhash, spot_signatures, token_counts, token_files, toxicity,
)
from adyield.llm.shared import connected_components

SCHEMA = "doc_id long, text string, source string, size string, digest string, block int, shard int, row int"
PROSE = "The cat of the house sat on a warm mat and the dog with big ears ran to the old gate by night "


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, ties, repeated rows, copies, a long text."""
    texts = [None, "", " ", "a", "one two", PROSE, PROSE, PROSE, PROSE.upper(), PROSE * 40, "日本語 ▁ 😀\n\n x  y ", "\x00\t<|endoftext|> <s>"]
    texts += [f"{PROSE}number {i} of the list" * (1 + i % 3) for i in range(40)]
    out = [(i, t, [None, "b", "a", "é"][i % 4]) for i, t in enumerate(texts)]
    return out + [out[5], (None, "no id", "a"), (None, PROSE, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns carry names that operators use inside.
    return spark.createDataFrame([(*r, "x", "x", 1, 2, 3) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, rows, empty):
    path = model("piece_bpe_32k.model")
    encode = token_counts.load_model(path).encode
    want = Counter((i, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 100) for i, t, _ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, path, limit=100).collect())) == want
    assert token_counts.count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("text", [PROSE * 50, "ab" * 900 + " end", " " * 700, "x▁y " * 300, "日本語" * 300 + " 😀\n" * 99])
def test_spliced_chunks_equal_the_whole_encoding(text):
    path = model("piece_bpe_32k.model")
    for chunk, overlap in ((64, 4), (97, 30)):
        found = [i for ids in token_counts.chunked_ids(text, path, chunk, overlap) for i in ids]
        assert found == token_counts.load_model(path).encode(text)


def test_token_files_hold_every_id(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path, whole = model("byte_bpe_50k.json"), Tokenizer.from_file(model("byte_bpe_50k.json"))
    token_files.write_token_files(docs, str(tmp_path / "t"), path, end_id=2)
    want, start = Counter(), 0
    for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = whole.encode(t or "", add_special_tokens=False).ids + [2]
        want[(i, start, len(ids), zlib.crc32(array("I", ids).tobytes()))] += 1
        start += len(ids)
    assert Counter(map(tuple, token_files.index_token_files(spark, str(tmp_path / "t")).collect())) == want
    block = next(b for b in spark.read.parquet(str(tmp_path / "t" / "blocks")).collect() if 4 in b["doc_ids"]).asDict()
    ids = token_files.read_frame(block, block["doc_ids"].index(4), token_files.load_dictionary(spark, str(tmp_path / "t")))
    assert ids.tolist() == whole.encode("one two").ids + [2]
    token_files.write_token_files(empty, str(tmp_path / "e"), path, end_id=2)
    assert token_files.index_token_files(spark, str(tmp_path / "e")).count() == 0


def test_mix_targets_share_the_excess():
    got = mixing.targets({"a": 10, "b": 1000, None: 100}, (5, 2, 1), 3)
    assert got["a"] == 30 and math.isclose(sum(got.values()), 1110) and got[None] == 300
    assert got["b"] == 780


def test_mix_meets_targets_and_repeats(docs, rows, empty):
    taken = mixing.taken_words(docs).collect()
    assert len(taken) == len(rows) and Counter(taken) == Counter(mixing.taken_words(docs.repartition(5)).collect())
    assert all(r.taken <= 3 * r.size and r.taken % max(1, r.size) == 0 for r in taken)
    words = {(i, len((t or "").split())) for i, t, _ in rows if not t or "\x00" not in t}
    assert words <= {(r.doc_id, r.size) for r in taken}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in taken)
    assert mixing.taken_words(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_splitting_tree_keeps_quotas():
    counts = np.array([50, 7, 0, 300])
    parts = mixing.split_quotas(counts, 7, np.random.default_rng(1))
    assert len(parts) == 7 and (sum(parts) == counts).all()
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 3


def test_licence_scan_finds_notices_anywhere(spark, empty):
    mit = licences.TEMPLATES[3][1].replace("Software", "Program")
    texts = [PROSE + "\nReleased under the MIT License.", PROSE * 9 + mit + PROSE, PROSE, None, "All rights reserved",
             "this work is licensed under the GNU general public license version 2 " + PROSE]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licence for r in got] == ["MIT", "MIT", None, None, "all-rights-reserved", "GPL-2.0"]
    assert got[0].likeness == 1.0 and 0.8 <= got[1].likeness < 1 and len(got[1].notices) == 1
    assert licences.scan_licences(empty).count() == 0


def test_licence_notice_is_found_after_shared_words():
    first = licences.TEMPLATES[3][1].split(" The above copyright")[0]
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    alone = scanner.scan(first)
    assert alone[0][0] == "MIT" and alone[0][1] > 0.8
    for gap in range(30):
        found = scanner.scan("some of the " + "plain " * gap + first + " other text")
        assert len(found) == 1 and found[0][0] == "MIT" and found[0][1] >= alone[0][1]


@pytest.mark.parametrize("licence, notice", [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    *licences.FULL_TEXTS,
], ids=lambda x: x[:12])
def test_licence_headers_and_full_texts(licence, notice):
    found = licences.Scanner(licences.TEMPLATES, 0.8).scan(PROSE + notice + " " + PROSE)
    assert found[0][0] == licence


def spots_of(text, chain=2):
    """Signatures as word tuples, by a plain walk over the words."""
    import re

    words = re.split(r"[\x00-/:-@\[-`{-\x7f]+", " " + text.lower())
    common = {"", *spot_signatures.COMMON_WORDS}
    out = set()
    for i, w in enumerate(words):
        following = [x for x in words[i:] if x not in common][:chain]
        if w in common and len(following) == chain:
            out.add((w, *following))
    return out


def test_spot_signatures_and_likeness(spark):
    a, b = PROSE * 2 + "a small end of it all", PROSE + "and the moon over a quiet lake shone for hours"
    got = spark.createDataFrame([(a, b)], "a string, b string").select(
        spot_signatures.signatures(F.col("a")).alias("a"), spot_signatures.signatures(F.col("b")).alias("b")
    ).select(F.size("a.spots"), F.size("b.spots"), spot_signatures.likeness(F.col("a"), F.col("b")), spot_signatures.likeness(F.col("a"), F.col("b"), 0.99)).first()
    x, y = spots_of(a), spots_of(b)
    assert min(len(x), len(y)) >= spot_signatures.FEW_SPOTS
    assert tuple(got)[:2] == (len(x), len(y)) and math.isclose(got[2], len(x & y) / len(x | y))


def test_likeness_compares_sets_of_one_kind(spark):
    spots = "the red fox of green hills in deep snow on high roads to far towns with old gates by night rain "
    pairs = [
        (spots, spots.replace(" with", "").replace(" by", "").replace(" to far", " far"), 1.0),  # spots on both sides of the limit
        ("今天天气很好我们去公园散步", "今天天气很好我们去公园跑步", 0.8),
        ("東京の天気は晴れです", "東京の天気は雨です", 0.5),
        ("วันนี้อากาศดีมาก", "วันนี้อากาศร้อนมาก", 0.5),
    ]
    a, b = (spot_signatures.signatures(F.col(c)) for c in "ab")
    got = spark.createDataFrame(pairs, "a string, b string, least double").select("least", spot_signatures.likeness(a, b).alias("found"), F.size(a["spots"]), F.size(b["spots"])).collect()
    assert got[0][2] >= spot_signatures.FEW_SPOTS > got[0][3]
    assert all(r.found >= r.least for r in got)


def test_spot_near_duplicates_equal_brute_force(spark, docs, rows, empty):
    # Made-up texts with fewer spots than the limit, close to others with more.
    few = "the red fox of green hills in deep snow on high roads to far towns with old gates by night rain "
    more = [(900, few), (901, few.replace(" with", "").replace(" by", "").replace(" to far", " far")), (902, few.replace("red", "the red")), (903, few.replace("rain", "wind"))]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    docs = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    found = docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()
    rows = [(r.doc_id, frozenset(r.s.spots), frozenset(r.s.words)) for r in found]

    def close(a, b):
        x, y = a[1:2] + b[1:2] if min(len(a[1]), len(b[1])) >= spot_signatures.FEW_SPOTS else a[2:] + b[2:]
        return len(x & y) >= 0.8 * len(x | y) - 1e-9

    alike = {(a[0], b[0]) for a, b in itertools.product(rows, rows) if close(a, b)}
    assert (900, 901) in alike
    root = {i: i for i, *_ in rows}
    for _ in rows:
        for i, j in alike:
            root[i] = root[j] = min(root[i], root[j])
    got = spot_signatures.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == root
    assert {r.doc_id: r.links for r in got} == {i: sum(a == i for a, _ in alike) - 1 for i, *_ in rows}
    assert spot_signatures.near_duplicates(empty).count() == 0


def test_exact_copies(docs, rows, empty):
    got = exact_dedup.mark_copies(docs).collect()
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, keep[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and Counter(r.text or "" for r in left.collect()) == Counter(list(groups))
    assert exact_dedup.mark_copies(empty).count() == 0 and exact_dedup.without_copies(empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 5000])
def test_perfect_hash_is_minimal(n):
    digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(n)), np.uint8)
    slots = exact_dedup.slots_of(digests, exact_dedup.displacements(digests), n)
    assert sorted(slots.tolist()) == list(range(n))


def test_hot_blocks_are_looked_up_in_shares(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), exact_dedup.digest((F.col("id") % 7).cast("string")).alias("digest"))
    entries = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")).where("copies > 57")
    got = exact_dedup.look_up(rows, exact_dedup.build_index(entries, 2), 2, {0: 3, 1: 5}, 1).collect()
    assert len(got) == 400 and all(r.first for r in got)
    assert all(r.copies is None or (r.copies == 58 and r.keep_id == 399 - (399 - r.doc_id) % 7) for r in got)
    assert sum(r.copies is None for r in got) == 57 * 6


def test_fingerprint_bits():
    for text, n in ((PROSE, 3), ("One two", 3), ("x", 3), (" \t", 3), (PROSE * 30, 5)):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text, n) == want


def test_close_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63, 30)}
    for x in list(prints):
        for flips in (1, 2, 3, 4):
            y = (x % 2**64) ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False))
            prints.add(y - 2**64 if y >> 63 else y)
    want = {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    got = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in prints], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 90


def test_near_copy_groups(docs, rows, empty):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {t: simhash.fingerprint_of(t or "", 3) for _, t, _ in rows}
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{prints[t]:016x}") for i, t, _ in rows)
    root = {p: min((i for i, t, _ in rows if prints[t] == p and i is not None), default=None) for p in prints.values()}
    for _ in prints:
        for a, b in itertools.permutations(root, 2):
            if (a ^ b).bit_count() <= 3 and root[b] is not None and (root[a] is None or root[b] < root[a]):
                root[a] = root[b]
    assert all(r.component_id == root[int(r.fingerprint, 16)] for r in got)
    assert simhash.first_of_each_group(docs).columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (5, 4), (5, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 4: 4, 5: 4}


def test_shards_are_even_and_keep_copies_together(spark, docs, rows, empty):
    got = sharding.shard_documents(docs, shards=3).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for s in range(3):
        mine = [r.slot for r in got if r.shard == s]
        assert sorted(mine) == list(range(len(mine)))
    many = spark.createDataFrame([(i, f"text {i if i % 4 else i % 40}" + "x" * (i % 50)) for i in range(4000)], "doc_id long, text string")
    many = many.union(spark.createDataFrame([(9000 + i, "hot text") for i in range(2000)], many.schema))
    got = sharding.shard_documents(many, shards=10).collect()
    loads = Counter()
    for r in got:
        loads[r.shard] += r.size
    assert len(loads) == 10 and max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    hot = Counter(r.shard for r in got if r.doc_id >= 9000)
    assert sum(n for _, n in hot.most_common(4)) > 0.6 * 2000  # too large for one shard, yet not scattered
    homes = {}
    for r in got:
        homes.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    copied = {t: len(s) for t, s in homes.items() if t[0] != zlib.crc32(b"hot text")}
    assert set(copied.values()) == {1}  # no other group is split
    assert len(hot) == math.ceil(2000 * 24 / (sum(loads.values()) / 10))
    assert sharding.shard_documents(empty).count() == 0


def test_toxicity_on_held_out_rows(spark, empty):
    # Made-up insults stand for toxic words.
    rows = [(i, PROSE[: 20 + i % 60] + (" you foulword" if i % 3 == 0 else " you friend"), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _, _ in rows)
    assert all(got[i].predicted == y for i, _, y in rows if got[i].held_out)
    assert 0 <= got[None].score <= 1 and got[1000].predicted == 0
    assert toxicity.without_toxic(docs, labels).count() == 402
    assert toxicity.score_documents(empty, labels.limit(0)).count() == 0


def test_sampled_pieces_are_lossless_and_repeatable(docs, rows, empty):
    path = model("piece_bpe_32k.model")
    sampled = sampled_pieces.sample_pieces(F.col("text"), F.col("doc_id"), path)
    got = docs.select("doc_id", "text", sampled.alias("s")).collect()
    decode = token_counts.load_model(path).decode
    assert len(got) == len(rows) and all(r.s.lossless and decode(r.s.pieces) == (r.text or "") for r in got)
    again = docs.repartition(1).select("doc_id", "text", sampled.alias("s")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    copies = {tuple(r.s.pieces) for r in got if r.text == PROSE}
    assert len(copies) > 1
    back = docs.select("text", sampled_pieces.decode_pieces(sampled["pieces"], path).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)
    assert empty.select(sampled).count() == 0


def test_samples_follow_the_lattice():
    """Frequencies of all segmentations of one word against their exact chances."""
    known = sampled_pieces.vocabulary(model("piece_bpe_32k.model"))
    share = {known.decoded[i]: math.exp(s) for i, s in zip(known.piece.tolist(), known.share.tolist()) if i >= 0}
    word, weights = b" the", {}
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in share for p in parts):
            weights[tuple(parts)] = math.prod(share[p] for p in parts)
    n = 40_000
    drawn = sampled_pieces.sample_batch(["the"] * n, np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), known)
    seen = Counter(tuple(known.decoded[i] for i in ids.tolist()) for ids in drawn)
    assert set(seen) <= set(weights)
    for parts, weight in weights.items():
        chance = weight / sum(weights.values())
        assert abs(seen[parts] / n - chance) < 4 * math.sqrt(chance / n) + 1e-4
