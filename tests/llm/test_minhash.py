"""Groups by word-pair similarity against all pairs of small texts made up for the test."""

import itertools

import numpy as np
import pytest

from adyield.llm import minhash

WORDS = [f"word{i}" for i in range(60)]


def shingles(text, n=2):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, percent=80):
    """Smallest reachable id per row, links found by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    low = [i for i, _ in rows]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            known = [x for x in (low[a], low[b]) if x is not None]
            low[a] = low[b] = min(known, default=None)
    return sorted(((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, low)), key=str)


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies in chains, odd texts, repeated and missing ids."""
    draw = np.random.default_rng(5)
    out = []
    for base in range(12):
        words = list(draw.choice(WORDS, 40 + 30 * base))
        for _ in range(6):  # each differs from the one before in a word or two
            out.append((len(out), " ".join(words)))
            words[int(draw.integers(len(words)))] = "changed"
    odd = [None, "", " \t\n", "One", "one", "one two", "ONE\x0btwo", "two one", "日本語 テキスト", "a a a a", "a a", " ".join(WORDS * 500)]
    out += [(100 + i, t) for i, t in enumerate(odd)]
    return out + [out[0], (3, "another text under a used id"), (None, out[0][1]), (None, "only without an id")]


def test_groups_equal_all_pairs(spark, rows):
    # Extra columns carry names that the operator uses inside.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, key int")
    got = minhash.near_duplicate_groups(docs.repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert len({r.component_id for r in got}) < len(rows) - 40
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chains_are_joined(spark):
    """No text of these chains is similar to all others, so comparisons with one of them can't link them all."""
    draw, rows = np.random.default_rng(8), []
    for _ in range(4):
        words = list(draw.choice(WORDS, 60))
        for step in range(25):
            rows.append((len(rows), " ".join(words)))
            words[2 * step] = words[2 * step + 1] = f"changed{step}"
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert sum(r.kept for r in got) == 4


def test_signatures_within_the_distance_share_a_key(spark):
    draw = np.random.default_rng(1)
    first = minhash.signature(draw.integers(0, 1 << 63, 500).astype(np.uint64))
    symbols = [(chunk, at) for chunk in range(minhash.CHUNKS) for at in range(minhash.CHUNK_SYMBOLS)]
    pairs = []
    for wrong in (0, 1, 20, minhash.MAX_DIFFERING, minhash.MAX_DIFFERING + 1):
        for _ in range(20):
            other = first.copy()
            for i in draw.choice(len(symbols), wrong, replace=False):
                chunk, at = symbols[i]
                other[chunk] ^= int(draw.integers(1, 1 << minhash.SYMBOL_BITS)) << (minhash.STRIDE * at)
            pairs.append((wrong, first.tolist(), other.tolist()))
    df = spark.createDataFrame(pairs, "wrong int, a array<long>, b array<long>")
    got = df.selectExpr("*").select("wrong", minhash.close(df["a"], df["b"]).alias("close"),
                                    minhash.chunk_keys(df["a"]).alias("x"), minhash.chunk_keys(df["b"]).alias("y")).collect()
    for r in got:
        assert r.close == (r.wrong <= minhash.MAX_DIFFERING)
        assert not r.close or set(r.x) & set(r.y)


def test_signatures_estimate_similarity():
    """Of sets that share 80% of their union, about a fifth of the symbols differ."""
    draw, differing = np.random.default_rng(2), []
    for _ in range(200):
        values = np.unique(draw.integers(0, 1 << 63, 500).astype(np.uint64))
        a, b = minhash.signature(values[:450]), minhash.signature(values[50:])
        lanes = [(a ^ b) >> (minhash.STRIDE * i) & 2047 for i in range(minhash.CHUNK_SYMBOLS)]
        differing.append(int((np.array(lanes) != 0).sum()))
    assert abs(np.mean(differing) / minhash.SYMBOLS - 0.2) < 0.02 and max(differing) <= minhash.MAX_DIFFERING


def test_less_similar_texts_are_refused(spark):
    with pytest.raises(ValueError):
        minhash.near_duplicate_groups(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), percent=50)
