"""Vector codes against a plain version on vectors made up for the test."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from adyield.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, entry int"


def plain(rows, parts, entries, rounds):
    """``vec_id, code, error, label_error, digest`` by whole numbers of Python."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    size = len(kept[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[near(c[p], books[p])[1]].append(c[p])
            for k, found in members.items():
                books[p][k] = [sum(x) // len(found) for x in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = defaultdict(int)
    for (_, _, label), code in zip(kept, codes):
        errors[label] += sum(d for d, _ in code)
    return sorted(((i, "".join(f"{k:02x}" for _, k in code), sum(d for d, _ in code), errors[label], digest)
                   for (i, _, label), code in zip(kept, codes)), key=str)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    out = [(i, [float(np.float32(x)) for x in draw.normal(i % 3, 0.3, 8)], [None, 1, 2][i % 3]) for i in range(150)]
    out += [(200 + i, out[7][1], 1) for i in range(60)]  # one vector many times
    odd = [None, [], [None] + [0.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, [-1e-9] * 8]
    return out + [(-9 + i, v, None) for i, v in enumerate(odd)] + [out[3]]


def test_codes_equal_a_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMBERS_PER_BLOCK", 40)  # several owners for each entry
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    for parts, entries, rounds in ((4, 5, 3), (2, 16, 6), (8, 1, 1)):
        got = vector_codes.report_codes(*vector_codes.compress(vectors, parts, entries, rounds)).collect()
        assert sorted(map(tuple, got), key=str) == plain(rows, parts, entries, rounds)


def test_only_changing_members_move(spark):
    parts = np.array([[0, 0], [1, 1], [9, 9], [10, 10]], np.int64)
    block = [(0, 0, 3, parts.astype("<i4").tobytes(), 4, [20, 20])]
    moves = vector_codes.next_moves(spark.createDataFrame(block, vector_codes.BLOCK), np.array([[[0, 0], [10, 10]]]))
    got = {(r.moved, r.entry, r.salt): np.frombuffer(r.members, "<i4").tolist() for r in moves.collect()}
    assert got == {(False, 0, 3): [0, 0, 1, 1], (True, 1, 3): [9, 9, 10, 10]}


def test_small_and_odd_tables(spark):
    def codes(rows):
        vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
        return sorted(map(tuple, vector_codes.report_codes(*vector_codes.compress(vectors)).collect()))

    assert codes([]) == [] and codes([(1, None, 1)]) == []
    one, long, huge = (1, [0.5] * 8, 1), (2, [0.5] * 16, 1), (3, [1e30] * 8, 1)
    assert [r[:4] for r in codes([one, long, huge])] == [(1, "00" * 8, 0, 0)]
    with pytest.raises(ValueError):
        codes([(1, [0.5] * 7, 1)])
