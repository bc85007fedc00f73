"""Shards of linked documents: every document once, even sizes and few cut links."""

import os
from collections import Counter

import pytest

from adyield.llm.linked_shards import shard_linked
from adyield.llm.queries import near_copy_shards

NODES, LINKS = "node long, size long", "a long, b long"


def cut_links(rows, links):
    shard = {r.node: r.shard for r in rows}
    pairs = {(min(p), max(p)) for p in links if p[0] != p[1] and p[0] in shard and p[1] in shard}
    return sum(shard[a] != shard[b] for a, b in pairs)


def test_small_groups_meet_and_sizes_stay_even(spark):
    # 200 chains of ten documents each, and as many documents without links.
    links = [(i, i + 1) for i in range(2000) if i % 10 != 9]
    odd_ones = [(5, 4), (4, 5), (7, 7), (8, 10**9), (None, 3)]
    nodes = [(i, 50 + i % 7) for i in range(4000)]
    placed, cuts = shard_linked(spark.createDataFrame(nodes, NODES), spark.createDataFrame(links + odd_ones, LINKS), shards=8)
    rows = placed.collect()
    assert sorted((r.node, r.size) for r in rows) == nodes
    assert cuts[-1] == cut_links(rows, links)
    assert cuts[0] > 1400 and cuts[-1] < cuts[0] / 3
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    even = sum(size for _, size in nodes) / 8
    assert sorted(loads) == list(range(8)) and all(0.85 * even < load < 1.15 * even for load in loads.values())


def test_a_hub_with_a_third_of_all_documents(spark):
    links = [(0, i) for i in range(1, 1000)]
    nodes = [(i, 10) for i in range(3000)]
    placed, cuts = shard_linked(spark.createDataFrame(nodes, NODES), spark.createDataFrame(links, LINKS), shards=10)
    rows = placed.collect()
    assert len(rows) == 3000 and cuts[-1] == cut_links(rows, links)
    # The hub's shard holds 300 documents, so at least 700 links stay cut.
    assert 699 <= cuts[-1] < 720
    assert max(Counter(r.shard for r in rows).values()) < 360


def test_without_links_or_documents(spark):
    none = spark.createDataFrame([], LINKS)
    placed, cuts = shard_linked(spark.createDataFrame([(1, 5), (2, 0)], NODES), none, shards=3)
    assert {r.node for r in placed.collect()} == {1, 2} and cuts == [0]
    placed, cuts = shard_linked(spark.createDataFrame([], NODES), none, shards=3)
    assert placed.collect() == [] and cuts == [0]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_near_copies_lie_together(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = near_copy_shards(spark, folder).collect()
    ids = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id").distinct().collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in ids)
    shard = {r.doc_id: r.shard for r in rows}
    copies = [r for r in rows if r.doc_id != r.component_id and r.component_id is not None]
    assert sum(r.shard == shard[r.component_id] for r in copies) >= 0.5 * len(copies)
