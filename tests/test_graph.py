"""Connected components of graphs made up for the test, with nodes that hold most links."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.operators import graph
from returnlens.plans.workspace import run_folder


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    label = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def star(hub: int, first: int, size: int) -> list[tuple[int, int]]:
    return [(hub, first + i) for i in range(size)]


@pytest.mark.parametrize("edges", [
    star(0, 1, 3000) + [(9000, 9001), (9001, 9002)],
    star(99_999, 1, 3000) + [(i, i + 1) for i in range(10_000, 10_040)],
    star(5000, 1, 1500) + star(5001, 6000, 1500) + [(7000, 1), (20_000, 20_001), (20_002, 20_001)],
    [(int(a), int(b)) for a, b in np.random.default_rng(3).integers(0, 4000, (2500, 2)) if a != b],
], ids=["small hub", "large hub", "two hubs", "random"])
def test_components(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "SPLIT_FROM", 0)
    table = spark.createDataFrame(edges, "src long, dst long")
    got = graph.connected_components(table, run_folder(spark, "graph-test")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(edges)


def test_links_of_a_heavy_node_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(graph, "SPLIT_FROM", 0)
    links = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"))
    hubs = links.groupBy("src").agg(F.min("dst").alias("hub"), F.count(F.lit(1)).alias("n"))
    rows = graph._with_hub(links, hubs, 40_000).select("src", "dst", "hub", F.spark_partition_id().alias("part")).collect()
    assert {(r.src, r.dst, r.hub) for r in rows} == {(-1, i, 0) if i % 2 == 0 else (i, i, i) for i in range(40_000)}
    assert max(Counter(r.part for r in rows if r.src == -1).values()) <= 2_500
