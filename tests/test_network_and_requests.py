"""Graph algorithms against direct computations, and request-log ordering on made-up logs."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.operators import network
from newslens.plans import corpus


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_a_long_path_and_isolated_nodes(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)] + [("n050", "n055"), ("n055", "n051")]
    got = network.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_topic_clusters_match_union_find(spark, sf0001):
    clusters = {r.topic: (r.cluster, r.size) for r in corpus.topic_clusters(spark, sf0001).collect()}
    pairs = [(r.topic_a, r.topic_b) for r in corpus.topic_pairs(spark, sf0001).collect()]
    expected = _union_find(list(clusters), pairs)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert clusters == {t: (c, sizes[c]) for t, c in expected.items()}


def test_a_hub_is_spread_over_all_tasks(spark):
    star = spark.range(1, 40_001).select(F.lit(0).cast("bigint").alias("a"), F.col("id").alias("b"))
    found = network.connected_components(spark.range(40_001).withColumnRenamed("id", "node"), star)
    assert found.where("component <> 0").count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = network._with_smallest(network._neighbours(star).where("v < u or u = 0"), 40_000)
        parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) >= 8 and max(parts) <= 2 * sum(parts) / len(parts)


def _modularity(edges, community):
    whole = sum(w for _, _, w in edges)
    inside, degree = defaultdict(float), defaultdict(float)
    for a, b, w in edges:
        degree[community[a]] += w
        degree[community[b]] += w
        inside[community[a]] += w * (community[a] == community[b])
    return sum(inside[c] / whole - (d / (2 * whole)) ** 2 for c, d in degree.items())


def _one_by_one(edges):
    """Communities by moving one node after the other, then one community after the other."""
    whole = sum(w for _, _, w in edges)
    final = {n: n for a, b, _ in edges for n in (a, b)}
    while True:
        near, degree = defaultdict(lambda: defaultdict(float)), defaultdict(float)
        for a, b, w in edges:
            degree[a] += w
            degree[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        own, total, moved, ever = {n: n for n in degree}, dict(degree), True, False
        while moved:
            moved = False
            for n in sorted(degree):
                ties = defaultdict(float)
                for other, w in near[n].items():
                    ties[own[other]] += w
                total[own[n]] -= degree[n]
                gains = {c: ties[c] - degree[n] * total[c] / (2 * whole) for c in [own[n], *ties]}
                best = max(sorted(gains), key=gains.get)
                if gains[best] > gains[own[n]] + 1e-12:
                    own[n], moved, ever = best, True, True
                total[own[n]] += degree[n]
        if not ever:
            return final
        final = {n: own[c] for n, c in final.items()}
        merged = defaultdict(float)
        for a, b, w in edges:
            merged[tuple(sorted((own[a], own[b])))] += w
        edges = [(a, b, w) for (a, b), w in merged.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_communities_are_as_good_as_moving_one_by_one(spark, data_root, folder):
    edges = [tuple(r) for r in corpus.topic_pairs(spark, f"{data_root}/{folder}").collect()]
    found = {r["topic"]: (r["community"], r["size"]) for r in corpus.topic_communities(spark, f"{data_root}/{folder}").collect()}
    community = {t: c for t, (c, _) in found.items()}
    assert _modularity(edges, community) >= 0.95 * _modularity(edges, _one_by_one(edges))
    inside = [(a, b) for a, b, _ in edges if community[a] == community[b]]
    assert _union_find(list(community), inside) == community
    sizes = Counter(community.values())
    assert all(size == sizes[c] for c, size in found.values())


def _dense_pagerank(nodes, edges, d=0.85, rounds=500):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[index[s]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - d) / n)
        dangling = rank[out == 0].sum()
        new += d * dangling / n
        for s, t, w in edges:
            new[index[t]] += d * rank[index[s]] * w / out[index[s]]
        rank = new
    return {node: rank[i] for node, i in index.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e", "f"]
    edges = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("d", "c", 5.0), ("e", "f", 1.0)]
    got = network.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double"),
    )
    ranks = {r.node: r.rank for r in got.collect()}
    expected = _dense_pagerank(nodes, edges)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    for node in nodes:
        assert ranks[node] == pytest.approx(expected[node], rel=1e-6)


def test_keyword_rank_sums_to_one(spark, sf0001):
    ranks = corpus.keyword_rank(spark, sf0001).collect()
    assert ranks and sum(r.rank for r in ranks) == pytest.approx(1.0, abs=1e-6)
    assert len({r.node for r in ranks}) == len(ranks)


LOG_SCHEMA = (
    "request_id bigint, session_id string, route string, argument string, "
    "requested_at timestamp, received_at timestamp"
)


def _t(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)
