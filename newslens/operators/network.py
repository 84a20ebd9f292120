"""Graph computations over topic and keyword relations, as iterated DataFrame jobs.

All algorithms keep the graph distributed: each round is a join and an
aggregate, and its result is written to the shared folder, so
the lineage (and the plan) stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.common import attach
from newslens.session import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a ``node`` column and ``edges`` columns ``a`` and ``b``
    (undirected). Uses the alternating large-star / small-star rounds of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which converge in a logarithmic number of rounds; it goes on until nothing
    changes, when every node points straight at its component's minimum.
    Returns ``node``, ``component``.
    """
    current = written(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    n_edges = current.count()
    while True:
        # The convergence test reads each round's edges twice and the next round builds on them.
        after_small = written(_small_star(_large_star(current, n_edges), n_edges))
        changed = (
            after_small.join(current, ["a", "b"], "left_anti").limit(1).count()
            + current.join(after_small, ["a", "b"], "left_anti").limit(1).count()
        )
        current = after_small
        if changed == 0:
            break
    # At the fixed point each edge (a, b) has a = the component minimum.
    pointers = current.groupBy("b").agg(F.min("a").alias("component"))
    labelled = nodes.select("node").distinct().join(
        pointers.withColumnRenamed("b", "node"), "node", "left"
    )
    return labelled.select("node", F.coalesce("component", "node").alias("component"))


def _neighbours(edges: DataFrame, *kept: str) -> DataFrame:
    """Both directions of every undirected edge as (u, v)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v"), *kept).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"), *kept)
    )


def _with_smallest(adj: DataFrame, n_edges: int) -> DataFrame:
    """Add ``m``, the smallest neighbour of ``u``; a node with very many neighbours takes no task for itself."""
    smallest = adj.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return attach(adj, smallest, "u", "v", n_edges)


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    out = _with_smallest(_neighbours(edges), n_edges).where(F.col("v") > F.col("u")).select("v", F.least("m", "u").alias("m"))
    return out.select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    spokes = _with_smallest(_neighbours(edges).where(F.col("v") < F.col("u")), n_edges)
    ends = spokes.select(F.explode(F.array("v", "u")).alias("x"), "m")
    return ends.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Divide a weighted graph into communities of high modularity: ``node``, ``community``.

    ``edges`` has ``a``, ``b`` and a positive ``weight``, each pair once. Nodes move
    to the neighbouring community that raises modularity most, half of them at a
    time so that neighbours don't swap places; then communities are taken as
    nodes, until none moves. Nodes that no edges inside a community connect are
    set apart. A community is named by its smallest node; a node without edges
    is one of its own.
    """
    links = written(edges.where(F.col("a") != F.col("b")).select("a", "b", F.col("weight").cast("double").alias("weight")))
    whole = links.agg(F.sum("weight")).first()[0]
    members = written(nodes.select("node", F.col("node").alias("community")).distinct())
    level = links
    while whole:
        found = _moved(level, whole)
        if found is None:
            break
        members = written(
            members.join(found.withColumnRenamed("node", "community"), "community", "left").select(
                "node", F.coalesce("target", "community").alias("community")
            )
        )
        level = written(_contracted(level, found))
    a, b = (members.select(F.col("node").alias(c), F.col("community").alias(f"in_{c}")) for c in "ab")
    inside = links.join(a, "a").join(b, "b").where("in_a = in_b").select("a", "b")
    return connected_components(nodes, inside).withColumnRenamed("component", "community")


def _contracted(edges: DataFrame, found: DataFrame) -> DataFrame:
    """The graph of the communities; edges inside one become a loop."""
    a, b = (found.select(F.col("node").alias(c), F.col("target").alias(f"in_{c}")) for c in "ab")
    ends = edges.join(a, "a").join(b, "b")
    return ends.groupBy(F.least("in_a", "in_b").alias("a"), F.greatest("in_a", "in_b").alias("b")).agg(
        F.sum("weight").alias("weight")
    )


def _moved(edges: DataFrame, whole: float) -> DataFrame | None:
    """``node`` and ``target``, its community once no move raises modularity; None if none ever did."""
    both = _neighbours(edges, "weight")
    loops = edges.where("a = b").select(F.col("a").alias("node"), (2 * F.col("weight")).alias("loop"))
    degrees = both.where("u <> v").groupBy(F.col("u").alias("node")).agg(F.sum("weight").alias("k"))
    state = written(
        degrees.join(loops, "node", "full").select(
            "node", F.col("node").alias("own"), (F.coalesce("k", F.lit(0.0)) + F.coalesce("loop", F.lit(0.0))).alias("k")
        )
    )
    between = both.where("u <> v")
    best, best_state, start, idle, turn = -1.0, None, None, 0, 0
    while True:
        totals = state.groupBy("own").agg(F.sum("k").alias("total")).withColumnRenamed("own", "there")
        near = between.join(state.select(F.col("node").alias("v"), F.col("own").alias("there")), "v")
        ties = near.groupBy(F.col("u").alias("node"), "there").agg(F.sum("weight").alias("ties"))
        staying = state.select("node", F.col("own").alias("there"), F.lit(0.0).alias("ties"))
        options = ties.unionByName(staying).groupBy("node", "there").agg(F.sum("ties").alias("ties"))
        weighed = options.join(state, "node").join(totals, "there")
        stays = F.col("there") == F.col("own")
        others = F.col("total") - F.when(stays, F.col("k")).otherwise(0)
        gain = F.round(F.col("ties") - F.col("k") * others / (2 * whole), 9)
        choices = written(
            weighed.groupBy("node", "own", "k").agg(
                F.max(F.struct(gain.alias("gain"), stays.alias("stays"), F.col("there"))).alias("best"),
                F.max(F.when(stays, F.col("ties"))).alias("inside"),
                F.max(F.when(stays, F.col("total"))).alias("total"),
            )
        )
        # Loops stay inside whatever moves, so they don't matter for the comparison.
        quality = F.sum(F.col("inside") / (2 * whole) - F.col("k") * F.col("total") / (4 * whole * whole))
        value, wanting = choices.agg(quality, F.count_if(~F.col("best.stays"))).first()
        start = value if start is None else start
        idle = 0 if value > best + 1e-6 else idle + 1
        if value > best:
            best, best_state = value, state
        if not wanting or idle == 4:
            break
        turn += 1
        moves = ~F.col("best.stays") & ((F.xxhash64("node", F.lit(turn)) % 2 == 0) | F.lit(wanting == 1))
        state = choices.select("node", F.when(moves, F.col("best.there")).otherwise(F.col("own")).alias("own"), "k")
    return best_state.select("node", F.col("own").alias("target")) if best > start + 1e-9 else None


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Weighted PageRank by power iteration; returns ``node``, ``rank`` summing to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``. Each node passes
    ``damping`` of its rank along its out-edges in proportion to weight;
    nodes without out-edges spread theirs over all nodes; every node also
    gets ``(1 - damping) / N``. Each round shrinks the error by ``damping``, so
    the iteration always reaches the tolerance; a damping of 1 or more, with
    which it might not, is refused.

    Only nodes with out-edges pass rank selectively, so the iteration runs on
    the subgraph among them; everything else is one final pass over all
    edges. The mass held by nodes without out-edges is a scalar per round.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    all_nodes = nodes.select("node").distinct()
    n_nodes = all_nodes.count()
    if n_nodes == 0:
        return all_nodes.select("node", F.lit(0.0).alias("rank"))
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = edges.join(totals, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    )
    senders = written(totals.select(F.col("src").alias("node")))
    inner = written(shares.join(senders.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    base = (1.0 - damping) / n_nodes

    def step(ranks: DataFrame, held: float, targets: DataFrame, links: DataFrame) -> DataFrame:
        spread = damping * (1.0 - held) / n_nodes
        incoming = (
            links.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        return targets.join(incoming.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            (F.lit(base + spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
        )

    ranks = senders.select("node", F.lit(1.0 / n_nodes).alias("rank"))
    held = ranks.agg(F.sum("rank")).first()[0] or 0.0
    while True:
        new = written(step(ranks, held, senders, inner))
        delta, held = (
            new.join(ranks.withColumnRenamed("rank", "_old"), "node")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
                F.sum("rank"),
            )
            .first()
        )
        held = held or 0.0
        ranks = new
        if delta is None or delta < tolerance:
            break
    return step(ranks, held, all_nodes, shares)
