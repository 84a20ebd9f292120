"""A Merkle manifest of a table: one hash that vouches for every row.

Every row is a leaf. The leaves of a group, such as a language, form a tree, and
the groups' roots form one more. A row's proof lists the hashes beside its way
to the root; whoever holds the root can then check the row without the table.

Each level is one aggregation: a parent's children are spread over a column for
each slot. All columns joined give the parent's hash, and all but a child's own
give the siblings that its proof needs.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import numbered, stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in front; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row a parent: its children's hashes in ``slots`` and what they carry in ``members``."""
    place = F.col("place")
    slots = [F.max(F.when(place % FANOUT == i, F.col("digest"))).alias(f"slot{i}") for i in range(FANOUT)]
    spread = nodes.groupBy("tree", F.floor(place / FANOUT).alias("parent")).agg(
        F.max("width").alias("width"), F.collect_list(F.struct("place", *carried)).alias("members"), *slots
    )
    return spread.select(
        "tree", F.col("parent").alias("place"), "width", "members", F.array(*(f"slot{i}" for i in range(FANOUT))).alias("slots")
    )


def _climb(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, the leaves' first, and each tree's root. A lone leaf is its own root."""
    widest = nodes.agg(F.max("width")).first()[0] or 1
    levels = []
    while not levels or widest > 1:
        levels.append(stored(_parents(nodes, [] if levels else carried)))
        digest = F.when(F.col("width") == 1, F.get("slots", F.lit(0))).otherwise(F.sha2(F.array_join("slots", ""), 256))
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("width") / FANOUT).alias("width"), digest.alias("digest"))
        widest = ceil(widest / FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], proofs: DataFrame, *kept: str) -> DataFrame:
    """What the leaves carry, with ``leaf`` and ``proof``, given each tree's proof of its root.

    ``kept`` columns of a tree go to all of its leaves.
    """
    found = proofs.withColumn("place", F.lit(0).cast("bigint"))
    slot = (F.col("place") % FANOUT).cast("int")
    left, right = F.slice("slots", F.lit(1), slot), F.slice("slots", slot + 2, F.lit(FANOUT))
    step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    proof = F.when(F.col("width") > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
    for level in reversed(levels):
        children = level.join(found.select("tree", "place", "proof", *kept), ["tree", "place"]).select(
            "tree", "width", "slots", "proof", *kept, F.explode("members").alias("member")
        )
        opened = children.select("tree", "width", "slots", "proof", *kept, "member.*")
        found = opened.withColumns({"leaf": F.get("slots", slot), "proof": proof}).drop("width", "slots")
    return found


def merkle_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", order: str = "doc_id",
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Every row's ``leaf``, ``proof``, its group's ``subroot`` and the table's ``root``, with its ``order`` column.

    ``fields`` are hashed. Groups follow each other by the bytes of their name,
    null first; rows within them by ``order``, null first, equal ones by their
    hash. Repeated rows are leaves of their own. ``also`` names further columns
    to work out and return. Other columns are ignored; an empty table has no rows.
    """
    more = also or {}
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(
        named.alias("tree"), F.col(order).alias("_order"), row_digest(*(F.col(f) for f in fields)).alias("digest"),
        *(column.alias(name) for name, column in more.items()),
    )
    # The number tells repeated rows apart, so that many of them spread like others.
    leaves = numbered(stored(rows.withColumn("_row", F.monotonically_increasing_id())), "tree", ["_order", "digest", "_row"])
    levels, roots = _climb(leaves, ["_order", *more])
    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_levels, top = _climb(numbered(subroots, "tree", ["name"]), ["name"])
    summit = top.select("tree", "digest", F.array().cast(STEPS).alias("proof"))
    proofs = _descend(top_levels, summit).select(F.col("name").alias("tree"), "proof", F.col("leaf").alias("subroot"))
    root = top.first()
    return _descend(levels, proofs, "subroot").select(
        F.col("_order").alias(order), *more, "leaf", "proof", "subroot", F.lit(root["digest"] if root else None).alias("root")
    )
