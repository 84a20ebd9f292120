"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

Candidates are found by the general pigeonhole principle. The 64 bits are split
into parts, correlated bits together, and every part gets a threshold of its
own. If the thresholds add up to ``max_distance - parts + 1``, two fingerprints
within ``max_distance`` bits agree up to the threshold in one part at least.
Dynamic programming gives each part the threshold with which the fewest probes
and candidates are to be expected. Candidates are then verified bit by bit.

A bucket that many fingerprints share isn't paired out: its members are linked
through the fingerprints halfway between them, which takes a fixed number of
rows for each member and finds the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from newslens.llm.common import attach, row_key, stored
from newslens.operators.network import connected_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Buckets with more fingerprints than this are linked through midpoints.
CROWDED = 64

# The bits of every byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of every shingle of ``size`` words, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        shingles = [joined] if words else []
    else:
        ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
        starts = [0, *(e + 1 for e in ends)]
        shingles = [joined[a:b] for a, b in zip(starts, ends[size - 1 :], strict=False)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(s, SEED) for s in shingles], np.uint64)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; signed."""
    hashes = shingle_hashes(text, size)
    if not len(hashes):
        return 0
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = [np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)]
    bits = np.packbits(2 * np.concatenate(ones) > len(hashes))
    return int(bits.view(">i8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` of every document row."""

    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), size) for t in texts], pa.int64())

    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        row_key().alias("row_key"),
        prints.asNondeterministic()("text").alias("fingerprint"),
    )


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints set both bits i and j; on the diagonal, those that set i."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel().astype(np.int64))],
            ["i", "j", "n"],
        )

    counted = prints.select("fingerprint").mapInArrow(count, "i bigint, j bigint, n bigint")
    out = np.zeros((BITS, BITS))
    for row in counted.groupBy("i", "j").agg(F.sum("n").alias("n")).collect():  # 64 x 64 rows
        out[row["i"], row["j"]] = row["n"]
    return out


def group_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown by the bit most correlated with it."""
    p = np.diag(counts) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs((counts / n - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(tied, 0)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        first = max(left, key=lambda b: (tied[b, list(left)].sum(), -b))
        group = [first]
        left.remove(first)
        while len(group) < (BITS - part) // parts + ((BITS - part) % parts > 0):
            best = max(left, key=lambda b: (tied[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def expected_cost(p: np.ndarray, n: int, most: int) -> list[float]:
    """Probes plus candidates of one part for the thresholds -1 (not used), 0, ... ``most``.

    ``p`` holds how often each of its bits is set; two fingerprints differ in
    such a bit with probability 2p(1 - p).
    """
    differ = np.ones(1)
    for q in 2 * p * (1 - p):
        differ = np.convolve(differ, [1 - q, q])
    costs = [0.0]
    for t in range(most + 1):
        probes = n * sum(comb(len(p), k) for k in range(t + 1))
        costs.append(probes + n * n / 2 * float(differ[: t + 1].sum()))
    return costs


def best_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The thresholds, one a part and ``total`` in sum, with the least cost."""

    @cache
    def best(part: int, left: int) -> tuple[float, tuple[int, ...]]:
        if part == len(costs):
            return (0.0 if left == 0 else float("inf")), ()
        options = []
        for t, cost in enumerate(costs[part], start=-1):
            rest, chosen = best(part + 1, left - t)
            options.append((cost + rest, (t, *chosen)))
        return min(options)

    cost, chosen = best(0, total)
    return cost, list(chosen)


def flips(bits: list[int], most: int) -> list[int]:
    """Signed masks that flip up to ``most`` of the given bits (0 is the highest)."""
    masks = (
        sum(1 << (BITS - 1 - b) for b in chosen)
        for k in range(most + 1)
        for chosen in combinations(bits, k)
    )
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def choose_parts(prints: DataFrame, n: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, as (bits, threshold), that promise the least work."""
    counts = bit_counts(prints)
    p = np.diag(counts) / n
    plans = []
    for parts in range(1, distance + 3):
        groups = group_bits(counts, n, parts)
        costs = [expected_cost(p[g], n, distance) for g in groups]
        cost, thresholds = best_thresholds(costs, distance - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values))


def midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join the same components as all pairs within ``distance``.

    Two fingerprints within ``distance`` bits share a midpoint that is at most
    half of it, rounded down, from one and, rounded up, from the other. All
    near a midpoint are linked to the smallest there.
    """
    near = len(flips(list(range(BITS)), distance // 2))
    masks = flips(list(range(BITS)), (distance + 1) // 2)
    around = prints.select("fingerprint", F.posexplode(_longs(masks)).alias("i", "mask")).select(
        "fingerprint",
        (F.col("i") < near).alias("near"),
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("midpoint"),
    )
    met = around.groupBy("midpoint").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
        F.collect_set("fingerprint").alias("others"),  # never more than there are masks
    )
    links = met.where("a is not null and size(others) > 1").select("a", F.explode("others").alias("b"))
    return links.where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, n: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``distance`` bits.

    They join the same components as all such pairs would.
    """
    parts = choose_parts(prints, n, distance)

    def keys(part: int, bits: list[int], most: int) -> DataFrame:
        mask = sum(m for m in flips(bits, 1))
        own = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))
        return prints.select("fingerprint", F.explode(_longs(flips(bits, most))).alias("flip")).select(
            "fingerprint",
            (F.col("flip") == 0).alias("own"),
            F.xxhash64(F.lit(part), own.bitwiseXOR(F.col("flip"))).alias("bucket"),
        )

    probes = keys(0, *parts[0])
    for i, (bits, most) in enumerate(parts[1:], start=1):
        probes = probes.unionByName(keys(i, bits, most))
    sizes = probes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) > CROWDED).alias("crowded")
    )
    probes = stored(attach(probes, sizes.where("n > 1"), "bucket", "fingerprint", n).where("crowded is not null"))
    sparse = probes.where("not crowded")
    a = sparse.where("own").select("bucket", F.col("fingerprint").alias("a"))
    b = sparse.select("bucket", F.col("fingerprint").alias("b"))
    close = (F.col("a") != F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= F.lit(distance)
    )
    pairs = a.join(b, (a["bucket"] == b["bucket"]) & close).select("a", "b")
    crowds = probes.where("crowded").select("fingerprint").distinct()
    return pairs.unionByName(midpoint_links(crowds, distance))


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The component of every document row under links of ``distance`` bits or fewer.

    Returns ``doc_id``, ``row_key``, the signed ``fingerprint``, ``component_id``
    (the smallest id in the component) and ``first_key``, the row key of that
    document. Texts without a word, null ones included, have the fingerprint 0
    and are linked like any other. Copies share a fingerprint and are never
    paired. Rows without an id count as the largest id.
    """
    rows = stored(with_fingerprint(docs, size))
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "row_key"))
    prints = stored(rows.groupBy("fingerprint").agg(first.alias("own"), F.count(F.lit(1)).alias("n")))
    n = prints.count()
    if not n:
        return rows.select("*", F.lit(None).cast("bigint").alias("component_id"), F.lit(0).cast("bigint").alias("first_key"))
    links = fingerprint_links(prints, n, distance)
    nodes = prints.select(F.col("fingerprint").alias("node"))
    labels = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    placed = stored(prints.join(labels, "fingerprint"))
    heads = placed.groupBy("component").agg(F.min("own").alias("head"), F.count(F.lit(1)).alias("n"))
    table = attach(placed, heads, "component", "fingerprint", n).select("fingerprint", "n", "head")
    found = attach(rows, table, "fingerprint", "row_key", rows.count())
    return found.select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.nullif(F.col("head.id"), F.lit(2**63 - 1)).alias("component_id"),
        F.col("head.row_key").alias("first_key"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every component, the one with the smallest id, with all its columns."""
    firsts = near_duplicates(docs).where("row_key = first_key").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return keyed.join(firsts, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
