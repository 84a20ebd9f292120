"""Hard negatives: rows of other labels that score almost as high as a positive.

Vectors are packed into pages by sorting, tiling and sorting again, as in an
STR-packed R-tree. A box around each page, and around each run of pages, bounds
the inner product with any anchor. An anchor's search opens the most promising
box first and passes over boxes that lie outside the wanted scores or can't
reach the best rows found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.common import numbered, stored

PAGE_ROWS = 256
FANOUT = 8
# Pages that one tree is built over; a task with more of them builds several.
TREE_PAGES = 512
# Anchors that are sent to all tasks at once.
ANCHORS = 1 << 16
SCALE = 256

FOUND = "anchor int, anchor_id bigint, wanted int, id bigint, score bigint"


@dataclass
class Anchor:
    """A searching row; each of ``windows`` is (least score, greatest score, whether the label is its own)."""

    number: int
    id: int
    label: int
    vector: np.ndarray
    windows: list[tuple[float, float, bool]]


class Box:
    """Bounds of the rows below a node: coordinates, labels and the smallest id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, labels: tuple[int, int], first_id: int, below: list | tuple):
        self.low, self.high, self.labels, self.first_id, self.below = low, high, labels, first_id, below

    @classmethod
    def of_rows(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Box:
        ends = (int(labels.min()), int(labels.max()))
        return cls(vectors.min(0), vectors.max(0), ends, int(ids.min()), (ids, labels, vectors))

    @classmethod
    def around(cls, boxes: list[Box]) -> Box:
        ends = (min(b.labels[0] for b in boxes), max(b.labels[1] for b in boxes))
        low, high = (f([getattr(b, c) for b in boxes], axis=0) for f, c in ((np.min, "low"), (np.max, "high")))
        return cls(low, high, ends, min(b.first_id for b in boxes), boxes)

    def scores(self, vector: np.ndarray) -> tuple[float, float]:
        """The least and the greatest inner product that a row in the box could have."""
        a, b = self.low * vector, self.high * vector
        return np.minimum(a, b).sum(), np.maximum(a, b).sum()


def tree_of(pages: list[Box]) -> Box:
    while len(pages) > 1:
        pages = [Box.around(pages[i : i + FANOUT]) for i in range(0, len(pages), FANOUT)]
    return pages[0]


def best_rows(root: Box, anchor: Anchor, k: int) -> list[list[tuple[int, int]]]:
    """For each window, up to ``k`` pairs of negative score and id in ascending order."""
    found: list[list[tuple[int, int]]] = [[] for _ in anchor.windows]

    def matters(box: Box, low: float, high: float) -> bool:
        for (least, most, same), best in zip(anchor.windows, found, strict=True):
            if high < least or low > most:
                continue
            if not box.labels[0] <= anchor.label <= box.labels[1] if same else box.labels == (anchor.label, anchor.label):
                continue
            if len(best) < k or (-min(high, most), box.first_id) <= best[-1]:
                return True
        return False

    queue = [(-inf, 0, root, (-inf, inf))]
    tie = 0
    while queue:
        _, _, box, bounds = heapq.heappop(queue)
        if not matters(box, *bounds):
            continue
        if isinstance(box.below, list):
            for child in box.below:
                low, high = child.scores(anchor.vector)
                if matters(child, low, high):
                    tie += 1
                    heapq.heappush(queue, (-high, tie, child, (low, high)))
            continue
        ids, labels, vectors = box.below
        scores = vectors @ anchor.vector
        other = ids != anchor.id
        for i, (least, most, same) in enumerate(anchor.windows):
            fits = np.flatnonzero(other & ((labels == anchor.label) == same) & (scores >= least) & (scores <= most))
            order = fits[np.lexsort((ids[fits], -scores[fits]))[:k]]
            rows = zip((-scores[order]).tolist(), ids[order].tolist(), strict=True)
            found[i] = sorted([*found[i], *((int(s), r) for s, r in rows)])[:k]
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows; whole numbers, exact in the type chosen for them."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = numbers.reshape(len(vectors), len(numbers) // max(1, len(vectors)))
    peak = int(np.abs(rows).max(initial=0))
    # Products are summed as doubles where that is exact, else as Python's own integers.
    return rows.astype(np.float64 if peak * peak * max(1, rows.shape[1]) < 1 << 52 else object)


def _search(shared: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per tree of pages: the best ``k`` rows for every window of every anchor."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(pages: list[Box]) -> pa.RecordBatch:
            root = tree_of(pages)
            rows = [
                (a.number, a.id, w, row, -score)
                for a in shared.value
                for w, best in enumerate(best_rows(root, a, k))
                for score, row in best
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            names = ["anchor", "anchor_id", "wanted", "id", "score"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        pages: list[Box] = []
        for batch in batches:
            for rows in batch.column("rows"):
                members = rows.values
                ids, labels = (members.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                pages.append(Box.of_rows(ids, labels, _matrix(members.field("vector"))))
                if len(pages) == TREE_PAGES:
                    yield answers(pages)
                    pages = []
        if pages:
            yield answers(pages)

    return search


def _whole_vectors(rows: DataFrame, is_anchor: Column, embedding: str) -> DataFrame:
    """``id``, ``label``, ``asks`` and ``vector`` of the rows that take part; vectors are whole numbers of one length."""
    x = F.col(embedding)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(inf)))
    used = rows.where(F.col("label").isNotNull() & x.isNotNull() & ~odd)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    kept = stored(used.select(F.col("vec_id").alias("id"), "label", is_anchor.alias("asks"), whole.alias("vector")))
    dims = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("vector")))
    return kept.withColumn("vector", padded)


def packed(rows: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Pages of at most ``page_rows`` rows that lie close together: ``page`` and ``rows``."""
    spread = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = range(spread["dims"] or 0)
    variances = rows.agg(*(F.var_pop(F.get("vector", F.lit(i))) for i in dims)).first() if dims else []
    # The two coordinates that tell rows apart best; without any, pages follow the ids.
    first, second = (sorted(dims, key=lambda i: -(variances[i] or 0)) + [0, 0])[:2]
    slab_rows = page_rows * ceil(sqrt(spread["n"] / page_rows) or 1)
    keyed = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    corners = keyed.select(
        "row", "id", "label", F.lit(0).alias("slab"), F.get("vector", F.lit(first)).alias("x"), F.get("vector", F.lit(second)).alias("y")
    )
    tiled = numbered(corners, "slab", ["label", "x", "id", "row"])
    slabs = tiled.select("row", "id", "label", "y", F.floor(F.col("place") / slab_rows).alias("slab"))
    placed = numbered(slabs, "slab", ["label", "y", "id", "row"])
    page = (F.col("slab") * (slab_rows // page_rows) + F.floor(F.col("place") / page_rows)).alias("page")
    # Neighbouring pages stay together, so that the boxes around them are small too.
    ranged = keyed.join(placed.select("row", page), "row").repartitionByRange("page")
    return ranged.groupBy("page").agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")).sortWithinPartitions("page")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what the tasks found for each anchor and window."""
    order = Window.partitionBy("anchor", "wanted").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, embedding: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score a little less.

    ``rows`` has ``vec_id``, ``label`` and the vectors; ``is_anchor`` is a
    condition on ``vec_id``. Vectors are scaled by 256 and rounded down, scores
    are inner products of these whole numbers, and ties go to the smaller id. An
    anchor's positives are its best other rows of its label. A negative scores at
    least ``least_percent`` of the positive and no more than it. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null label or vector, or with a component that is null or no
    finite number, take no part. Shorter vectors are filled up with zeros. Rows
    with an anchor's own id are never its positives or negatives; repeated rows
    count each for itself, also as anchors. Other columns are ignored.
    """
    context = rows.sparkSession.sparkContext
    whole = _whole_vectors(rows, is_anchor, embedding)
    pages = stored(packed(whole))
    asking = whole.where("asks")
    blocks = max(1, ceil(asking.count() / anchors_at_once))
    answers = []
    for block in range(blocks):
        mine = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        vectors = _matrix(mine.column("vector").combine_chunks())
        ids, labels = mine.column("id").to_pylist(), mine.column("label").to_pylist()
        anchors = [Anchor(i, *row, [(-inf, inf, True)]) for i, row in enumerate(zip(ids, labels, vectors, strict=True))]
        near = _first(pages.mapInArrow(_search(context.broadcast(anchors), positives), FOUND), positives)
        near = stored(near.withColumn("wanted", F.col("rank") - 1))
        for anchor in anchors:
            anchor.windows = []
        for row in near.orderBy("anchor", "wanted").select("anchor", "score").collect():  # a few for each anchor
            least = -(-least_percent * row["score"] // 100)
            anchors[row["anchor"]].windows.append((least, row["score"], False))
        found = _first(pages.mapInArrow(_search(context.broadcast(anchors), negatives), FOUND), negatives)
        wanted = near.select("anchor", "wanted", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        answers.append(found.join(wanted, ["anchor", "wanted"]))
    return reduce(DataFrame.unionByName, answers).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
