"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Large groups are placed first, the
largest before the others, and only cut where no shard has room for them. Every
other document starts with a shard of its own choice. In each round, linked documents move to the shard that most of
their group has chosen among those with room for them, and each shard admits
groups up to its quota; the others choose again. Documents without links, and
the few groups for which no shard has room, then even the shards out.

Further links between documents can be given, such as near copies or pages that
cite each other. Linked documents then start in even shards and move, round by
round, to the shard that holds most of their neighbours, as long as that shard
has room or as many bytes go the other way.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.common import attach, row_key, running_total, stored
from newslens.operators.common import spread_join
from newslens.session import written

SHARDS = 40
# Bytes that a document takes besides its text.
OVERHEAD = 16
# Groups and documents of more than this part of a shard are placed one by one, largest first.
LARGE = 1 / 200
# Rounds without fewer cut links after which linked documents stay where they are.
PATIENCE = 3


def _of(values: list[float], shard: str) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col(shard) + 1)


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        row_key().alias("row_key"),
        (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("unit"),
    )


def _cut_groups(groups: list[tuple[int, int]], room: list[float]) -> list[tuple[int, int, int]]:
    """``group``, the byte of it at which a piece ends, and the piece's shard.

    Takes the largest piece first and puts it where there is most room. What
    doesn't fit there is cut off and waits for its turn. Takes what the pieces
    fill from ``room``.
    """
    waiting = [(-size, group, 0) for group, size in groups]
    space = [(-r, j) for j, r in enumerate(room)]
    heapq.heapify(waiting)
    heapq.heapify(space)
    out = []
    while waiting:
        size, group, start = heapq.heappop(waiting)
        left, shard = space[0]
        # Rounding may leave less than a byte in every shard.
        part = min(-size, int(-left)) if left <= -1 else -size
        heapq.heapreplace(space, (left + part, shard))
        room[shard] -= part
        out.append((group, start + part, shard))
        if part < -size:
            heapq.heappush(waiting, (size + part, group, start + part))
    return out


def _place_groups(rows: DataFrame, room: list[float], capacity: float) -> DataFrame:
    """Add ``group_shard`` to the documents of large groups; it is null for all others.

    At most 1 / ``LARGE`` of these groups fit in a shard, so the driver can hold them.
    """
    sums = rows.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    large = sums.where((F.col("bytes") > capacity * LARGE) & (F.col("n") > 1)).collect()
    pieces = _cut_groups([(r["unit"], r["bytes"]) for r in large], room)
    table = rows.sparkSession.createDataFrame(pieces, "unit bigint, stop bigint, shard int")
    stops = table.groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("stop", "shard"))).alias("pieces"))
    found = rows.join(F.broadcast(stops), "unit", "left")
    inside = running_total(found.where("pieces is not null"), ["unit"], "row_key", "size", "line")
    # A document belongs to the piece that its middle lies in.
    ahead = F.filter("pieces", lambda p: p["stop"] >= F.col("line") - F.col("size") / 2)
    placed = inside.withColumn("group_shard", F.get(ahead, F.lit(0))["shard"]).drop("line", "pieces")
    others = found.where("pieces is null").drop("pieces").withColumn("group_shard", F.lit(None).cast("int"))
    return placed.unionByName(others)


def _propagate(rows: DataFrame, room: list[float]) -> DataFrame | None:
    """``unit``, ``n`` and ``shard`` of all units of two documents or more that find a place.

    Takes what they fill from ``room``.
    """
    label = F.pmod(F.xxhash64("row_key"), F.lit(len(room))).cast("int")
    votes = rows.groupBy("unit", label.alias("shard")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("size").alias("bytes")
    )
    units = votes.groupBy("unit").agg(F.sum("votes").alias("n"), F.sum("bytes").alias("bytes"))
    pending = stored(votes.drop("bytes").join(units.where("n > 1"), "unit"))
    placed = None
    while True:
        widest = max(range(len(room)), key=lambda j: room[j])
        fits = _of(room, "shard") >= F.col("bytes")
        liked = F.max_by(F.when(fits, F.col("shard")), F.struct(fits, "votes", F.xxhash64("unit", "shard")))
        chosen = (
            pending.where(F.col("bytes") <= room[widest])
            .groupBy("unit", "n", "bytes")
            .agg(F.coalesce(liked, F.lit(widest)).alias("shard"))
        )
        filled = running_total(chosen, ["shard"], "unit", "bytes", "filled")
        moved = stored(filled.where(F.col("filled") <= _of(room, "shard")).drop("filled"))
        loads = moved.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()
        if not loads:
            return placed
        for load in loads:
            room[load["shard"]] -= load["bytes"]
        placed = moved if placed is None else placed.unionByName(moved)
        pending = stored(pending.join(moved.select("unit"), "unit", "left_anti"))


def _ties(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Both directions of every link between documents of different texts: ``u``, ``v`` and ``weight``."""
    texts = rows.select("doc_id", "unit").distinct()
    ends = links.select("a", "b").distinct()
    for side, other, unit in (("a", "b", "u"), ("b", "a", "v")):
        ends = spread_join(ends, texts.toDF(side, unit), [side], other)
    pairs = ends.where("u <> v").groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    once = written(pairs.agg(F.count(F.lit(1)).alias("weight")))
    return once.unionByName(once.select(F.col("v").alias("u"), F.col("u").alias("v"), "weight"))


def _draw_together(rows: DataFrame, links: DataFrame, room: list[float]) -> DataFrame:
    """``unit``, ``n`` and ``shard`` of all linked units that aren't placed yet.

    Half of the units may move in a round, so that neighbours don't change
    places. Takes what the units fill from ``room``.
    """
    ties = _ties(rows, links)
    sums = rows.groupBy("unit").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("group_shard").alias("fixed")
    )
    linked = written(sums.join(ties.select(F.col("u").alias("unit")).distinct(), "unit"))
    started = _fill(linked.where("fixed is null").withColumn("row_key", F.col("unit")), room).drop("row_key")
    state = written(started.unionByName(linked.where("fixed is not null").withColumn("shard", F.col("fixed"))))
    least_cut, best, idle, turn = None, state, 0, 0
    while True:
        near = state.select(F.col("unit").alias("v"), F.col("shard").alias("target"))
        votes = spread_join(ties, near, ["v"], "u").groupBy(F.col("u").alias("unit"), "target").agg(F.sum("weight").alias("votes"))
        stays = F.col("target") == F.col("shard")
        choices = written(
            votes.join(state, "unit").groupBy("unit", "shard", "size", "fixed").agg(
                F.max_by("target", F.struct("votes", stays, F.xxhash64("unit", "target"))).alias("target"),
                F.sum(F.when(stays, 0).otherwise(F.col("votes"))).alias("cut"),
            )
        )
        cut = choices.agg(F.sum("cut")).first()[0] or 0
        idle = 0 if least_cut is None or cut < least_cut else idle + 1
        if idle == 0:
            least_cut, best = cut, state
        if not cut or idle == PATIENCE:
            break
        turn += 1
        turns = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(2)) == 0
        wishes = choices.where((F.col("target") != F.col("shard")) & F.col("fixed").isNull() & turns)
        moved = _admitted(wishes, _room_left(state, room)).select("unit", F.col("target").alias("moved"))
        state = written(
            state.join(moved, "unit", "left").withColumn("shard", F.coalesce("moved", "shard")).drop("moved")
        )
    room[:] = _room_left(best, room)
    return best.where("fixed is null").select("unit", "n", "shard")


def _room_left(state: DataFrame, room: list[float]) -> list[float]:
    loads = dict(state.where("fixed is null").groupBy("shard").agg(F.sum("size")).collect())  # one row a shard
    return [r - loads.get(j, 0) for j, r in enumerate(room)]


def _admitted(wishes: DataFrame, room: list[float]) -> DataFrame:
    """The moves from ``shard`` to ``target`` for which there is room or a move the other way."""
    flows = wishes.groupBy("shard", "target").agg(F.sum("size").alias("wanted"))
    back = flows.select(F.col("target").alias("shard"), F.col("shard").alias("target"), F.col("wanted").alias("back"))
    matched = F.least("wanted", F.coalesce("back", F.lit(0)))
    quotas = flows.join(back, ["shard", "target"], "left").select(
        "shard", "target", matched.alias("matched"), (F.col("wanted") - matched).alias("rest")
    )
    share = F.try_divide(F.col("rest"), F.sum("rest").over(Window.partitionBy("target")))
    free = _of([max(0.0, r) for r in room], "target") * F.coalesce(share, F.lit(0.0))
    line = running_total(wishes, ["shard", "target"], "unit", "size", "line")
    quota = quotas.select("shard", "target", (F.col("matched") + free).alias("quota"))
    return line.join(F.broadcast(quota), ["shard", "target"]).where("line <= quota")


def _place_large(rows: DataFrame, room: list[float], capacity: float) -> DataFrame:
    """``row_key`` and ``large_shard`` of large documents, each put where there is most room.

    At most 1 / ``LARGE`` of them fit in a shard, so the driver can hold them.
    """
    large = rows.groupBy("row_key").agg(F.sum("size").alias("size"))
    found = large.where(F.col("size") > capacity * LARGE).collect()
    heap = [(-r, j) for j, r in enumerate(room)]
    heapq.heapify(heap)
    out = []
    for row in sorted(found, key=lambda r: (-r["size"], r["row_key"])):
        left, shard = heap[0]
        heapq.heapreplace(heap, (left + row["size"], shard))
        room[shard] -= row["size"]
        out.append((row["row_key"], shard))
    return rows.sparkSession.createDataFrame(out, "row_key bigint, large_shard int")


def _fill(rows: DataFrame, room: list[float]) -> DataFrame:
    """Lay the remaining documents end to end and cut where each shard is full."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    # With some shards over-full, the others share what remains in proportion.
    free = [max(0.0, r) for r in room]
    scale = total / (sum(free) or 1)
    bounds, at = [], 0.0
    for r in free[:-1]:
        at += r * scale
        bounds.append(F.lit(at))
    line = running_total(rows, [], "row_key", "size", "line")
    middle = F.col("line") - F.col("size") / 2
    passed = F.size(F.filter(F.array(*bounds), lambda b: b <= middle)) if bounds else F.lit(0)
    return line.withColumn("shard", passed.cast("int")).drop("line")


def shard_documents(docs: DataFrame, shards: int = SHARDS, links: DataFrame | None = None) -> DataFrame:
    """The shard and the place in it of every document row.

    Returns ``doc_id``, ``row_key``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.
    Shards are even in bytes. Null texts count as empty ones. Rows that are
    equal in id, text and source come into the same shard. ``links`` has the
    ids ``a`` and ``b`` of documents to keep together besides those with equal
    texts; ids that no document has are passed over.
    """
    rows = stored(_sized(docs))
    total, n = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    capacity = (total or 0) / shards
    room = [capacity] * shards
    rows = stored(_place_groups(rows, room, capacity))
    drawn = None if links is None else stored(_draw_together(rows, links, room))
    grouped = rows.where("group_shard is not null").withColumnRenamed("group_shard", "shard").drop("unit")
    rows = rows.where("group_shard is null").drop("group_shard")
    if drawn is None:
        placed = _propagate(rows, room)
    else:
        others = _propagate(rows.join(drawn.select("unit"), "unit", "left_anti"), room)
        placed = drawn if others is None else drawn.unionByName(others.select(*drawn.columns))
    if placed is None:
        rows = rows.withColumn("shard", F.lit(None).cast("int"))
    else:
        rows = stored(attach(rows, placed.select("unit", "n", "shard"), "unit", "row_key", n))
    rows = rows.drop("unit")
    linked, single = rows.where("shard is not null"), rows.where("shard is null").drop("shard")
    large = _place_large(single, room, capacity)
    single = stored(single.join(F.broadcast(large), "row_key", "left"))
    big = single.where("large_shard is not null").withColumnRenamed("large_shard", "shard")
    small = _fill(single.where("large_shard is null").drop("large_shard"), room)
    everything = grouped.unionByName(linked).unionByName(big).unionByName(small).withColumn("one", F.lit(1))
    numbered = running_total(stored(everything), ["shard"], "row_key", "one", "slot", ties=False)
    slot = (F.col("slot") - 1).alias("slot")
    return numbered.select("doc_id", "row_key", "size", "text_crc32", "shard", slot)


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns and their ``shard``, which replaces one they had."""
    found = shard_documents(docs, shards).select("row_key", "shard").dropDuplicates(["row_key"])
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    others = [f"row.`{c}`" for c in docs.columns if c.lower() != "shard"]
    return keyed.join(found, "row_key").select(*others, "shard")
