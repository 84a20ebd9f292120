"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again from the start once
it has sent them all. A document finishes at the source's words so far divided
by the source's target. Taken in the order of their finish times, documents of
all sources interleave in proportion to the targets, and the mix ends where the
budget is used up.
"""

from __future__ import annotations

from functools import reduce
from math import inf, nextafter
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.common import SLICES, row_key, running_total, stored, word_count

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
REPEATS = 3


def source_targets(sources: DataFrame, share: float = 1.0, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, the words that each source gives to the mix.

    ``sources`` has one row a source: ``source`` and ``source_size``. By code
    point, null last, sources weigh 1, 2, 3, repeating. They share the budget,
    ``share`` of all words, by weight; a target stops at ``repeats`` times its
    source's size, and the excess goes to the others by weight until none is
    above. For that, sources are filled in the order of their limits per
    weight: one is full if its limit is within its part of what is left.
    """
    by_name = F.col("source").asc_nulls_last()
    weights = F.array(*(F.lit(w) for w in WEIGHTS))
    place = F.row_number().over(Window.orderBy(by_name)) - 1
    rows = sources.withColumns(
        {
            "weight": F.element_at(weights, place % len(WEIGHTS) + 1),
            "limit": F.col("source_size") * repeats,
        }
    ).withColumn("level", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    from_here = Window.orderBy("level", by_name).rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.orderBy("level", by_name).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    left = budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    rows = rows.withColumn("part", left / F.sum("weight").over(from_here))
    rows = rows.withColumn("full", F.col("level") <= F.col("part"))
    # The first source that isn't full has the greatest part of those that aren't.
    part = F.max(F.when(~F.col("full"), F.col("part"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(part * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def _queue() -> Column:
    """The source as a key without nulls."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _cut(copies: DataFrame, budget: float) -> float:
    """The last finish time with which all copies up to it stay within the budget.

    Time is cut into slices, of which only the sums meet, and the slice in which
    the budget runs out is cut again until all its copies finish at one time.
    """
    low, high = copies.agg(F.min("finish"), F.max("finish")).first()
    before = 0
    while low is not None:
        per_time = SLICES / (high - low) if low < high else 0.0
        sums = (
            copies.where(F.col("finish").between(low, high))
            .groupBy(F.floor((F.col("finish") - low) * per_time).alias("slice"))
            .agg(F.sum("size").alias("size"), F.min("finish").alias("low"), F.max("finish").alias("high"))
        )
        total = F.sum("size").over(Window.orderBy("slice")) + before
        over = sums.withColumn("total", total).where(F.col("total") > budget).orderBy("slice").first()
        if over is None:
            break
        if over["low"] == over["high"]:
            return nextafter(over["low"], -inf)
        low, high, before = over["low"], over["high"], over["total"] - over["size"]
    return inf


def mixing_plan(
    docs: DataFrame, share: float = 1.0, repeats: int = REPEATS, seed: int = 0
) -> DataFrame:
    """How often the mix takes every document row.

    Returns ``doc_id``, ``row_key``, ``size`` in words, ``source_size``,
    ``target`` (the source's), ``copies`` and ``finish``, the time at which the
    first copy finishes. Texts without a word are never taken. Rows that are
    equal in id, text and source are taken together, as are copies that finish
    at the same time. The rows and the seed alone decide.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            _queue().alias("queue"),
            row_key(seed).alias("row_key"),
            word_count("text").alias("size"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, share, repeats).withColumn("queue", _queue()).drop("source")
    sent = running_total(sized, ["queue"], "row_key", "size", "sent")
    timed = stored(sent.join(targets, "queue").drop("queue", "source"))

    def finish(repeat: int) -> Column:
        words = F.col("source_size") * repeat + F.col("sent")
        return F.when(F.col("size") > 0, F.try_divide(words, F.col("target")))

    times = F.explode(F.array(*(finish(i) for i in range(repeats))))
    copies = timed.select("size", times.alias("finish")).where("finish is not null")
    cut = _cut(copies, (sized.agg(F.sum("size")).first()[0] or 0) * share)
    taken = [F.when(finish(i) <= cut, F.lit(1)).otherwise(F.lit(0)) for i in range(repeats)]
    return timed.select(
        "doc_id",
        "row_key",
        "size",
        "source_size",
        "target",
        reduce(add, taken).alias("copies"),
        finish(0).alias("finish"),
    )


def mix(docs: DataFrame, share: float = 1.0, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """The mixed documents with all their columns, a row for every copy taken."""
    plan = mixing_plan(docs, share, repeats, seed).where("copies > 0")
    copies = plan.select("row_key", "copies").dropDuplicates(["row_key"])
    keyed = docs.select(F.struct("*").alias("row"), row_key(seed).alias("row_key"))
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return keyed.join(copies, "row_key").select("row", each).select("row.*")
