"""Helpers shared by the training-data operators: words, row keys, running totals, skewed joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.common import attach, broadcast_if_small
from newslens.session import shared_dir

__all__ = ["attach", "numbered", "row_key", "running_total", "slice_of", "stored", "word_count"]

# A word is a run of characters other than the ASCII white space below.
# Python's bytes.split() and bytes.strip() use exactly this set.
ASCII_SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Slices of a group that running totals are computed in, side by side.
SLICES = 4096


def word_count(text: str) -> Column:
    """Words in a text column as bigint; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def row_key(seed: int = 0) -> Column:
    """A 64-bit key of a document row. Rows equal in id, text and source share it."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"), F.col("source"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The rows are computed once, and a lost executor costs a read, not a rerun.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def slice_of(key: str) -> Column:
    """The top 12 bits of a 64-bit key as an unsigned number, in the key's own unsigned order."""
    return F.shiftrightunsigned(F.col(key), 52).cast("int")


def running_total(
    rows: DataFrame, groups: list[str], key: str, value: str, name: str, ties: bool = True
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to and including this one.

    Rows are taken in the order of the 64-bit ``key``. With ``ties``, rows with
    the same key share one total; without, they follow each other. Every group is summed in slices of its key, so that no
    task sees a whole group; only the slices' sums meet. Group columns must
    not be null.
    """
    sliced = rows.withColumn("_slice", slice_of(key))
    keys = [*groups, "_slice"]
    parts = sliced.groupBy(*keys).agg(F.sum(value).alias("_part"))
    before = F.sum("_part").over(
        Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_slice")
    ) - F.col("_part")
    offsets = parts.select(*keys, before.alias("_before"))
    ordered = Window.partitionBy(*keys).orderBy(key)
    frame = ordered.rangeBetween if ties else ordered.rowsBetween
    inside = F.sum(value).over(frame(Window.unboundedPreceding, Window.currentRow))
    return (
        sliced.withColumn("_inside", inside)
        .join(offsets, keys)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_slice", "_inside", "_before")
    )


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in the given order within each group, and ``width``, the group's rows.

    Rows are dealt out by ranges of that order, so a group of any size is
    numbered side by side and only the counts of the ranges meet. Rows that are
    equal in all these columns stay in one range.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    kept = stored(ranged.withColumn("_at", F.monotonically_increasing_id()))
    kept = kept.withColumn("_range", F.shiftright("_at", 33))
    runs = kept.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    shifts = runs.select(
        group, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("width")
    )
    found = kept.join(broadcast_if_small(shifts), [group, "_range"])
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
