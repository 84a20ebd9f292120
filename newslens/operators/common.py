"""Joins with lists of keys, of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table (topics list, top-k keyword set) that the jobs broadcast.
BROADCAST_MAX_BYTES = 32 << 20
# Parts that the rows of one key are spread over where the other side isn't broadcast.
SALTS = 16


def text_bytes(df: DataFrame) -> int:
    """Bytes of a small table's rows: its strings, and 16 for every value."""
    strings = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(strings, F.lit(16 * len(df.columns)))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a list of short rows for broadcast if it has at most ``max_bytes``."""
    return F.broadcast(df) if text_bytes(df) <= max_bytes else df


def spread_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a smaller ``table`` so that no task gets all rows of a key.

    The rows of a key are dealt over ``SALTS`` parts by a hash of the column
    ``spread``, and every part gets the table's row. Spark itself splits only
    joins whose sides are shuffled for nothing else.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    return rows.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")


def join_list(rows: DataFrame, table: DataFrame, keys: list[str], spread: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``rows`` with a list: broadcast if it has at most ``max_bytes``, else by ``spread_join``."""
    if text_bytes(table) <= max_bytes:
        return rows.join(F.broadcast(table), keys)
    return spread_join(rows, table, keys, spread)


def attach(rows: DataFrame, table: DataFrame, key: str, spread: str, n_rows: int) -> DataFrame:
    """Left join of ``rows`` with ``table`` on a bigint ``key`` of which few may hold most rows.

    ``table`` has one row per key: the key, ``n`` (rows that carry it) and one
    further column. Keys with over a 100,000th of all ``n_rows`` rows, of which
    there are fewer than 100,000, are broadcast; their rows then meet nobody in
    the shuffle and are spread over it by the column ``spread``.
    """
    value = next(c for c in table.columns if c not in (key, "n"))
    limit = max(1000, n_rows // 100_000)
    hot = table.where(F.col("n") > limit).select(
        F.col(key).alias("_hot_key"), F.col(value).alias("_hot")
    )
    rest = table.where(F.col("n") <= limit).select(
        F.lit(False).alias("_done"), F.col(key).alias("_key"), F.col(value).alias("_rest")
    )
    found = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumns(
        {
            "_done_left": F.col("_hot_key").isNotNull(),
            "_by": F.when(F.col("_hot_key").isNull(), F.col(key)).otherwise(F.col(spread)),
        }
    )
    joined = found.join(
        rest, (F.col("_by") == F.col("_key")) & (F.col("_done_left") == F.col("_done")), "left"
    )
    return joined.select(*rows.columns, F.coalesce("_hot", "_rest").alias(value))
