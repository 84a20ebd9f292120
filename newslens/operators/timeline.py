"""Monthly coverage of a topic: volume, leading keywords and gap-free series.

Functions take ``keys``, the columns naming one timeline: ``["topic"]`` for
a search, ``["query"]`` for the batch form where raw spellings stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.months import dense_months, month_label, month_of, ranked_text

TOP_K = 5


def monthly_top_keywords(
    articles: DataFrame,
    exclude: str | None = None,
    k: int = TOP_K,
    keys: list[str] | None = None,
    exclude_col: str | None = None,
) -> DataFrame:
    """The ``k`` most mentioned keywords of each month of a topic's articles.

    Only the key spelled exactly as ``exclude`` (or as the ``exclude_col``
    column) is left out. ``raw`` sums the counts and is null when all are
    null; ranking is by ``raw`` descending with nulls last, ties by keyword.
    """
    keys = keys or ["topic"]
    extra = [exclude_col] if exclude_col and exclude_col not in keys else []
    entries = articles.select(
        *keys, *extra, "timestamp", F.explode("keywords").alias("keyword", "value")
    )
    if exclude_col:
        entries = entries.where(F.col("keyword") != F.col(exclude_col))
    elif exclude is not None:
        entries = entries.where(F.col("keyword") != F.lit(exclude))
    raw = entries.groupBy(*keys, "timestamp", "keyword").agg(F.sum("value").alias("raw"))
    order = Window.partitionBy(*keys, "timestamp").orderBy(
        F.col("raw").desc_nulls_last(), F.col("keyword").asc()
    )
    ranked = raw.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        *keys,
        "timestamp",
        "rank",
        "keyword",
        F.coalesce(F.col("raw").cast("bigint"), F.lit(0).cast("bigint")).alias("mentions"),
    )


def monthly_keyword_lists(ranked: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each month's ranked keywords gathered into one list, rank order."""
    keys = keys or ["topic"]
    gathered = ranked.groupBy(*keys, "timestamp").agg(
        F.sort_array(F.collect_list(F.struct("rank", "keyword"))).alias("_ranked")
    )
    return gathered.select(
        *keys, "timestamp", F.transform("_ranked", lambda e: e["keyword"]).alias("top_keywords")
    )


def volume_with_keywords(
    volume: DataFrame, lists: DataFrame, keys: list[str] | None = None, how: str = "inner"
) -> DataFrame:
    """Attach each month's keyword list to its article count (inner match by default)."""
    keys = keys or ["topic"]
    joined = volume.where(F.col("timestamp").isNotNull()).join(
        lists.where(F.col("timestamp").isNotNull()), [*keys, "timestamp"], how
    )
    return joined.select(*keys, "timestamp", "articles", "top_keywords")


def fill_months(volume: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Monthly article counts made gap-free from the first to the last valid month."""
    keys = keys or ["topic"]
    valid = volume.select(*keys, month_of("timestamp").alias("month"), "articles").where(
        F.col("month").isNotNull()
    )
    grid = dense_months(valid, keys)
    return grid.join(valid, [*keys, "month"], "left").select(
        *keys, "month", F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles")
    )


def timeline_from(joined: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Dense timeline (month, articles, label, top_text) from ``volume_with_keywords`` rows."""
    keys = keys or ["topic"]
    valid = joined.select(
        *keys, month_of("timestamp").alias("month"), "articles", "top_keywords"
    ).where(F.col("month").isNotNull())
    grid = dense_months(valid, keys)
    filled = grid.join(valid, [*keys, "month"], "left")
    return filled.select(
        *keys,
        "month",
        F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles"),
        month_label("month").alias("label"),
        ranked_text("top_keywords").alias("top_text"),
    )


def first_topic_month(timeline: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Earliest month of a timeline with its label; no rows for an empty timeline."""
    keys = keys or ["topic"]
    first = timeline.groupBy(*keys).agg(F.min("month").alias("month"))
    return first.select(*keys, "month", month_label("month").alias("label"))
