"""A topic's weighted neighbourhood: the star of its most mentioned keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.sentiment import sentiment_class

GRAPH_K = 125


def node_size(top: DataFrame) -> DataFrame:
    """``(3 * ln(mentions / m)) ^ 1.5 + 50`` with ``m`` the smallest selected count.

    When ``m`` is 0 every size of that topic is null.
    """
    smallest = F.min("mentions").over(Window.partitionBy("topic"))
    ratio = F.try_divide(F.col("mentions"), smallest)
    size = F.when(smallest > 0, F.pow(F.lit(3.0) * F.ln(ratio), F.lit(1.5)) + F.lit(50.0))
    return top.withColumn("size", size)


def fill_years(profile: DataFrame, years: DataFrame) -> DataFrame:
    """Dense yearly mentions per keyword over its publication and capture years.

    The span runs from the smallest to the largest of the keyword's
    publication years and the years of ``first_seen`` and ``last_seen``.
    """
    capture = profile.select(
        "topic",
        "keyword",
        F.substring("first_seen", 1, 4).cast("int").alias("_a"),
        F.substring("last_seen", 1, 4).cast("int").alias("_b"),
    )
    published = years.groupBy("topic", "keyword").agg(
        F.min("year").alias("_c"), F.max("year").alias("_d")
    )
    bounds = capture.join(published, ["topic", "keyword"], "left").select(
        "topic",
        "keyword",
        F.least("_a", "_b", "_c", "_d").alias("_lo"),
        F.greatest("_a", "_b", "_c", "_d").alias("_hi"),
    )
    grid = bounds.where(F.col("_lo").isNotNull()).select(
        "topic", "keyword", F.explode(F.sequence("_lo", "_hi")).alias("year")
    )
    return grid.join(years, ["topic", "keyword", "year"], "left").select(
        "topic",
        "keyword",
        "year",
        F.coalesce("mentions", F.lit(0).cast("bigint")).alias("mentions"),
    )


def graph_nodes(top: DataFrame) -> DataFrame:
    """Node rows of the graph from ranked top keywords: class and size added."""
    sized = node_size(top)
    return sized.select(
        "topic",
        "keyword",
        "mentions",
        "sentiment",
        sentiment_class("sentiment").alias("sentiment_class"),
        "size",
        "first_seen",
        "last_seen",
    )
