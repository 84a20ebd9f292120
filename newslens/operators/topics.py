"""Selecting a topic's articles and expanding them into keyword mentions.

Every frame carries a ``topic`` column, the normalised query, so the same
operators serve one typed query and a whole table of topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.functions.text import is_normal_form, normalize_col, normalize_text
from newslens.operators.common import join_list
from newslens.session import written

ARTICLE_COLUMNS = ["timestamp", "source", "sentiment", "keywords", "archive"]
# Largest list of spellings that is broadcast: about a million of them.
FORMS_MAX_BYTES = 128 << 20
MENTION_COLUMNS = ["topic", "keyword", "n", "timestamp", "source", "sentiment", "archive"]


def topic_articles(news: DataFrame, query: str | None) -> DataFrame:
    """Articles whose ``significant_keywords`` hold ``norm(query)`` as a whole entry.

    Entries are compared exactly as stored, so an unnormalised entry never
    matches. ``significant_keywords`` is dropped; repeated rows stay.
    """
    topic = normalize_text(query)
    columns = [F.lit(topic).cast("string").alias("topic"), *ARTICLE_COLUMNS]
    if not topic:
        return news.where(F.lit(False)).select(*columns)
    return news.where(F.array_contains("significant_keywords", F.lit(topic))).select(*columns)


def normalized_topics(topics: DataFrame, col: str = "query") -> DataFrame:
    """Distinct non-empty ``norm(query)`` values of a topics table, as ``topic``."""
    return (
        topics.select(normalize_col(col).alias("topic"))
        .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
        .distinct()
    )


def articles_for_topics(news: DataFrame, topic_list: DataFrame) -> DataFrame:
    """``topic_articles`` for every ``topic`` of ``topic_list`` in one scan.

    An article listing a topic twice is counted once for it. The topic list
    is broadcast if it has few bytes; otherwise both sides are shuffled, each
    topic's articles spread over several tasks.
    """
    listed = news.select(
        F.explode(F.array_distinct("significant_keywords")).alias("topic"), *ARTICLE_COLUMNS
    )
    return join_list(listed, topic_list.select("topic"), ["topic"], "archive")


def keyword_mentions(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per article and entry of its ``keywords`` map.

    ``n`` is the entry's count as bigint (null -> 0) and ``sentiment`` the
    article's score (null -> 0.0). Null or empty maps give no rows. ``keep``
    names further columns of the articles that stay.
    """
    exploded = articles.select(
        *keep,
        "topic",
        F.explode("keywords").alias("keyword", "_count"),
        "timestamp",
        "source",
        "sentiment",
        "archive",
    )
    return exploded.select(
        *keep,
        "topic",
        "keyword",
        F.coalesce(F.col("_count").cast("bigint"), F.lit(0).cast("bigint")).alias("n"),
        "timestamp",
        "source",
        F.coalesce(F.col("sentiment"), F.lit(0.0)).alias("sentiment"),
        "archive",
    )


def normal_forms(news: DataFrame) -> DataFrame:
    """Every ``keyword`` spelling of the articles with ``word``, its normal form.

    The normaliser costs more than all else done with a mention. A corpus has far
    fewer spellings than mentions, or pairs of a topic and a keyword, so jobs over
    all topics normalise each spelling once, store the list and look words up.
    """
    keys = news.select(F.explode(F.map_keys("keywords")).alias("keyword")).distinct()
    return written(keys.select("keyword", normalize_col("keyword").alias("word")))


def with_words(rows: DataFrame, forms: DataFrame, spread: str = "archive") -> DataFrame:
    """Add the ``word`` of each row's ``keyword``; rows whose keyword isn't in ``forms`` are dropped."""
    return join_list(rows, forms, ["keyword"], spread, FORMS_MAX_BYTES)


def topic_words(news: DataFrame) -> DataFrame:
    """Mentions of every other keyword, in normal form, with each searchable topic: ``topic``, ``word``, ``mentions``."""
    mentions = with_words(keyword_mentions(all_topic_articles(news)), normal_forms(news))
    related = mentions.where((F.col("word") != "") & (F.col("word") != F.col("topic")))
    return related.groupBy("topic", "word").agg(F.sum("n").alias("mentions"))


def exclude_topic(mentions: DataFrame) -> DataFrame:
    """Drop every spelling of the topic itself: rows with ``norm(keyword) = topic``."""
    return mentions.where(normalize_col("keyword") != F.col("topic"))


def exclude_topic_exact(mentions: DataFrame, query: str | None) -> DataFrame:
    """Drop only keywords spelled exactly as ``query`` was typed."""
    if query is None:
        return mentions
    return mentions.where(F.col("keyword") != F.lit(query))


def topic_count(news: DataFrame, query: str | None) -> DataFrame:
    """Exactly one row: ``topic``, ``articles`` and ``has_results``."""
    topic = normalize_text(query)
    counted = topic_articles(news, query).agg(F.count(F.lit(1)).alias("articles"))
    return counted.select(
        F.lit(topic).cast("string").alias("topic"),
        "articles",
        (F.col("articles") > 0).alias("has_results"),
    )


def source_share(articles: DataFrame) -> DataFrame:
    """Articles per publisher label and their fraction of the topic's articles."""
    per_source = articles.groupBy("topic", "source").agg(F.count(F.lit(1)).alias("articles"))
    total = F.sum("articles").over(Window.partitionBy("topic"))
    return per_source.select(
        "topic", "source", "articles", F.try_divide(F.col("articles"), total).alias("share")
    )


def monthly_volume(articles: DataFrame) -> DataFrame:
    """Articles per ``timestamp`` counting only those with an archive link."""
    return articles.groupBy("topic", "timestamp").agg(F.count("archive").alias("articles"))


def topic_directory(news: DataFrame) -> DataFrame:
    """Every searchable topic with its article count and first and last valid month.

    Topics are the listed entries that equal their own normal form; entries
    that are not normalised can never be found by a search.
    """
    listed = news.select(
        F.explode(F.array_distinct("significant_keywords")).alias("topic"),
        month_of("timestamp").alias("month"),
    ).where(is_normal_form("topic"))
    return listed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def searchable_topics(news: DataFrame) -> DataFrame:
    """Distinct listed entries that equal their normal form, as ``topic``."""
    return (
        news.select(F.explode("significant_keywords").alias("topic"))
        .where(is_normal_form("topic"))
        .distinct()
    )


def all_topic_articles(news: DataFrame) -> DataFrame:
    """Every article once per searchable topic it lists, with that ``topic``."""
    return news.select(
        F.explode(F.array_distinct("significant_keywords")).alias("topic"), *ARTICLE_COLUMNS
    ).where(is_normal_form("topic"))
