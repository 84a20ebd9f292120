"""Corpus-wide questions: vocabulary, link fields, searchable topics and their network.

Every function takes ``(spark, data_dir)`` and reads the whole article table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions import archive
from newslens.functions.months import is_valid_month, month_label, month_of
from newslens.functions.text import is_normal_form, normalize_col
from newslens.operators import network, profile, topics
from newslens.plans.tables import load_news, load_news_finely, load_stems
from newslens.session import checkpointed, written


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles and the first and last valid publication year."""
    news = load_news(spark, data_dir)
    year = F.when(is_valid_month("timestamp"), F.floor(F.col("timestamp") / 100).cast("int"))
    return news.agg(
        F.count(F.lit(1)).alias("articles"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw keyword spelling with its normalised form."""
    keys = load_news(spark, data_dir).select(F.explode(F.map_keys("keywords")).alias("keyword"))
    return keys.distinct().select("keyword", normalize_col("keyword").alias("normalized"))


def parse_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month number of the corpus with its calendar date (null if invalid)."""
    stamps = load_news(spark, data_dir).select("timestamp").where(F.col("timestamp").isNotNull())
    return stamps.distinct().select("timestamp", month_of("timestamp").alias("month"))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese label of every valid publication month."""
    months = load_news(spark, data_dir).select(month_of("timestamp").alias("month"))
    return months.where(F.col("month").isNotNull()).distinct().select(
        "month", month_label("month").alias("label")
    )


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    links = load_news(spark, data_dir).select("archive").where(F.col("archive").isNotNull())
    return links.distinct()


def parse_archive_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture date and month, original URL and host of every distinct archive link."""
    return archive.parse_archive_urls(_archives(spark, data_dir)).select(
        "archive", "capture_date", "capture_month", "original_url", "host"
    )


def url_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug, comparison form and display title of every distinct archive link."""
    return archive.url_titles(_archives(spark, data_dir)).select("archive", "slug", "clean", "title")


def publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher named by the first matching stem for every distinct archive host."""
    stems = load_stems(spark, data_dir)
    hosts = (
        load_news(spark, data_dir)
        .select(archive.host(F.col("archive")).alias("host"))
        .where(F.col("host").isNotNull())
        .distinct()
    )
    return hosts.select("host", archive.publisher_of(F.col("host"), stems).alias("publisher"))


def source_publisher_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per (publisher label, publisher named from the archive host)."""
    stems = load_stems(spark, data_dir)
    news = load_news(spark, data_dir)
    named = news.select(
        "source", archive.publisher_of(archive.host(F.col("archive")), stems).alias("publisher")
    )
    return named.groupBy("source", "publisher").agg(F.count(F.lit(1)).alias("articles"))


def topic_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every searchable topic with its article count and first and last valid month."""
    return topics.topic_directory(load_news(spark, data_dir))


def all_topic_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, tone and articles for every (searchable topic, related keyword)."""
    news = load_news_finely(spark, data_dir)
    mentions = topics.keyword_mentions(topics.all_topic_articles(news))
    return profile.relation_measures(mentions)


def keyword_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of every normalised keyword with mentions and articles, ranked."""
    entries = load_news(spark, data_dir).select(F.explode("keywords").alias("keyword", "count"))
    per_spelling = entries.groupBy("keyword").agg(
        F.sum(F.coalesce(F.col("count").cast("bigint"), F.lit(0).cast("bigint"))).alias("mentions"),
        F.count(F.lit(1)).alias("articles"),
    )
    normalized = per_spelling.select(normalize_col("keyword").alias("normalized"), "*")
    order = Window.partitionBy("normalized").orderBy(F.col("mentions").desc(), F.col("keyword").asc())
    return normalized.select(
        "normalized", "keyword", "mentions", "articles", F.row_number().over(order).alias("rank")
    )


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of searchable topics listed on the same articles, with shared article counts.

    Pairs are formed inside each article's own short topic list, never
    across articles, and partially counted before the shuffle.
    """
    listed = load_news(spark, data_dir).select(
        F.array_distinct(
            F.filter("significant_keywords", is_normal_form)
        ).alias("t")
    )
    pairs = listed.select(
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda x: F.transform(
                        F.filter("t", lambda y: y > x),
                        lambda y: F.struct(x.alias("topic_a"), y.alias("topic_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")
    ).agg(F.count(F.lit(1)).alias("articles"))


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of searchable topics joined by co-listing."""
    news = load_news(spark, data_dir)
    nodes = topics.searchable_topics(news).select(F.col("topic").alias("node"))
    edges = topic_pairs(spark, data_dir).select(F.col("topic_a").alias("a"), F.col("topic_b").alias("b"))
    labels = network.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("topic"), F.col("component").alias("cluster"), "size"
    )


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of topics that are listed together more than with the rest."""
    nodes = topics.searchable_topics(load_news(spark, data_dir)).select(F.col("topic").alias("node"))
    edges = topic_pairs(spark, data_dir).toDF("a", "b", "weight")
    found = checkpointed(network.communities(nodes, edges))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "community").select(F.col("node").alias("topic"), "community", "size")


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles by topic, publisher and year with all subtotals.

    ``all_topics``, ``all_sources`` and ``all_years`` say which of the three are
    taken together; otherwise null is a value of its own. With all topics, an
    article counts once however many it lists. Articles are counted by all three
    first, so only those counts are added up in several ways.
    """
    year = F.year(month_of("timestamp")).alias("year")
    news = load_news(spark, data_dir)
    whole = news.groupBy("source", year).agg(F.count(F.lit(1)).alias("n"))
    each = topics.all_topic_articles(news).groupBy("topic", "source", year).agg(F.count(F.lit(1)).alias("n"))
    flags = [F.grouping("source").cast("boolean").alias("all_sources"), F.grouping("year").cast("boolean").alias("all_years")]
    total = F.sum("n").alias("articles")
    by_topic = each.groupingSets(
        [["topic", "source", "year"], ["topic", "source"], ["topic", "year"], ["topic"]], "topic", "source", "year"
    ).agg(*flags, total)
    together = whole.cube("source", "year").agg(*flags, total).where("articles > 0")
    rows = by_topic.withColumn("all_topics", F.lit(False)).unionByName(
        together.withColumns({"topic": F.lit(None).cast("string"), "all_topics": F.lit(True)})
    )
    return rows.select("topic", "source", "year", "all_topics", "all_sources", "all_years", "articles")


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank over topic -> normalised keyword relations."""
    news = load_news(spark, data_dir)
    relations = written(topics.topic_words(news))
    edges = relations.where("mentions > 0").toDF("src", "dst", "weight")
    nodes = (
        topics.searchable_topics(news)
        .select(F.col("topic").alias("node"))
        .unionByName(relations.select(F.col("word").alias("node")))
        .distinct()
    )
    ranks = network.pagerank(written(nodes), edges)
    return ranks.select("node", "rank")


def reciprocal_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic pairs each found among the other's related keywords, with both strengths."""
    news = load_news(spark, data_dir)
    # Only keywords that are topics themselves can be related both ways.
    directory = topics.searchable_topics(news).withColumnRenamed("topic", "word")
    named = written(topics.normal_forms(news).join(directory, "word", "left_semi"))
    mentions = topics.with_words(topics.keyword_mentions(topics.all_topic_articles(news)), named)
    candidates = (
        mentions.where(F.col("word") != F.col("topic"))
        .groupBy("topic", "keyword", F.col("word").alias("other"))
        .agg(F.sum("n").alias("mentions"))
    )
    order = Window.partitionBy("topic", "other").orderBy(F.col("mentions").desc(), F.col("keyword").asc())
    best = written(candidates.withColumn("_pick", F.row_number().over(order)).where("_pick = 1"))
    forward = best.select(
        F.col("topic").alias("topic_a"), F.col("other").alias("topic_b"), F.col("mentions").alias("mentions_ab")
    ).where(F.col("topic_a") < F.col("topic_b"))
    backward = best.select(
        F.col("other").alias("topic_a"), F.col("topic").alias("topic_b"), F.col("mentions").alias("mentions_ba")
    ).where(F.col("topic_a") < F.col("topic_b"))
    return forward.join(backward, ["topic_a", "topic_b"], "inner")
