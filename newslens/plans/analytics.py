"""Sizing estimates, tone distributions, heavy hitters and samples for listed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import normalize_col
from newslens.operators import profile, topics
from newslens.plans.tables import EXAMPLE_QUERY, load_news, load_topics

# Rank accuracy of the percentile sketch: 1 / accuracy of the count.
PERCENTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def _listed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    news = load_news(spark, data_dir)
    topic_list = topics.normalized_topics(load_topics(spark, data_dir))
    return topics.articles_for_topics(news, topic_list)


def distinct_keywords_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised related keywords of each listed topic, as a size for planning.

    Mentions are first reduced to distinct (topic, spelling) pairs, which are
    then normalised once each. An exact count of what is left costs no more
    than a sketch of it. Articles without keywords keep their topic in the
    result.
    """
    spellings = (
        _listed_articles(spark, data_dir)
        .select("topic", F.explode_outer(F.map_keys("keywords")).alias("keyword"))
        .distinct()
    )
    nk = normalize_col("keyword")
    related = F.when((nk != "") & (nk != F.col("topic")), nk)
    return spellings.groupBy("topic").agg(F.count_distinct(related).alias("keywords"))


def sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of article tone per listed topic."""
    articles = _listed_articles(spark, data_dir).where(F.col("sentiment").isNotNull())
    quantiles = F.percentile_approx("sentiment", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    summary = articles.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_scored"), quantiles.alias("_q")
    )
    return summary.select(
        "topic",
        "n_scored",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def heavy_related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related keyword spellings holding at least 1% of a listed topic's related mentions.

    Counts are exact grouped sums (combined in every task before the
    shuffle), which meets the heavy-hitter guarantees with no error at all.
    """
    totals = profile.keyword_totals(topics.keyword_mentions(_listed_articles(spark, data_dir)))
    with_total = totals.join(
        totals.groupBy("topic").agg(F.sum("mentions").alias("_all")), "topic"
    )
    return with_total.where(
        (F.col("_all") > 0) & (F.col("mentions") >= F.lit(HEAVY_SHARE) * F.col("_all"))
    ).select("topic", "keyword", "mentions")


def topic_article_sample(
    spark: SparkSession,
    data_dir: str,
    query: str | None = EXAMPLE_QUERY,
    fraction: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Each of a topic's articles kept independently with probability ``fraction``.

    A row's place in its stored file decides, together with the seed. So the
    same rows come back however the files are split over tasks, and exact
    copies are decided each for itself.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    steps = 1 << 53
    drawn = load_news(spark, data_dir).where(F.pmod(place, F.lit(steps)) < F.lit(int(fraction * steps)))
    return topics.topic_articles(drawn, query)
