"""How publishers differ in what they write about a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import topics
from newslens.plans.tables import load_news
from newslens.session import written


def _tones(articles: DataFrame) -> DataFrame:
    """Articles and mean tone of every publisher, and of all others on the same topic."""
    # Decimal sums are exact, so taking a publisher's share out of the total leaves no residue.
    tone = F.coalesce(F.col("sentiment").try_cast("decimal(28,18)"), F.lit(0).cast("decimal(28,18)"))
    each = written(
        articles.groupBy("topic", "source").agg(F.count(F.lit(1)).alias("articles"), F.sum(tone).alias("tones"))
    )
    whole = each.groupBy("topic").agg(F.sum("articles").alias("n"), F.sum("tones").alias("total"))
    return each.where("source is not null").join(whole, "topic").select(
        "topic",
        "source",
        "articles",
        F.try_divide(F.col("tones").cast("double"), F.col("articles")).alias("tone"),
        F.try_divide((F.col("total") - F.col("tones")).cast("double"), F.col("n") - F.col("articles")).alias("others_tone"),
    )


def _keywords(articles: DataFrame, forms: DataFrame) -> DataFrame:
    """The keyword whose share of a publisher's mentions exceeds its share among the others by most."""
    words = topics.with_words(topics.keyword_mentions(articles), forms)
    related = words.where((F.col("word") != "") & (F.col("word") != F.col("topic")))
    mentions = written(related.groupBy("topic", "source", "word").agg(F.sum("n").alias("own")))

    def total(name: str, *keys: str) -> DataFrame:
        return mentions.groupBy(*keys).agg(F.sum("own").alias(name))

    def whole(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    found = (
        mentions.where("source is not null and own > 0")
        .join(total("word_all", "topic", "word"), ["topic", "word"])
        .join(total("own_all", "topic", "source"), ["topic", "source"])
        .join(total("all", "topic"), "topic")
    )
    others_all = F.col("all") - F.col("own_all")
    # Both shares over their common denominator: whole numbers compare without rounding.
    own = F.when(F.col("own_all") > 0, F.col("own")).otherwise(0)
    others = F.when(others_all > 0, F.col("word_all") - F.col("own")).otherwise(0)
    excess = whole(own) * whole(F.greatest(others_all, F.lit(1))) - whole(others) * whole(
        F.greatest(F.col("own_all"), F.lit(1))
    )
    ranked = found.select("topic", "source", F.struct((-excess).alias("less"), "word").alias("rank"))
    best = ranked.where("rank.less < 0").groupBy("topic", "source").agg(F.min("rank").alias("best"))
    return best.select("topic", "source", F.col("best.word").alias("keyword"))


def compare_publishers(articles: DataFrame) -> DataFrame:
    """How each publisher's articles about a topic differ from all others about it.

    ``articles`` has a ``topic`` column, as ``all_topic_articles`` gives. Returns
    one row per topic and publisher label: ``articles``, their mean ``tone``, the
    ``others_tone`` (null without other articles) and the ``keyword`` that the
    publisher stresses most (null if it stresses none). Articles without a label
    count among the others; a missing tone counts as 0.
    """
    return _tones(articles).join(_keywords(articles, topics.normal_forms(articles)), ["topic", "source"], "left")


def publisher_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone and most stressed keyword of each publisher on every searchable topic."""
    return compare_publishers(topics.all_topic_articles(load_news(spark, data_dir)))
