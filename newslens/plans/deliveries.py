"""Jobs over the article table together with the deliveries that came after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import normalize_col
from newslens.operators import topics
from newslens.operators.overlap import marks, may_overlap
from newslens.plans.tables import DELIVERIES, load_news, run_folder
from newslens.session import finely_reading, written
from newslens.sources import store

# Two articles tell one story if they share at least this part of all their words.
SAME_STORY = 0.8
MIN_WORDS = 5


def articles_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one delivery after the other to a store of articles by topic; returns its whole content."""
    path = run_folder(spark, "articles-by-topic")
    # Each task sorts all it reads, which should fit in its memory.
    reader = finely_reading(spark)
    for name in DELIVERIES:
        store.add_articles(topics.all_topic_articles(load_news(reader, data_dir, name)), path, name)
    return store.read_articles(spark, path)


def _articles_with_words(news: DataFrame) -> DataFrame:
    """``timestamp``, ``archive`` and ``words`` of every different article of five words or more.

    Words are numbers, the rarest in the corpus first.
    """
    entries = news.where("archive is not null and timestamp is not null").select(
        "timestamp", "archive", F.xxhash64(F.array_sort(F.map_keys("keywords"))).alias("keys"), F.explode("keywords").alias("keyword", "_n")
    )
    spellings = entries.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    forms = written(spellings.select("keyword", "n", normalize_col("keyword").alias("word"))).where("word <> ''")
    ranked = forms.groupBy("word").agg(F.sum("n").alias("n")).orderBy("n", "word")
    numbered = ranked.select("word", F.monotonically_increasing_id().alias("number"))
    numbers = written(forms.join(numbered, "word").select("keyword", "number"))
    found = topics.with_words(entries.drop("_n"), numbers).groupBy("timestamp", "archive", "keys")
    return found.agg(F.array_sort(F.collect_set("number")).alias("words")).where(F.size("words") >= MIN_WORDS)


def same_stories(news: DataFrame, least: float = SAME_STORY) -> DataFrame:
    """Pairs of links of one month whose articles share ``least`` of their words or more.

    Articles with equal words are compared once, as one text. Two word lists
    that are similar enough share one of their rarest words, so only lists that
    meet in such a word, and whose marks differ little, are compared in full.
    Returns ``timestamp``, ``link_a``, ``link_b`` and the highest ``similarity``
    of the two links' articles.
    """
    articles = written(_articles_with_words(news).withColumn("text", F.xxhash64("timestamp", "words")))
    texts = written(articles.select("text", "timestamp", "words").dropDuplicates(["text"]))
    # Of s words, a similar list holds ceil(least * s) at least, so one of the others and one more.
    needed = F.ceil(F.size("words") * F.lit(least) - F.lit(1e-9)).cast("int")
    probes = texts.select(
        "text", "timestamp", F.size("words").alias("size"), marks("words").alias("marks"),
        F.explode(F.slice("words", F.lit(1), F.size("words") - needed + 1)).alias("word"),
    )
    a, b = (
        probes.select("timestamp", "word", F.col("text").alias(t), F.col("size").alias(f"n_{t}"), F.col("marks").alias(f"marks_{t}"))
        for t in "ab"
    )
    near = (F.col("a") < F.col("b")) & may_overlap("marks_a", "marks_b", "n_a", "n_b", least)
    candidates = a.join(b, ["timestamp", "word"]).where(near).select("a", "b").distinct()
    for side in "ab":
        words = texts.select(F.col("text").alias(side), F.col("words").alias(f"words_{side}"))
        candidates = candidates.join(words, side)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - shared
    similar = candidates.select("a", "b", (shared / either).alias("similarity")).where(F.col("similarity") >= least)
    links = articles.select("text", "timestamp", "archive").distinct()
    several = articles.groupBy("text").agg((F.min("archive") < F.max("archive")).alias("several")).where("several")
    same = several.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity"))
    joined = (
        written(similar.unionByName(same))
        .join(links.toDF("a", "timestamp", "link"), "a")
        .join(links.drop("timestamp").toDF("b", "other"), "b")
        .where(F.col("link") != F.col("other"))
    )
    return joined.groupBy(
        "timestamp", F.least("link", "other").alias("link_a"), F.greatest("link", "other").alias("link_b")
    ).agg(F.max("similarity").alias("similarity"))


def reprinted_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of all deliveries that tell the same story in the same month."""
    tables = [load_news(spark, data_dir, name) for name in DELIVERIES]
    return same_stories(reduce(DataFrame.unionByName, tables))
