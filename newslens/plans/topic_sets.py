"""Sets of topics that are in the news together again and again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.functions.text import is_normal_form
from newslens.plans.tables import load_news
from newslens.session import written

LEAST_TOPICS = 3
# Lists that a task may get for one set.
LARGE_SET = 50_000


def recurring_sets(news: DataFrame, least: int = LEAST_TOPICS) -> DataFrame:
    """Largest sets of ``least`` topics or more that articles of two different months list.

    A set is left out if all articles that list it share a further topic; the
    enlarged set stands for it. Returns ``topics`` in ascending order, the
    ``articles`` that list them all, and their valid ``months``.

    Sets grow topic by topic, and each is completed at once with everything its
    articles share (Uno et al., "LCM ver. 2", 2004). So a long list that comes
    again costs one step instead of one for each of its many parts. A list is
    followed only where it has enough later topics to reach ``least``: lists
    that fall short hold none of the sets that can still be found there.
    """
    listed = F.array_sort(F.array_distinct(F.filter("significant_keywords", is_normal_form)))
    lists = (
        news.select(listed.alias("topics"), month_of("timestamp").alias("month"))
        .where(F.size("topics") >= least)
        .groupBy("topics", "month")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    start = {"found": F.array().cast("array<string>"), "by": F.lit("")}
    grown = written(_completed(written(lists.withColumns(start))))
    found = [_counted(grown, least)]
    while not grown.isEmpty():
        grown = written(_completed(written(_longer(grown, least))))
        found.append(_counted(grown, least))
    return reduce(DataFrame.unionByName, found)


def _longer(lists: DataFrame, least: int) -> DataFrame:
    """Each list once for every further topic ``by`` that can lead to a set of ``least`` topics in it."""
    further = F.filter("topics", lambda t: (t > F.col("by")) & ~F.array_contains("found", t))
    rows = lists.withColumn("further", further)
    usable = F.greatest(F.size("found") + F.size("further") - least + 1, F.lit(0))
    return rows.select("topics", "month", "articles", "found", F.explode(F.slice("further", 1, usable)).alias("by"))


def _completed(lists: DataFrame) -> DataFrame:
    """Enlarge ``found`` by all topics that the lists with ``found`` and ``by`` share.

    Sets of a single month are dropped. The same set can be reached in several
    ways; it is kept where no topic before ``by`` had to be added.
    """
    key = ["found", "by"]
    recurring = lists.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.min("month").alias("first"), F.max("month").alias("last")
    ).where("first < last").select(*key, "n")
    others = F.filter("topics", lambda t: (t != F.col("by")) & ~F.array_contains("found", t))
    held = lists.select(*key, F.explode(others).alias("topic")).groupBy(*key, "topic").agg(F.count(F.lit(1)).alias("holding"))
    shared = recurring.join(held, key, "left").groupBy(*key, "n").agg(
        F.collect_list(F.when(F.col("holding") == F.col("n"), F.col("topic"))).alias("shared")
    )
    added_before = F.exists("shared", lambda t: t < F.col("by"))
    known = F.filter(F.concat("found", F.array("by")), lambda t: t != "")
    whole = written(
        shared.where(~added_before).select(*key, "n", F.array_sort(F.concat(known, "shared")).alias("shared"))
    )
    # Sets with very many lists are few. They are broadcast, so that no task gets all lists of one.
    large = F.broadcast(whole.where(F.col("n") > LARGE_SET))
    rest = lists.join(large.select(*key), key, "left_anti").join(whole.where(F.col("n") <= LARGE_SET), key)
    return lists.join(large, key).unionByName(rest).select(
        "topics", "month", "articles", F.col("shared").alias("found"), "by"
    )


def _counted(lists: DataFrame, least: int) -> DataFrame:
    """Articles and months of every set in ``found``."""
    monthly = lists.where(F.size("found") >= least).groupBy("found", "month").agg(F.sum("articles").alias("articles"))
    return monthly.groupBy(F.col("found").alias("topics")).agg(
        F.sum("articles").alias("articles"), F.count("month").alias("months")
    )


def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more topics that recur together in the article table."""
    return recurring_sets(load_news(spark, data_dir))
