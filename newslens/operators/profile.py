"""Relation measures of a topic's keywords and the topic profile that bundles them.

All measures start from keyword mentions (``topics.keyword_mentions``) with
columns ``topic, keyword, n, timestamp, source, sentiment, archive`` and
leave out the topic's own spellings. Spellings of a keyword stay separate.

The self-exclusion test normalises the keyword, which is costly per string.
A filter on the grouping key alone would be pushed below the aggregate by
the optimizer and run once per mention instead of once per keyword, so the
test is joined (by OR) with a condition on the group's row count, an
aggregate output that is never below one. The result is the same, and the
test stays above the aggregate. The count is a fixed-width buffer, which
keeps the aggregate a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.archive import capture_month, original_url
from newslens.functions.text import normalize_col
from newslens.operators.common import SALTS

URL_LIMIT = 2500
UNKNOWN_SOURCE = "(unknown)"

PROFILE_COLUMNS = [
    "topic",
    "keyword",
    "mentions",
    "sentiment",
    "by_month",
    "by_source",
    "urls",
    "first_seen",
    "last_seen",
]


def weighted_sentiment(weighted_sum: str, mentions: str) -> F.Column:
    """Mention-weighted mean tone; 0.0 unless the keyword has mentions."""
    return F.when(
        F.col(mentions) > 0, F.try_divide(F.col(weighted_sum), F.col(mentions))
    ).otherwise(F.lit(0.0))


def spelling() -> F.Column:
    """Aggregate expression needed by ``drop_topic_spellings``: the group's row count."""
    return F.count(F.lit(1)).alias("_group_rows")


def drop_topic_spellings(grouped: DataFrame) -> DataFrame:
    """Drop groups whose keyword normalises to the topic; consumes ``_group_rows``."""
    keep = (normalize_col("keyword") != F.col("topic")) | (F.col("_group_rows") < 1)
    return grouped.where(keep).drop("_group_rows")


def related_keys(mentions: DataFrame) -> DataFrame:
    """Distinct (topic, keyword) pairs of related keywords, self spellings dropped."""
    return drop_topic_spellings(mentions.groupBy("topic", "keyword").agg(spelling()))


def keyword_totals(mentions: DataFrame) -> DataFrame:
    """Total mentions of every related keyword spelling."""
    return drop_topic_spellings(
        mentions.groupBy("topic", "keyword").agg(F.sum("n").alias("mentions"), spelling())
    )


def keyword_months(mentions: DataFrame) -> DataFrame:
    """Mentions per keyword and ``timestamp``; a null month is its own group."""
    return drop_topic_spellings(
        mentions.groupBy("topic", "keyword", "timestamp").agg(
            F.sum("n").alias("mentions"), spelling()
        )
    )


def keyword_sentiment(mentions: DataFrame) -> DataFrame:
    """Mention-weighted mean sentiment per keyword; unscored articles count as 0."""
    sums = drop_topic_spellings(
        mentions.groupBy("topic", "keyword").agg(
            F.sum("n").alias("_n"), F.sum(F.col("sentiment") * F.col("n")).alias("_sn"), spelling()
        )
    )
    return sums.select("topic", "keyword", weighted_sentiment("_sn", "_n").alias("sentiment"))


def keyword_sources(mentions: DataFrame) -> DataFrame:
    """Articles (not mentions) per keyword and publisher label, with shares."""
    per_source = drop_topic_spellings(
        mentions.groupBy("topic", "keyword", "source").agg(
            F.count(F.lit(1)).alias("articles"), spelling()
        )
    )
    total = F.sum("articles").over(Window.partitionBy("topic", "keyword"))
    return per_source.select(
        "topic",
        "keyword",
        "source",
        "articles",
        F.try_divide(F.col("articles"), total).alias("share"),
    )


def keyword_urls(mentions: DataFrame) -> DataFrame:
    """Every non-null archive link per keyword, duplicates kept, newest first.

    The list is uncapped by definition, so a common keyword of a common topic
    carries nearly every link of the topic in one row. Prefer ``recent_urls``
    (capped, one row per link) for anything that grows with the corpus.
    """
    keys = related_keys(mentions)
    lists = (
        mentions.where(F.col("archive").isNotNull())
        .groupBy("topic", "keyword")
        .agg(F.sort_array(F.collect_list("archive"), asc=False).alias("urls"))
    )
    return keys.join(lists, ["topic", "keyword"], "left").select(
        "topic", "keyword", F.coalesce("urls", F.array().cast("array<string>")).alias("urls")
    )


def keyword_span(mentions: DataFrame) -> DataFrame:
    """Capture month of the smallest and largest archive link of each keyword."""
    bounds = drop_topic_spellings(
        mentions.groupBy("topic", "keyword").agg(
            F.min("archive").alias("_first"), F.max("archive").alias("_last"), spelling()
        )
    )
    return bounds.select(
        "topic",
        "keyword",
        capture_month(F.col("_first")).alias("first_seen"),
        capture_month(F.col("_last")).alias("last_seen"),
    )


def keyword_years(months: DataFrame) -> DataFrame:
    """Monthly mentions summed by publication year (``timestamp div 100``)."""
    return (
        months.where(F.col("timestamp").isNotNull())
        .groupBy("topic", "keyword", F.floor(F.col("timestamp") / 100).cast("int").alias("year"))
        .agg(F.sum("mentions").alias("mentions"))
    )


def newest_urls(mentions: DataFrame, limit: int = URL_LIMIT) -> DataFrame:
    """Per keyword, its non-null archive links in descending order, numbered and capped.

    The newest ``limit`` are first found in each of ``SALTS`` parts of a
    keyword's links, then among those. Spark also applies each limit in every
    task before the shuffle, so no task ever sees all links of a hot keyword.
    """
    keys = ["topic", "keyword"]
    newest = F.col("archive").desc()
    in_part = F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(newest))
    links = mentions.where(F.col("archive").isNotNull()).select(
        *keys, "archive", F.pmod(F.xxhash64("archive"), F.lit(SALTS)).alias("_salt")
    )
    found = links.withColumn("_place", in_part).where(F.col("_place") <= limit)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(newest))
    return (
        found.select(*keys, "archive").withColumn("position", position).where(F.col("position") <= limit)
    )


def recent_urls(mentions: DataFrame, limit: int = URL_LIMIT) -> DataFrame:
    """``newest_urls`` of the related keywords with capture month and original address."""
    newest = newest_urls(mentions, limit).join(related_keys(mentions), ["topic", "keyword"], "left_semi")
    return newest.select(
        "topic",
        "keyword",
        "position",
        "archive",
        capture_month(F.col("archive")).alias("capture_month"),
        original_url(F.col("archive")).alias("original_url"),
    )


def _dealt_links(mentions: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """``urls``, the newest links of each keyword, and ``amin`` and ``amax``, the ends of all its links."""
    order = Window.partitionBy(*keys).orderBy(F.col("archive").desc())
    placed = mentions.where(F.col("archive").isNotNull()).select(
        *keys, "archive", F.row_number().over(order).alias("_place"), F.lead("archive").over(order).isNull().alias("_last")
    )
    listed = F.collect_list(F.when(F.col("_place") <= limit, F.col("archive")))
    return placed.where((F.col("_place") <= limit) | F.col("_last")).groupBy(*keys).agg(
        F.sort_array(listed, asc=False).alias("urls"), F.min("archive").alias("amin"), F.max("archive").alias("amax")
    )


def build_profile(
    mentions: DataFrame, url_limit: int = URL_LIMIT, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """One profile row per (topic, keyword) from related mentions.

    The mentions are first reduced to (topic, keyword, month, source) cells
    with partial aggregation before any shuffle. Every cell then counts towards
    its month and towards its publisher, so that one pass over the mentions
    gives both breakdowns; the capped URL lists are found in a second one.

    ``dealt_by`` names columns by which the mentions were repartitioned, all of
    a keyword's together. Nothing is shuffled again then, and the links' ends are
    found with the lists, which leaves numbers alone to the other aggregates.
    """
    keys = [*dealt_by, "topic", "keyword"]

    def ends(first: str, last: str) -> list[Column]:
        return [] if dealt_by else [F.min(first).alias("amin"), F.max(last).alias("amax")]

    cells = mentions.groupBy(*keys, "timestamp", "source").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("sentiment") * F.col("n")).alias("sn"),
        F.count(F.lit(1)).alias("rows"),
        *ends("archive", "archive"),
    )
    month = F.struct(
        F.lit(True).alias("monthly"), F.col("timestamp").alias("month"), F.lit(None).cast("string").alias("label")
    )
    label = F.struct(
        F.lit(False).alias("monthly"),
        F.lit(None).cast("int").alias("month"),
        F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("label"),
    )
    parts = (
        cells.select("*", F.inline(F.array(month, label)))
        .groupBy(*keys, "monthly", "month", "label")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sn").alias("sn"),
            F.sum("rows").alias("rows"),
            *ends("amin", "amax"),
        )
    )
    main = parts.groupBy(*keys).agg(
        spelling(),
        F.sum(F.when(F.col("monthly"), F.col("n"))).alias("mentions"),
        F.sum(F.when(F.col("monthly"), F.col("sn"))).alias("sn"),
        *ends("amin", "amax"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n")))
        ).alias("by_month"),
        F.map_from_entries(
            F.collect_list(F.when(~F.col("monthly"), F.struct("label", "rows")))
        ).alias("by_source"),
    )
    if dealt_by:
        urls = _dealt_links(mentions, keys, url_limit)
    else:
        newest = newest_urls(mentions, url_limit).groupBy(*keys)
        urls = newest.agg(F.sort_array(F.collect_list("archive"), asc=False).alias("urls"))
    joined = drop_topic_spellings(main).join(urls, keys, "left")
    return joined.select(
        *keys,
        "mentions",
        weighted_sentiment("sn", "mentions").alias("sentiment"),
        "by_month",
        "by_source",
        F.coalesce("urls", F.array().cast("array<string>")).alias("urls"),
        capture_month(F.col("amin")).alias("first_seen"),
        capture_month(F.col("amax")).alias("last_seen"),
    )


def relation_measures(mentions: DataFrame) -> DataFrame:
    """Scalar relation measures per (topic, keyword): mentions, sentiment, articles."""
    sums = drop_topic_spellings(
        mentions.groupBy("topic", "keyword").agg(
            F.sum("n").alias("mentions"),
            F.sum(F.col("sentiment") * F.col("n")).alias("_sn"),
            F.count(F.lit(1)).alias("articles"),
            spelling(),
        )
    )
    return sums.select(
        "topic",
        "keyword",
        "mentions",
        weighted_sentiment("_sn", "mentions").alias("sentiment"),
        "articles",
    )


def measures_with_span(mentions: DataFrame) -> DataFrame:
    """``relation_measures`` with ``first_seen`` and ``last_seen``, from one pass over the mentions."""
    sums = drop_topic_spellings(
        mentions.groupBy("topic", "keyword").agg(
            F.sum("n").alias("mentions"),
            F.sum(F.col("sentiment") * F.col("n")).alias("_sn"),
            F.count(F.lit(1)).alias("articles"),
            F.min("archive").alias("_first"),
            F.max("archive").alias("_last"),
            spelling(),
        )
    )
    return sums.select(
        "topic",
        "keyword",
        "mentions",
        weighted_sentiment("_sn", "mentions").alias("sentiment"),
        "articles",
        capture_month(F.col("_first")).alias("first_seen"),
        capture_month(F.col("_last")).alias("last_seen"),
    )


def top_keywords(profile: DataFrame, k: int, by: str = "mentions") -> DataFrame:
    """The ``k`` rows per topic with most ``by``, ties by keyword; adds ``rank``."""
    order = Window.partitionBy("topic").orderBy(F.col(by).desc(), F.col("keyword").asc())
    return profile.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
