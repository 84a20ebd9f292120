"""Single-topic questions: what goes with a topic, how strongly, when and where.

Every function takes ``(spark, data_dir)`` plus its arguments and returns a
lazy DataFrame over the whole article table of ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions import sentiment as tone
from newslens.operators import graph, profile, relations, timeline, topics
from newslens.plans.tables import EXAMPLE_QUERY, EXAMPLE_RELATED, load_news, load_stems

MENTION_COLUMNS = topics.MENTION_COLUMNS


def _mentions(spark: SparkSession, data_dir: str, query: str | None) -> DataFrame:
    """All keyword mentions of the topic's articles; measures drop self spellings."""
    return topics.keyword_mentions(topics.topic_articles(load_news(spark, data_dir), query))


def topic_articles(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Articles listing the normalised query among their significant keywords."""
    return topics.topic_articles(load_news(spark, data_dir), query)


def keyword_mentions(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """One row per topic article and keyword entry."""
    news = load_news(spark, data_dir)
    return topics.keyword_mentions(topics.topic_articles(news, query)).select(*MENTION_COLUMNS)


def exclude_topic(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Mentions without any spelling of the topic itself."""
    return topics.exclude_topic(_mentions(spark, data_dir, query)).select(*MENTION_COLUMNS)


def exclude_topic_exact(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Mentions without only the keyword spelled exactly as typed."""
    news = load_news(spark, data_dir)
    mentions = topics.keyword_mentions(topics.topic_articles(news, query))
    return topics.exclude_topic_exact(mentions, query).select(*MENTION_COLUMNS)


def topic_profile(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Every related keyword with strength, tone, monthly and publisher spread, URLs and span."""
    return profile.build_profile(_mentions(spark, data_dir, query)).select(*profile.PROFILE_COLUMNS)


def keyword_totals(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_totals(_mentions(spark, data_dir, query))


def keyword_months(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_months(_mentions(spark, data_dir, query))


def keyword_sentiment(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_sentiment(_mentions(spark, data_dir, query))


def keyword_sources(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_sources(_mentions(spark, data_dir, query))


def keyword_urls(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_urls(_mentions(spark, data_dir, query))


def keyword_span(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_span(_mentions(spark, data_dir, query))


def keyword_years(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return profile.keyword_years(profile.keyword_months(_mentions(spark, data_dir, query)))


def word_weights(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, limit: int = 5000
) -> DataFrame:
    """The ``limit`` most mentioned related keywords, for the word cloud."""
    totals = profile.keyword_totals(_mentions(spark, data_dir, query))
    return profile.top_keywords(totals, limit).select("keyword", "mentions")


def _scalar_profile(spark: SparkSession, data_dir: str, query: str | None) -> DataFrame:
    """Profile columns that need no URL lists: measures and capture span."""
    return profile.measures_with_span(_mentions(spark, data_dir, query))


def top_related(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, k: int = graph.GRAPH_K
) -> DataFrame:
    """The ``k`` most mentioned related keywords, ranked."""
    top = profile.top_keywords(_scalar_profile(spark, data_dir, query), k)
    return top.select(
        "topic", F.col("rank").cast("int").alias("rank"), "keyword", "mentions", "sentiment",
        "first_seen", "last_seen",
    )


def node_size(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, k: int = graph.GRAPH_K
) -> DataFrame:
    top = profile.top_keywords(
        profile.keyword_totals(_mentions(spark, data_dir, query)), k
    )
    return graph.node_size(top).select("keyword", "mentions", "size")


def sentiment_classes(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    scores = profile.keyword_sentiment(_mentions(spark, data_dir, query))
    return scores.select("keyword", "sentiment", tone.sentiment_class("sentiment").alias("sentiment_class"))


def sentiment_percent(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    scores = profile.keyword_sentiment(_mentions(spark, data_dir, query))
    return scores.select("keyword", "sentiment", tone.sentiment_percent("sentiment").alias("sentiment_pct"))


def topic_count(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return topics.topic_count(load_news(spark, data_dir), query)


def source_share(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return topics.source_share(topics.topic_articles(load_news(spark, data_dir), query))


def monthly_volume(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return topics.monthly_volume(topics.topic_articles(load_news(spark, data_dir), query))


def _top5(spark: SparkSession, data_dir: str, query: str | None) -> DataFrame:
    articles = topics.topic_articles(load_news(spark, data_dir), query)
    return timeline.monthly_top_keywords(articles, exclude=query)


def monthly_top_keywords(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Five most mentioned keywords per month, only the typed spelling left out."""
    return _top5(spark, data_dir, query).select(
        "timestamp", F.col("rank").cast("int").alias("rank"), "keyword", "mentions"
    )


def monthly_keyword_lists(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return timeline.monthly_keyword_lists(_top5(spark, data_dir, query)).select(
        "timestamp", "top_keywords"
    )


def _volume_with_keywords(spark: SparkSession, data_dir: str, query: str | None) -> DataFrame:
    articles = topics.topic_articles(load_news(spark, data_dir), query)
    volume = topics.monthly_volume(articles)
    lists = timeline.monthly_keyword_lists(timeline.monthly_top_keywords(articles, exclude=query))
    return timeline.volume_with_keywords(volume, lists)


def volume_with_keywords(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return _volume_with_keywords(spark, data_dir, query).select("timestamp", "articles", "top_keywords")


def fill_months(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    volume = topics.monthly_volume(topics.topic_articles(load_news(spark, data_dir), query))
    return timeline.fill_months(volume)


def _timeline(spark: SparkSession, data_dir: str, query: str | None) -> DataFrame:
    return timeline.timeline_from(_volume_with_keywords(spark, data_dir, query))


def topic_timeline(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    """Dense monthly coverage with labels and each month's leading keywords."""
    return _timeline(spark, data_dir, query).select("month", "articles", "label", "top_text")


def ranked_list_text(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return _timeline(spark, data_dir, query).select("month", "top_text")


def first_topic_month(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    return timeline.first_topic_month(_timeline(spark, data_dir, query)).select("month", "label")


def find_relation(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED,
) -> DataFrame:
    """The best-mentioned spelling of ``related`` among the topic's keywords."""
    hits = relations.find_relation(_scalar_profile(spark, data_dir, query), related)
    return hits.select("topic", "keyword", "mentions", "sentiment", "first_seen", "last_seen")


def supported_keywords(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, min_mentions: int = 3
) -> DataFrame:
    totals = profile.keyword_totals(_mentions(spark, data_dir, query))
    return relations.supported_keywords(totals, min_mentions)


def suggest_keywords(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, n: int = 5, seed: int = 42
) -> DataFrame:
    totals = profile.keyword_totals(_mentions(spark, data_dir, query))
    return relations.suggest_keywords(relations.supported_keywords(totals), n, seed).select(
        F.col("position").cast("int").alias("position"), "keyword"
    )


def relation_summary(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED,
) -> DataFrame:
    measures = profile.relation_measures(_mentions(spark, data_dir, query))
    return relations.relation_summary(relations.find_relation(measures, related))


def _found_with_months(
    spark: SparkSession, data_dir: str, query: str | None, related: str | None
) -> tuple[DataFrame, DataFrame]:
    news = load_news(spark, data_dir)
    articles = topics.topic_articles(news, query)
    mentions = topics.keyword_mentions(articles)
    totals = profile.keyword_totals(mentions)
    hit = relations.find_relation(totals, related).select("topic", "keyword")
    months = profile.keyword_months(mentions).join(hit, ["topic", "keyword"], "left_semi")
    found = months.where(F.col("timestamp").isNotNull()).groupBy("topic", "keyword").agg(
        F.map_from_entries(F.collect_list(F.struct("timestamp", "mentions"))).alias("by_month")
    )
    found = hit.join(found, ["topic", "keyword"], "left").select(
        "topic", "keyword", F.coalesce("by_month", F.create_map().cast("map<int,bigint>")).alias("by_month")
    )
    return topics.monthly_volume(articles), found


def volume_with_mentions(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED,
) -> DataFrame:
    volume, found = _found_with_months(spark, data_dir, query, related)
    return relations.volume_with_mentions(volume, found).select("timestamp", "articles", "mentions")


def relation_timeline(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED,
) -> DataFrame:
    volume, found = _found_with_months(spark, data_dir, query, related)
    return relations.relation_timeline(relations.volume_with_mentions(volume, found)).select(
        "month", "articles", "mentions"
    )


def _candidates(
    spark: SparkSession, data_dir: str, query: str | None, related: str | None, limit: int
) -> DataFrame:
    mentions = _mentions(spark, data_dir, query)
    totals = profile.keyword_totals(mentions)
    hit = relations.find_relation(totals, related).select("topic", "keyword")
    newest = profile.newest_urls(mentions.join(hit, ["topic", "keyword"], "left_semi"), limit)
    found = hit.join(
        newest.groupBy("topic", "keyword").agg(
            F.sort_array(F.collect_list("archive"), asc=False).alias("urls")
        ),
        ["topic", "keyword"],
        "left",
    ).select("topic", F.coalesce("urls", F.array().cast("array<string>")).alias("urls"))
    return relations.evidence_candidates(found, limit)


def evidence_candidates(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED, limit: int = 30,
) -> DataFrame:
    return _candidates(spark, data_dir, query, related, limit).select(
        "position", "archive", "capture_date", F.col("shown").cast("int").alias("shown")
    )


def dedupe_titles(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED, limit: int = 30,
) -> DataFrame:
    candidates = _candidates(spark, data_dir, query, related, limit)
    return relations.dedupe_titles(candidates).select("position", "archive", "clean", "title")


def relation_articles(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY,
    related: str | None = EXAMPLE_RELATED, limit: int = 30,
) -> DataFrame:
    stems = load_stems(spark, data_dir)
    candidates = _candidates(spark, data_dir, query, related, limit)
    return relations.relation_articles(candidates, stems).select(
        "position", F.col("shown").cast("int").alias("shown"), "capture_date", "title", "host",
        "publisher", "archive",
    )


def recent_urls(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, limit: int = 2500
) -> DataFrame:
    urls = profile.recent_urls(_mentions(spark, data_dir, query), limit)
    return urls.select(
        "keyword", F.col("position").cast("int").alias("position"), "archive", "capture_month",
        "original_url",
    )


def fill_years(spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY) -> DataFrame:
    mentions = _mentions(spark, data_dir, query)
    years = profile.keyword_years(profile.keyword_months(mentions))
    span = profile.keyword_span(mentions)
    return graph.fill_years(span, years).select("keyword", "year", "mentions")


class TopicGraph:
    """Nodes of a topic's graph and the per-node detail tables."""

    def __init__(self, nodes: DataFrame, sources: DataFrame, urls: DataFrame, years: DataFrame):
        self.nodes = nodes
        self.sources = sources
        self.urls = urls
        self.years = years


def build_topic_graph(
    news: DataFrame, query: str | None, k: int = graph.GRAPH_K, url_limit: int = 2500
) -> TopicGraph:
    """The ``k`` most mentioned related keywords with class, size and span, plus details.

    The selected keyword set holds at most ``k`` rows per topic, so it is
    broadcast to restrict the detail tables without shuffling the mentions.
    """
    mentions = topics.keyword_mentions(topics.topic_articles(news, query))
    top = profile.top_keywords(profile.measures_with_span(mentions), k)
    nodes = graph.graph_nodes(top)
    chosen = F.broadcast(top.select("topic", "keyword"))
    picked = mentions.join(chosen, ["topic", "keyword"], "left_semi")
    sources = profile.keyword_sources(picked)
    urls = profile.recent_urls(picked, url_limit)
    years = graph.fill_years(
        top.select("topic", "keyword", "first_seen", "last_seen"),
        profile.keyword_years(profile.keyword_months(picked)),
    )
    return TopicGraph(nodes, sources, urls, years)


def topic_graph(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, k: int = graph.GRAPH_K
) -> DataFrame:
    """Graph nodes; ``topic_graph_details`` has what is shown on each."""
    return build_topic_graph(load_news(spark, data_dir), query, k).nodes


def topic_graph_details(
    spark: SparkSession, data_dir: str, query: str | None = EXAMPLE_QUERY, k: int = graph.GRAPH_K
) -> DataFrame:
    """Publishers, newest links and yearly mentions of every graph node; ``detail`` names the table."""
    found = build_topic_graph(load_news(spark, data_dir), query, k)
    tables = {"keyword_sources": found.sources, "recent_urls": found.urls, "fill_years": found.years}
    parts = [table.withColumn("detail", F.lit(name)) for name, table in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        "detail", "topic", "keyword", "source", "articles", "share", "position", "archive",
        "capture_month", "original_url", "year", "mentions",
    )

