"""A nine-row article table with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslens.functions.archive import parse_archive_urls, publisher_of, url_titles
from newslens.operators import graph, profile, timeline, topics
from newslens.sources.news import NEWS_SCHEMA

# Invented publisher stems; 'dn' precedes 'sapo', so 'cdn.sapo.example' gets 'dn'.
STEMS = ["publico", "dn", "sapo", "rtp", "jn"]


def _archive(day, page):
    return None if day is None else f"https://archive.example/web/replay/{day}120000/https://{page}"


ROWS = [
    (202011, "A", 0.5, {"Saúde": 3, "Governo": 2, "vacina": 1}, ["saude", "governo"],
     _archive("20201105", "www.publico.example/2020-11-05-plano-nacional")),
    (202011, "B", -1.0, {"saúde": 2, "Governo": 1, "governo": 4}, ["saude", "governo"],
     _archive("20201120", "cdn.sapo.example/plano-nacional_77?x=1")),
    (202102, "A", None, {"Saúde": 1, "Governo": 1, "vacina": None}, ["saude"],
     _archive("20210210", "www.rtp.example/Nova-Fase/")),
    (202102, "B", 1.0, {"vacina": 3}, ["saude"], None),
    (202101, "A", 0.25, {"Saúde": 5}, ["saude"], _archive("20210115", "other.example/item?id=5")),
    (202302, "C", -0.5, {"Governo": 4, "hospital": 0}, ["saude"],
     _archive("20230201", "www.jn.example/Nova-Fase")),
    (202303, "C", 0.0, None, ["saude"], _archive("20230301", "www.jn.example/vazio")),
    (202011, "A", 0.75, {"futebol": 6, "Governo": 9}, ["futebol"],
     _archive("20201101", "www.record.example/jogo-grande")),
    (202011, "A", 0.0, {"Saúde": 1}, None, None),
]


@pytest.fixture(scope="module")
def news(spark):
    return spark.createDataFrame(ROWS, NEWS_SCHEMA)


@pytest.fixture(scope="module")
def prof(news):
    mentions = topics.keyword_mentions(topics.topic_articles(news, "Saúde"))
    return {r.keyword: r for r in profile.build_profile(mentions).collect()}


def test_profile(prof):
    assert set(prof) == {"Governo", "governo", "vacina", "hospital"}
    g = prof["Governo"]
    assert (g.mentions, g.sentiment) == (8, pytest.approx(-0.25))
    assert g.by_month == {202011: 3, 202102: 1, 202302: 4}
    assert g.by_source == {"A": 2, "B": 1, "C": 1}
    assert len(g.urls) == 4 and g.urls == sorted(g.urls, reverse=True)
    assert (g.first_seen, g.last_seen) == ("2020/11", "2023/02")
    assert (prof["governo"].mentions, prof["governo"].sentiment) == (4, -1.0)
    v = prof["vacina"]
    assert (v.mentions, v.sentiment, v.by_source, len(v.urls)) == (4, 0.875, {"A": 2, "B": 1}, 2)
    assert (v.first_seen, v.last_seen) == ("2020/11", "2021/02")
    h = prof["hospital"]
    assert (h.mentions, h.sentiment, h.by_month, h.by_source) == (0, 0.0, {202302: 0}, {"C": 1})


def test_counts_shares_and_volume(news):
    articles = topics.topic_articles(news, "SAÚDE ")
    assert topics.topic_count(news, "Saúde").first().articles == 7
    shares = {r.source: (r.articles, r.share) for r in topics.source_share(articles).collect()}
    assert shares == {"A": (3, 3 / 7), "B": (2, 2 / 7), "C": (2, 2 / 7)}
    volume = {r.timestamp: r.articles for r in topics.monthly_volume(articles).collect()}
    assert volume == {202011: 2, 202101: 1, 202102: 1, 202302: 1, 202303: 1}
    missing = topics.topic_count(news, "zzzz absent").first()
    assert (missing.articles, missing.has_results) == (0, False)


def test_monthly_top_keywords_and_timeline(news):
    articles = topics.topic_articles(news, "Saúde")
    ranked = timeline.monthly_top_keywords(articles, exclude="Saúde")
    lists = {r.timestamp: r.top_keywords for r in timeline.monthly_keyword_lists(ranked).collect()}
    assert lists == {
        202011: ["governo", "Governo", "saúde", "vacina"],
        202102: ["vacina", "Governo"],
        202302: ["Governo", "hospital"],
    }
    volume = topics.monthly_volume(articles)
    inner = timeline.timeline_from(timeline.volume_with_keywords(volume, timeline.monthly_keyword_lists(ranked)))
    rows = inner.orderBy("month").collect()
    assert len(rows) == 28 and sum(r.articles for r in rows) == 4
    assert rows[0].month == dt.date(2020, 11, 1) and rows[-1].month == dt.date(2023, 2, 1)
    assert {r.month: r.articles for r in rows}[dt.date(2021, 1, 1)] == 0
    assert rows[0].label == "novembro de 2020"
    assert rows[0].top_text == "1. governo<br>2. Governo<br>3. saúde<br>4. vacina"
    assert rows[1].top_text == "-"
    left = timeline.timeline_from(
        timeline.volume_with_keywords(volume, timeline.monthly_keyword_lists(ranked), how="left")
    ).collect()
    assert len(left) == 29 and sum(r.articles for r in left) == 6
    first = timeline.first_topic_month(inner).first()
    assert (first.month, first.label) == (dt.date(2020, 11, 1), "novembro de 2020")


def test_url_fields(news):
    fields = parse_archive_urls(url_titles(news.where(F.col("archive").isNotNull())))
    fields = fields.withColumn("publisher", publisher_of(F.col("host"), STEMS))
    got = {
        r.archive.split("/", 8)[-1]: (r.capture_date, r.host, r.publisher, r.clean, r.title)
        for r in fields.collect()
    }
    assert got["www.publico.example/2020-11-05-plano-nacional"] == (
        dt.date(2020, 11, 5), "publico.example", "publico", "plano-nacional", "plano-nacional")
    assert got["cdn.sapo.example/plano-nacional_77?x=1"] == (
        dt.date(2020, 11, 20), "cdn.sapo.example", "dn", "plano-nacional", "plano-nacional")
    assert got["www.rtp.example/Nova-Fase/"] == (
        dt.date(2021, 2, 10), "rtp.example", "rtp", "Nova-Fase", "nova-fase")
    assert got["other.example/item?id=5"] == (
        dt.date(2021, 1, 15), "other.example", None, "item", "item?id=5")


def test_graph_sizes_and_years(news):
    mentions = topics.keyword_mentions(topics.topic_articles(news, "Saúde"))
    prof = profile.build_profile(mentions)
    sizes3 = {r.keyword: r.size for r in graph.node_size(profile.top_keywords(prof, 3)).collect()}
    assert sizes3["Governo"] == pytest.approx(52.998611, abs=1e-6)
    assert sizes3["governo"] == 50.0 and sizes3["vacina"] == 50.0
    sizes_all = [r.size for r in graph.node_size(profile.top_keywords(prof, 125)).collect()]
    assert sizes_all == [None] * 4
    years = graph.fill_years(prof, profile.keyword_years(profile.keyword_months(mentions)))
    governo = {r.year: r.mentions for r in years.where("keyword = 'Governo'").collect()}
    assert governo == {2020: 3, 2021: 1, 2022: 0, 2023: 4}


def test_tone_classes_at_boundaries(spark):
    from newslens.functions.sentiment import sentiment_class

    values = [-0.75, -0.25, 0.25, 0.75, -1.25, 0.0, 1.5]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r.c for r in df.select(sentiment_class("s").alias("c")).collect()]
    assert got == ["muito negativo", "negativo", "positivo", "muito positivo", "muito negativo", "neutro",
                   "muito positivo"]
