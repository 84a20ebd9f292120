"""Bad input files, hot keys, samples and estimates."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newslens.functions.text import is_normal_form
from newslens.operators import common, profile, topics
from newslens.plans import analytics
from newslens.plans.tables import load_news
from newslens.sources import news as sources

ROW = (202001, "Gazeta", 0.5, {"a": 2}, ["a"], "https://arquivo.example/w/x/20200105000000/https://a.example/b")


def news_rows(spark, n=1, topic="a"):
    rows = [(*ROW[:4], [topic], f"{ROW[5]}{i}") for i in range(n)]
    return spark.createDataFrame(rows, sources.NEWS_SCHEMA)


@pytest.fixture
def mixed_files(spark):
    """A folder with one good, one mistyped, one overflowing and one non-Parquet file."""
    folder = tempfile.mkdtemp(prefix="newslens-files-")
    good = news_rows(spark, 3)
    counts = F.expr("map('a', 3000000000L)")
    for name, df in {
        "good": good,
        "mistyped": good.withColumn("archive", F.lit(7)),
        "overflow": good.withColumn("keywords", counts),
    }.items():
        df.coalesce(1).write.parquet(f"{folder}/tmp-{name}")
        part = next(Path(f"{folder}/tmp-{name}").glob("part-*.parquet"))
        Path(f"{folder}/in").mkdir(exist_ok=True)
        Path(f"{folder}/in/{name}.parquet").write_bytes(part.read_bytes())
    Path(f"{folder}/in/notes.txt").write_text("made up for the test: no table")
    return folder


def test_normal_form_rejects_line_ends(spark):
    texts = ["saude", "saude\n", "saude\r", "saude publica", "saude ", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in rows.select(is_normal_form("t").alias("ok")).collect()] == [True, False, False, True, False, False]


def test_spread_join_equals_join(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    table = spark.createDataFrame([(0, "x"), (1, "y")], "k bigint, v string")
    for how in ("inner", "left"):
        expected = rows.join(table, "k", how)
        found = common.spread_join(rows, table, ["k"], "id", how)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_newest_links_are_exact_for_a_hot_keyword(spark):
    mentions = topics.keyword_mentions(topics.topic_articles(news_rows(spark, 500), "a"))
    found = profile.newest_urls(mentions, 20).orderBy("position").collect()
    expected = sorted((f"{ROW[5]}{i}" for i in range(500)), reverse=True)[:20]
    assert [r["archive"] for r in found] == expected
    assert [r["position"] for r in found] == list(range(1, 21))


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def sample():
        return sorted(map(str, analytics.topic_article_sample(spark, sf001, fraction=0.2).collect()))

    first = sample()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sample() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    n = topics.topic_articles(load_news(spark, sf001), analytics.EXAMPLE_QUERY).count()
    assert abs(len(first) - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5


def test_quantiles_have_the_right_rank(spark, sf0001):
    articles = analytics._listed_articles(spark, sf0001).where("sentiment is not null")
    tones = articles.select("topic", "sentiment").toPandas().groupby("topic")["sentiment"].apply(list)
    for row in analytics.sentiment_quantiles(spark, sf0001).collect():
        values = tones[row["topic"]]
        assert row["n_scored"] == len(values)
        for share, value in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 1 <= share * len(values) <= up_to + 1


def test_keyword_counts_equal_profiles(spark, sf0001):
    from newslens.functions.text import normalize_text

    related: dict[str, set[str]] = {}
    for row in analytics._listed_articles(spark, sf0001).select("topic", "keywords").collect():
        names = {normalize_text(k) for k in row["keywords"] or {}} - {"", row["topic"]}
        related.setdefault(row["topic"], set()).update(names)
    found = analytics.distinct_keywords_estimate(spark, sf0001).collect()
    assert {r["topic"]: r["keywords"] for r in found} == {t: len(k) for t, k in related.items()}
