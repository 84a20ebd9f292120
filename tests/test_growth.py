"""Jobs over many articles, files and topics: work is shared out, and results stay the same."""

import pytest
from pyspark.sql import functions as F

from newslens import session
from newslens.operators import profile, topics
from newslens.plans import  corpus, deliveries, model, publishers
from newslens.plans.tables import DELIVERIES, load_news, load_news_finely
from newslens.sources import news as sources


def article(i, names, words):
    link = f"https://arquivo.example/w/x/2020010{i % 9 + 1}000000/https://a.example/{i}"
    return (202001 + i % 3, "Gazeta" if i % 2 else None, i / 8, dict.fromkeys(words, 1 + i % 4), names, link)


@pytest.fixture
def articles(spark):
    """Thirty articles on two topics, made up for the test."""
    rows = [article(i, ["a", "b"][: 1 + i % 2], [f"w{j}" for j in range(i % 7 + 1)] + ["A"]) for i in range(30)]
    return spark.createDataFrame(rows, sources.NEWS_SCHEMA).cache()


@pytest.fixture
def delivered(spark, scratch):
    """A data folder whose four article tables have three files each."""
    for k, name in enumerate(DELIVERIES):
        rows = [article(10 * k + i, ["a"], [f"w{k}{i}{j}" for j in range(6)]) for i in range(6)]
        spark.createDataFrame(rows, sources.NEWS_SCHEMA).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([("A",)], "query string").write.parquet(f"{scratch}/topics.parquet")
    return scratch


def plain(df):
    maps = [F.array_sort(F.map_entries(c)).alias(c) for c in ("by_month", "by_source")]
    return sorted(map(str, df.select(*[c for c in profile.PROFILE_COLUMNS if c[:3] != "by_"], *maps).collect()))


def test_reprints_shuffle_no_words_as_text(articles, monkeypatch):
    kept = []
    monkeypatch.setattr(deliveries, "written", lambda df: kept.append(df) or df.cache())
    deliveries.same_stories(articles)
    assert dict(kept[-3].dtypes)["words"] == "array<bigint>"


@pytest.mark.parametrize(
    "job",
    [
        corpus.keyword_rank,
        corpus.reciprocal_relations,
        publishers.publisher_angles,
    ],
)
def test_spellings_are_normalised_ahead(spark, sf0001, capsys, job):
    job(spark, sf0001).explain()
    assert "translate(" not in capsys.readouterr().out


def test_tables_are_read_in_small_parts_for_sums_of_many_groups(spark, delivered, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 500)
    found = corpus.all_topic_relations(spark, delivered)
    assert found.sparkSession is spark and found.count() == 36
    whole, parts = load_news(spark, delivered), load_news_finely(spark, delivered)
    assert parts.rdd.getNumPartitions() > whole.rdd.getNumPartitions() + 8  # those of the union's empty side


def test_tone_is_learned_from_stored_features_alone(articles, monkeypatch):
    stored = []
    monkeypatch.setattr(model, "checkpointed", lambda df: stored.append(df.columns) or df.cache())
    model.train_tone_model(articles)
    assert stored == [["month", "sentiment", "features"]]
