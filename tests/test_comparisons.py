"""Jobs that compare topics, articles and deliveries, against plain searches over the same rows."""

from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from newslens.functions.text import normalize_text
from newslens.operators import topics
from newslens.plans import  deliveries, model, search
from newslens.plans.tables import DELIVERIES, load_news
from newslens.sources.news import NEWS_SCHEMA

norm = lru_cache(None)(normalize_text)


@pytest.fixture(scope="module")
def articles(spark, sf0001):
    return {name: load_news(spark, sf0001, name).collect() for name in DELIVERIES}


def listed(row):
    return {t for t in row["significant_keywords"] or () if t and norm(t) == t}


def month_number(row):
    stamp = row["timestamp"]
    valid = stamp is not None and 100000 <= stamp <= 999999 and 1 <= stamp % 100 <= 12
    return stamp // 100 * 12 + stamp % 100 if valid else None


def plain(rows, columns):
    return Counter(str([(c, sorted(r[c].items()) if isinstance(r[c], dict) else r[c]) for c in columns]) for r in rows)


def test_reprints_equal_comparing_all_pairs(spark, sf0001, articles):
    words = defaultdict(set)
    for rows in articles.values():
        for r in rows:
            found = frozenset(w for w in map(norm, r["keywords"] or ()) if w)
            if r["archive"] is not None and r["timestamp"] is not None and len(found) >= 5:
                words[r["timestamp"]].add((r["archive"], found))
    expected = {}
    for month, found in words.items():
        for (a, x), (b, y) in combinations(sorted(found, key=lambda f: f[0]), 2):
            if a != b and 5 * len(x & y) >= 4 * len(x | y):
                key = (month, a, b)
                expected[key] = max(expected.get(key, 0), len(x & y) / len(x | y))
    rows = deliveries.reprinted_stories(spark, sf0001).collect()
    assert len(rows) == len(expected) > 0
    assert {(r["timestamp"], r["link_a"], r["link_b"]): r["similarity"] for r in rows} == pytest.approx(expected)


def test_tone_is_predicted_better_than_by_the_mean(spark, sf001):
    news = load_news(spark, sf001)
    result = model.train_tone_model(news)
    row = result.metrics.first()
    assert row["rmse"] <= 0.87 * row["baseline_rmse"]
    assert result.scored.where("predicted_sentiment is null").count() == 0
    late = F.col("timestamp") >= 202301
    changed = news.withColumn("sentiment", F.when(late & F.col("sentiment").isNotNull(), 0.5).otherwise(F.col("sentiment")))
    again = model.train_tone_model(changed)
    assert again.regression.coefficients == result.regression.coefficients
    assert model.train_tone_model(news.where("false")).metrics.first()["train_articles"] == 0


def test_graph_details_belong_to_its_nodes(spark, sf0001):
    nodes = {r["keyword"] for r in search.top_related(spark, sf0001).collect()}
    rows = search.topic_graph_details(spark, sf0001).cache()
    for name in ("keyword_sources", "recent_urls", "fill_years"):
        own = getattr(search, name)(spark, sf0001).where(F.col("keyword").isin(*nodes))
        part = rows.where(F.col("detail") == name)
        assert plain(part.collect(), own.columns) == plain(own.collect(), own.columns)
