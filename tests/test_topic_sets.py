"""Recurring sets of topics, against all intersections of the articles' topic lists."""

from newslens.functions.text import normalize_text
from newslens.plans import topic_sets
from newslens.plans.tables import load_news
from newslens.plans.topic_sets import frequent_topic_sets, recurring_sets
from newslens.sources.news import NEWS_SCHEMA


def expected_sets(rows, least=3):
    listed = [
        (frozenset(t for t in r["significant_keywords"] or () if t and normalize_text(t) == t), r["timestamp"])
        for r in rows
    ]
    closed = set()
    for topics in {t for t, _ in listed if len(t) >= least}:
        closed |= {both for c in closed if len(both := c & topics) >= least} | {topics}
    found = {}
    for c in closed:
        holding = [stamp for topics, stamp in listed if c <= topics]
        months = {s for s in holding if s and 100000 <= s <= 999999 and 1 <= s % 100 <= 12}
        if len(months) >= 2:
            found[tuple(sorted(c))] = len(holding), len(months)
    return found


def as_dict(frame):
    rows = frame.collect()
    found = {tuple(r["topics"]): (r["articles"], r["months"]) for r in rows}
    assert len(found) == len(rows)
    return found


def articles(spark, *lists):
    return spark.createDataFrame([(month, None, None, None, topics, None) for month, topics in lists], NEWS_SCHEMA)


def test_sets_equal_all_intersections(spark, data_root, sf001):
    expected = expected_sets(load_news(spark, sf001).collect())
    assert expected
    assert as_dict(frequent_topic_sets(spark, sf001)) == expected
    odd = f"{data_root}/odd"
    assert as_dict(frequent_topic_sets(spark, odd)) == expected_sets(load_news(spark, odd).collect())


def test_sets_that_overlap_and_share_topics(spark):
    news = articles(
        spark,
        (202001, ["d", "a", "b", "c", "a"]),
        (202002, ["a", "b", "c", "d"]),
        (202002, ["a", "b", "c", "e"]),
        (202013, ["a", "b", "c", "e", None]),
        (None, ["b", "c", "d", "e", "a"]),
        (202003, ["a", "c", "d", "Raw", "f"]),
        (202003, None),
    )
    found = as_dict(recurring_sets(news))
    assert found == expected_sets(news.collect())
    assert found[("a", "b", "c")] == (5, 2)
    assert found[("a", "c", "d")] == (4, 3)
    assert ("a", "b", "c", "e") not in found


def test_a_long_list_is_one_set(spark):
    long = [f"t{i:02}" for i in range(40)]
    news = articles(spark, (202001, long), (202002, long[::-1]), (202001, long))
    assert as_dict(recurring_sets(news)) == {tuple(long): (3, 2)}
    assert as_dict(recurring_sets(articles(spark, (202001, long)))) == {}
    assert as_dict(recurring_sets(news.limit(0))) == {}


def test_lists_are_followed_only_where_they_reach_a_set(spark, monkeypatch):
    stored, written = [], topic_sets.written
    monkeypatch.setattr(topic_sets, "written", lambda df: stored.append(written(df)) or stored[-1])
    monkeypatch.setattr(topic_sets, "LARGE_SET", 2)
    news = articles(
        spark, (202001, list("abc")), (202002, list("abc")), (202002, list("abd")), (202003, list("bcd")), (202004, list("abcd"))
    )
    assert as_dict(recurring_sets(news)) == expected_sets(news.collect())
    followed = [df for df in stored if "month" in df.columns and df.where("by <> ''").count()]
    # All lists share b; with d alone after it, no list reaches three topics.
    assert {r["by"] for r in followed[0].collect()} == {"a", "c"}
