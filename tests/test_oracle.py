"""Every query that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from newslens.plans import (
    analytics,
    corpus,
    corpus_sql,
    search,
    search_sql,
)
from newslens.plans.tables import EXAMPLE_QUERY, EXAMPLE_RELATED
from oracle import differences

TOPIC_QUERIES = [
    "keyword_mentions", "exclude_topic", "exclude_topic_exact", "keyword_totals", "keyword_months",
    "keyword_sentiment", "keyword_sources", "keyword_urls", "keyword_span", "keyword_years",
    "word_weights", "top_related", "node_size", "sentiment_classes", "sentiment_percent", "topic_count",
    "source_share", "monthly_volume", "monthly_top_keywords", "monthly_keyword_lists",
    "volume_with_keywords", "fill_months", "topic_timeline", "ranked_list_text", "first_topic_month",
    "find_relation", "supported_keywords", "suggest_keywords", "relation_summary",
    "volume_with_mentions", "relation_timeline", "evidence_candidates", "dedupe_titles",
    "relation_articles", "recent_urls", "fill_years", "topic_graph",
]

CASES = [(name, getattr(search, name), getattr(search_sql, name.upper() + "_SQL")) for name in TOPIC_QUERIES]
CORPUS_QUERIES = [
    "corpus_stats", "normalize_keywords", "parse_months", "month_labels", "parse_archive_urls",
    "url_titles", "publishers", "source_publisher_crosstab", "topic_directory", "all_topic_relations",
    "keyword_spellings", "topic_pairs", "reciprocal_relations", "coverage_cube",
]
PLAIN = [(name, getattr(corpus, name), getattr(corpus_sql, name.upper() + "_SQL")) for name in CORPUS_QUERIES]
PLAIN += [
    ("heavy_related_keywords", analytics.heavy_related_keywords, corpus_sql.HEAVY_RELATED_KEYWORDS_SQL),
]


@pytest.mark.parametrize("name,job,template", CASES, ids=[c[0] for c in CASES])
def test_topic_query_matches_sql(spark, sf0001, name, job, template):
    sql = search_sql.render(template, EXAMPLE_QUERY, EXAMPLE_RELATED)
    assert differences(job(spark, sf0001), sf0001, sql) == []


@pytest.mark.parametrize("name,job,sql", PLAIN, ids=[c[0] for c in PLAIN])
def test_corpus_query_matches_sql(spark, sf0001, name, job, sql):
    assert differences(job(spark, sf0001), sf0001, sql) == []


@pytest.mark.parametrize("query,related", [("  tion ", "zzzz absent"), (None, "x"), ("", "")])
def test_other_arguments_match_sql(spark, data_root, query, related):
    odd = f"{data_root}/odd"
    for name in ["keyword_totals", "topic_count", "relation_summary", "topic_timeline", "monthly_top_keywords"]:
        job = getattr(search, name)
        sql = search_sql.render(getattr(search_sql, name.upper() + "_SQL"), query, related)
        kwargs = {"query": query}
        if name == "relation_summary":
            kwargs["related"] = related
        assert differences(job(spark, odd, **kwargs), odd, sql) == [], name
