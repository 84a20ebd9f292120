"""Reference SQL (DuckDB dialect) for the corpus-wide jobs of ``corpus`` and ``analytics``.

Views are named after the tables (``news``, ``publisher_stems``). Topic
network results that need iteration (clusters, ranks) have no SQL form here;
their tests compare with a direct computation instead.
"""

from __future__ import annotations

from newslens.functions.text import norm_sql
from newslens.plans.search_sql import (
    VALID_MONTH_SQL,
    capture_date_sql,
    capture_month_sql,
    clean_sql,
    host_sql,
    label_sql,
    month_sql,
    original_url_sql,
    publisher_sql,
    slug_sql,
)

NORMAL_FORM_SQL = "regexp_full_match({x}, '[a-z0-9]+( [a-z0-9]+)*')"

CORPUS_STATS_SQL = (
    "SELECT count(*)::BIGINT AS articles, "
    f"min(CASE WHEN {VALID_MONTH_SQL.format(t='timestamp')} THEN timestamp // 100 END)::INTEGER AS first_year, "
    f"max(CASE WHEN {VALID_MONTH_SQL.format(t='timestamp')} THEN timestamp // 100 END)::INTEGER AS last_year "
    "FROM news"
)
NORMALIZE_KEYWORDS_SQL = (
    f"SELECT keyword, {norm_sql('keyword')} AS normalized FROM "
    "(SELECT DISTINCT unnest(map_keys(keywords)) AS keyword FROM news)"
)
PARSE_MONTHS_SQL = (
    f"SELECT DISTINCT timestamp, {month_sql('timestamp')} AS month FROM news WHERE timestamp IS NOT NULL"
)
MONTH_LABELS_SQL = (
    f"SELECT month, {label_sql('month')} AS label FROM "
    f"(SELECT DISTINCT {month_sql('timestamp')} AS month FROM news) WHERE month IS NOT NULL"
)
ARCHIVES = "(SELECT DISTINCT archive FROM news WHERE archive IS NOT NULL)"
PARSE_ARCHIVE_URLS_SQL = (
    f"SELECT archive, {capture_date_sql('archive')} AS capture_date, "
    f"{capture_month_sql('archive')} AS capture_month, {original_url_sql('archive')} AS original_url, "
    f"{host_sql('archive')} AS host FROM {ARCHIVES}"
)
URL_TITLES_SQL = (
    f"SELECT archive, slug, clean, CASE WHEN contains(clean, '-') THEN lower(clean) ELSE slug END AS title "
    f"FROM (SELECT archive, slug, {clean_sql('slug')} AS clean FROM "
    f"(SELECT archive, {slug_sql('archive')} AS slug FROM {ARCHIVES}))"
)
PUBLISHERS_SQL = (
    f"SELECT host, {publisher_sql('host')} AS publisher FROM "
    f"(SELECT DISTINCT {host_sql('archive')} AS host FROM news) WHERE host IS NOT NULL"
)
SOURCE_PUBLISHER_CROSSTAB_SQL = (
    "SELECT source, publisher, count(*)::BIGINT AS articles FROM "
    f"(SELECT source, {publisher_sql(host_sql('n.archive'))} AS publisher FROM news n) "
    "GROUP BY source, publisher"
)
LISTED = (
    "listed AS (SELECT topic, timestamp, sentiment, keywords FROM "
    "(SELECT unnest(list_distinct(significant_keywords)) AS topic, timestamp, sentiment, keywords FROM news) "
    f"WHERE {NORMAL_FORM_SQL.format(x='topic')})"
)
TOPIC_DIRECTORY_SQL = (
    f"WITH {LISTED} SELECT topic, count(*)::BIGINT AS articles, min({month_sql('timestamp')}) AS first_month, "
    f"max({month_sql('timestamp')}) AS last_month FROM listed GROUP BY topic"
)
RELATIONS = (
    "relations AS (SELECT topic, keyword, sum(n)::BIGINT AS mentions, "
    "CASE WHEN sum(n) > 0 THEN sum(s * n) / sum(n) ELSE 0.0 END AS sentiment, count(*)::BIGINT AS articles "
    "FROM (SELECT topic, e.key AS keyword, coalesce(e.value, 0) AS n, coalesce(sentiment, 0.0) AS s FROM "
    "(SELECT topic, sentiment, unnest(map_entries(keywords)) AS e FROM listed)) "
    f"WHERE {norm_sql('keyword')} <> topic GROUP BY topic, keyword)"
)
ALL_TOPIC_RELATIONS_SQL = f"WITH {LISTED}, {RELATIONS} SELECT * FROM relations"
KEYWORD_SPELLINGS_SQL = (
    "WITH per AS (SELECT keyword, sum(coalesce(n, 0))::BIGINT AS mentions, count(*)::BIGINT AS articles FROM "
    "(SELECT e.key AS keyword, e.value AS n FROM (SELECT unnest(map_entries(keywords)) AS e FROM news)) "
    f"GROUP BY keyword) SELECT {norm_sql('keyword')} AS normalized, keyword, mentions, articles, "
    f"row_number() OVER (PARTITION BY {norm_sql('keyword')} ORDER BY mentions DESC, keyword)::INTEGER AS rank "
    "FROM per"
)
TOPIC_PAIRS_SQL = (
    "WITH rows AS (SELECT row_number() OVER () AS rid, significant_keywords FROM news), "
    "t AS (SELECT DISTINCT rid, topic FROM (SELECT rid, unnest(significant_keywords) AS topic FROM rows) "
    f"WHERE {NORMAL_FORM_SQL.format(x='topic')}) "
    "SELECT a.topic AS topic_a, b.topic AS topic_b, count(*)::BIGINT AS articles "
    "FROM t a JOIN t b ON a.rid = b.rid AND a.topic < b.topic GROUP BY a.topic, b.topic"
)
RECIPROCAL_RELATIONS_SQL = (
    f"WITH {LISTED}, {RELATIONS}, directory AS (SELECT DISTINCT topic FROM listed), "
    f"cand AS (SELECT topic, {norm_sql('keyword')} AS other, keyword, mentions FROM relations), "
    "best AS (SELECT topic, other, mentions FROM (SELECT *, row_number() OVER (PARTITION BY topic, other "
    "ORDER BY mentions DESC, keyword) AS rn FROM cand WHERE other IN (SELECT topic FROM directory)) WHERE rn = 1) "
    "SELECT f.topic AS topic_a, f.other AS topic_b, f.mentions AS mentions_ab, b.mentions AS mentions_ba "
    "FROM best f JOIN best b ON f.topic = b.other AND f.other = b.topic WHERE f.topic < f.other"
)
HEAVY_RELATED_KEYWORDS_SQL = (
    "WITH q AS (SELECT DISTINCT " + norm_sql("query") + " AS topic FROM topics WHERE query IS NOT NULL), "
    "listed AS (SELECT topic, keywords FROM (SELECT unnest(list_distinct(significant_keywords)) AS topic, "
    "keywords FROM news) WHERE topic IN (SELECT topic FROM q WHERE topic <> '')), "
    "tot AS (SELECT topic, keyword, sum(n)::BIGINT AS mentions FROM (SELECT topic, e.key AS keyword, "
    "coalesce(e.value, 0) AS n FROM (SELECT topic, unnest(map_entries(keywords)) AS e FROM listed)) "
    f"WHERE {norm_sql('keyword')} <> topic GROUP BY topic, keyword), "
    "m AS (SELECT topic, sum(mentions) AS total FROM tot GROUP BY topic) "
    "SELECT t.topic, t.keyword, t.mentions FROM tot t JOIN m USING (topic) "
    "WHERE m.total > 0 AND t.mentions >= 0.01 * m.total"
)
COVERAGE_CUBE_SQL = (
    "WITH rows AS (SELECT row_number() OVER () AS rid, source, significant_keywords, CASE WHEN \"timestamp\" BETWEEN 100000 "
    "AND 999999 AND \"timestamp\" % 100 BETWEEN 1 AND 12 THEN \"timestamp\" // 100 END AS year FROM news), "
    "listed AS (SELECT DISTINCT rid, topic, source, year FROM (SELECT rid, source, year, unnest(significant_keywords) AS topic "
    f"FROM rows) WHERE {NORMAL_FORM_SQL.format(x='topic')}) "
    "SELECT topic, source, year, false AS all_topics, grouping(source) = 1 AS all_sources, grouping(year) = 1 AS all_years, "
    "count(*) AS articles FROM listed GROUP BY GROUPING SETS ((topic, source, year), (topic, source), (topic, year), (topic)) "
    "UNION ALL SELECT NULL, source, year, true, grouping(source) = 1, grouping(year) = 1, count(*) FROM rows GROUP BY CUBE (source, year)"
)
