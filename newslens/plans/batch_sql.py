"""Reference SQL (DuckDB dialect) for the batch timeline job of ``batch``."""

from __future__ import annotations

from newslens.functions.text import norm_sql
from newslens.plans.search_sql import VALID_MONTH_SQL, label_sql, month_sql

TOPIC_TIMELINES_SQL = (
    f"WITH q AS (SELECT DISTINCT query, {norm_sql('query')} AS topic FROM topics WHERE query IS NOT NULL), "
    "qs AS (SELECT * FROM q WHERE topic <> ''), "
    "art AS (SELECT topic, timestamp, keywords, archive FROM (SELECT unnest(list_distinct(significant_keywords)) "
    "AS topic, timestamp, keywords, archive FROM news) WHERE topic IN (SELECT topic FROM qs)), "
    "vol AS (SELECT qs.query, a.timestamp, count(a.archive)::BIGINT AS articles FROM art a "
    "JOIN qs ON a.topic = qs.topic GROUP BY qs.query, a.timestamp), "
    "ent AS (SELECT qs.query, a.timestamp, a.e.key AS keyword, sum(a.e.value) AS raw FROM "
    "(SELECT topic, timestamp, unnest(map_entries(keywords)) AS e FROM art) a JOIN qs ON a.topic = qs.topic "
    "WHERE a.e.key <> qs.query GROUP BY qs.query, a.timestamp, a.e.key), "
    "top5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query, timestamp "
    "ORDER BY raw DESC NULLS LAST, keyword) AS rank FROM ent) WHERE rank <= 5), "
    "lists AS (SELECT query, timestamp, list(keyword ORDER BY rank) AS top_keywords FROM top5 "
    "GROUP BY query, timestamp), "
    "vwk AS (SELECT v.query, v.timestamp, v.articles, l.top_keywords FROM vol v JOIN lists l "
    "ON v.query = l.query AND v.timestamp = l.timestamp WHERE v.timestamp IS NOT NULL), "
    f"valid AS (SELECT query, {month_sql('timestamp')} AS month, articles, top_keywords FROM vwk "
    f"WHERE {VALID_MONTH_SQL.format(t='timestamp')}), "
    "grid AS (SELECT query, g::DATE AS month FROM (SELECT query, min(month) AS lo, max(month) AS hi "
    "FROM valid GROUP BY query), generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g)) "
    "SELECT g.query, g.month, coalesce(v.articles, 0)::BIGINT AS articles, "
    f"{label_sql('g.month')} AS label, "
    "coalesce(array_to_string(list_transform(v.top_keywords, lambda k, i: i::VARCHAR || '. ' || k), '<br>'), '-') "
    "AS top_text FROM grid g LEFT JOIN valid v ON g.query = v.query AND g.month = v.month"
)
