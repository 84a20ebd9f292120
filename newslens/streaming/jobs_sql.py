"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from __future__ import annotations

from newslens.functions.text import norm_sql

LISTED_TOPICS = (
    f"q AS (SELECT DISTINCT {norm_sql('query')} AS topic FROM topics WHERE query IS NOT NULL), "
    "listed AS (SELECT topic, sentiment, keywords FROM (SELECT unnest(list_distinct(significant_keywords)) "
    "AS topic, sentiment, keywords FROM news) WHERE topic IN (SELECT topic FROM q WHERE topic <> ''))"
)
STREAM_TOPIC_COUNTS_SQL = (
    f"WITH {LISTED_TOPICS} SELECT topic, count(*)::BIGINT AS articles FROM listed GROUP BY topic"
)
STREAM_TOPIC_PROFILES_SQL = (
    f"WITH {LISTED_TOPICS} SELECT topic, keyword, sum(n)::BIGINT AS mentions, "
    "CASE WHEN sum(n) > 0 THEN sum(s * n) / sum(n) ELSE 0.0 END AS sentiment, count(*)::BIGINT AS articles "
    "FROM (SELECT topic, e.key AS keyword, coalesce(e.value, 0) AS n, coalesce(sentiment, 0.0) AS s FROM "
    "(SELECT topic, sentiment, unnest(map_entries(keywords)) AS e FROM listed)) "
    f"WHERE {norm_sql('keyword')} <> topic GROUP BY topic, keyword"
)
STREAM_REQUEST_DEDUPE_SQL = "SELECT DISTINCT * FROM search_requests"
STREAM_SEARCH_TRENDS_SQL = (
    "SELECT date_trunc('hour', requested_at) AS window_start, "
    "date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end, topic, count(*)::BIGINT AS requests "
    f"FROM (SELECT DISTINCT request_id, requested_at, {norm_sql('argument')} AS topic FROM search_requests "
    "WHERE route = 'search') WHERE topic <> '' GROUP BY ALL"
)
