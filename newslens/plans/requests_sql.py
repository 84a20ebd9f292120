"""Reference SQL (DuckDB dialect) for the request-log jobs of ``requests``."""

from __future__ import annotations

from newslens.functions.text import norm_sql

REQ = "req AS (SELECT DISTINCT * FROM search_requests)"

SESSION_SUMMARY_SQL = (
    f"WITH {REQ} SELECT session_id, count(*)::BIGINT AS requests, "
    "count(*) FILTER (WHERE route = 'search')::BIGINT AS searches, "
    "count(*) FILTER (WHERE route = 'relation')::BIGINT AS relations, "
    "count(*) FILTER (WHERE route = 'graph')::BIGINT AS graphs, "
    "min(requested_at) AS first_at, max(requested_at) AS last_at, "
    f"count(DISTINCT {norm_sql('argument')}) FILTER (WHERE route = 'search' "
    f"AND {norm_sql('argument')} <> '')::BIGINT AS topics "
    "FROM req WHERE session_id IS NOT NULL GROUP BY session_id"
)
SEARCH_CACHE_HITS_SQL = (
    f"WITH {REQ}, s AS (SELECT request_id, session_id, argument, "
    "lag(request_id) OVER w AS prev_id, lag(argument) OVER w AS prev_arg FROM req WHERE route = 'search' "
    "WINDOW w AS (PARTITION BY session_id ORDER BY requested_at, request_id)) "
    "SELECT request_id, session_id, coalesce(session_id IS NOT NULL AND prev_id IS NOT NULL "
    "AND prev_arg = argument, false) AS cached FROM s"
)
ANSWER_SEARCH_LOG_SQL = (
    "WITH req AS (SELECT DISTINCT * FROM search_requests WHERE route IN ('search', 'relation')), "
    f"s AS (SELECT request_id, session_id, requested_at, {norm_sql('argument')} AS topic FROM req "
    "WHERE route = 'search'), "
    f"r AS (SELECT request_id, session_id, requested_at, {norm_sql('argument')} AS related FROM req "
    "WHERE route = 'relation'), "
    "rt AS (SELECT r.request_id, (SELECT s.topic FROM s WHERE s.session_id = r.session_id "
    "AND s.requested_at <= r.requested_at ORDER BY s.requested_at DESC, s.request_id DESC LIMIT 1) AS topic, "
    "r.related FROM r), "
    "resolved AS (SELECT request_id, 'search' AS route, topic, NULL::VARCHAR AS related FROM s "
    "UNION ALL SELECT request_id, 'relation' AS route, topic, related FROM rt), "
    "listed AS (SELECT unnest(list_distinct(significant_keywords)) AS topic, keywords FROM news), "
    "counts AS (SELECT topic, count(*)::BIGINT AS articles FROM listed WHERE topic <> '' GROUP BY topic), "
    "pairs AS (SELECT DISTINCT topic, related FROM rt WHERE related IS NOT NULL AND topic IS NOT NULL "
    "AND topic <> ''), "
    "tot AS (SELECT topic, keyword, sum(n)::BIGINT AS mentions FROM (SELECT topic, e.key AS keyword, "
    "coalesce(e.value, 0) AS n FROM (SELECT topic, unnest(map_entries(keywords)) AS e FROM listed "
    "WHERE topic IN (SELECT topic FROM pairs))) "
    f"WHERE {norm_sql('keyword')} <> topic GROUP BY topic, keyword), "
    "best AS (SELECT topic, related, keyword, mentions FROM (SELECT t.topic, p.related, t.keyword, t.mentions, "
    "row_number() OVER (PARTITION BY t.topic, p.related ORDER BY t.mentions DESC, t.keyword) AS rn "
    f"FROM tot t JOIN pairs p ON t.topic = p.topic AND {norm_sql('t.keyword')} = p.related) WHERE rn = 1) "
    "SELECT x.request_id, x.route, x.topic, x.related, coalesce(c.articles, 0)::BIGINT AS articles, "
    "CASE WHEN x.route = 'relation' THEN coalesce(c.articles, 0) > 0 AND b.keyword IS NOT NULL END AS found, "
    "CASE WHEN x.route = 'relation' AND coalesce(c.articles, 0) > 0 THEN b.keyword END AS keyword, "
    "CASE WHEN x.route = 'relation' AND coalesce(c.articles, 0) > 0 THEN b.mentions END AS mentions "
    "FROM resolved x LEFT JOIN counts c ON x.topic = c.topic "
    "LEFT JOIN best b ON x.topic = b.topic AND x.related = b.related"
)
