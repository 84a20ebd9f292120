"""Reference SQL (DuckDB dialect) for the single-topic jobs of ``search``.

Each constant states in plain SQL what the job of the same name returns,
over views named after the tables (``news``, ``publisher_stems``). They are
templates: ``$topic`` is the normalised query, ``$query`` the query as typed
and ``$related`` the normalised related keyword, each as a SQL literal (see
``render``). The normalising expression is DuckDB's closest equivalent of
``norm`` (``functions.text.NORM_SQL``), which agrees with it on the corpus
vocabulary.
"""

from __future__ import annotations

from string import Template

from newslens.functions.text import normalize_text, norm_sql, sql_literal


def render(template: str, query: str | None = None, related: str | None = None) -> str:
    """Fill a template with SQL literals for ``query`` and ``related``."""
    return Template(template).substitute(
        topic=sql_literal(normalize_text(query)),
        query=sql_literal(query),
        related=sql_literal(normalize_text(related)),
    )


MONTH_NAMES_SQL = (
    "['janeiro','fevereiro','março','abril','maio','junho','julho','agosto',"
    "'setembro','outubro','novembro','dezembro']"
)

VALID_MONTH_SQL = "({t} BETWEEN 100000 AND 999999 AND {t} % 100 BETWEEN 1 AND 12)"


def month_sql(t: str) -> str:
    return f"CASE WHEN {VALID_MONTH_SQL.format(t=t)} THEN make_date({t} // 100, {t} % 100, 1) END"


def label_sql(d: str) -> str:
    return f"(list_extract({MONTH_NAMES_SQL}, month({d})) || ' de ' || lpad(year({d})::VARCHAR, 4, '0'))"


def capture_month_sql(a: str) -> str:
    stamp = f"substr(string_split({a}, '/')[6], 1, 6)"
    return (
        f"CASE WHEN regexp_full_match({stamp}, '[0-9]{{6}}') "
        f"THEN substr({stamp}, 1, 4) || '/' || substr({stamp}, 5, 2) END"
    )


def capture_date_sql(a: str) -> str:
    stamp = f"substr(string_split({a}, '/')[6], 1, 8)"
    return (
        f"CASE WHEN regexp_full_match({stamp}, '[0-9]{{8}}') "
        f"THEN try_strptime({stamp}, '%Y%m%d')::DATE END"
    )


def original_url_sql(a: str) -> str:
    parts = f"string_split({a}, '/')"
    return f"CASE WHEN len({parts}) > 6 THEN array_to_string({parts}[7:], '/') END"


def host_sql(a: str) -> str:
    return f"replace(string_split({a}, '/')[9], 'www.', '')"


def slug_sql(a: str) -> str:
    parts = f"string_split({a}, '/')"
    return f"(CASE WHEN {parts}[-1] = '' THEN {parts}[-2] ELSE {parts}[-1] END)"


def clean_sql(slug: str) -> str:
    return (
        f"regexp_replace(split_part(split_part({slug}, '?', 1), '_', 1), "
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2}-', '')"
    )


def publisher_sql(host: str) -> str:
    return (
        f"(SELECT s.stem FROM publisher_stems s WHERE s.stem IS NOT NULL "
        f"AND contains({host}, s.stem) ORDER BY s.position LIMIT 1)"
    )


TA = (
    "ta AS (SELECT $topic AS topic, timestamp, source, sentiment, keywords, archive "
    "FROM news WHERE list_contains(significant_keywords, $topic) AND $topic <> '')"
)
MENTIONS = (
    "mentions AS (SELECT topic, e.key AS keyword, coalesce(e.value, 0)::BIGINT AS n, timestamp, "
    "source, coalesce(sentiment, 0.0) AS sentiment, archive FROM "
    "(SELECT topic, timestamp, source, sentiment, archive, unnest(map_entries(keywords)) AS e FROM ta))"
)
RELATED = f"related AS (SELECT * FROM mentions WHERE {norm_sql('keyword')} <> topic)"
TOTALS = (
    "totals AS (SELECT topic, keyword, sum(n)::BIGINT AS mentions, "
    "CASE WHEN sum(n) > 0 THEN sum(sentiment * n) / sum(n) ELSE 0.0 END AS sentiment, "
    "min(archive) AS amin, max(archive) AS amax FROM related GROUP BY topic, keyword)"
)
SCALAR = (
    "scalar AS (SELECT topic, keyword, mentions, sentiment, "
    f"{capture_month_sql('amin')} AS first_seen, {capture_month_sql('amax')} AS last_seen FROM totals)"
)
BASE = f"WITH {TA}, {MENTIONS}, {RELATED}, {TOTALS}, {SCALAR}"

KEYWORD_MENTIONS_SQL = f"WITH {TA}, {MENTIONS} SELECT * FROM mentions"
EXCLUDE_TOPIC_SQL = f"WITH {TA}, {MENTIONS}, {RELATED} SELECT * FROM related"
EXCLUDE_TOPIC_EXACT_SQL = (
    f"WITH {TA}, {MENTIONS} SELECT * FROM mentions WHERE $query IS NULL OR keyword <> $query"
)
KEYWORD_TOTALS_SQL = f"{BASE} SELECT topic, keyword, mentions FROM totals"
KEYWORD_SENTIMENT_SQL = f"{BASE} SELECT topic, keyword, sentiment FROM totals"
KEYWORD_SPAN_SQL = f"{BASE} SELECT topic, keyword, first_seen, last_seen FROM scalar"
KEYWORD_MONTHS_SQL = (
    f"WITH {TA}, {MENTIONS}, {RELATED} SELECT topic, keyword, timestamp, sum(n)::BIGINT AS mentions "
    "FROM related GROUP BY topic, keyword, timestamp"
)
KEYWORD_YEARS_SQL = (
    f"WITH {TA}, {MENTIONS}, {RELATED} SELECT topic, keyword, (timestamp // 100)::INTEGER AS year, "
    "sum(n)::BIGINT AS mentions FROM related WHERE timestamp IS NOT NULL GROUP BY topic, keyword, year"
)
KEYWORD_SOURCES_SQL = (
    f"WITH {TA}, {MENTIONS}, {RELATED}, per AS (SELECT topic, keyword, source, count(*)::BIGINT AS articles "
    "FROM related GROUP BY topic, keyword, source) SELECT topic, keyword, source, articles, "
    "articles / sum(articles) OVER (PARTITION BY topic, keyword) AS share FROM per"
)
KEYWORD_URLS_SQL = (
    f"{BASE} SELECT t.topic, t.keyword, coalesce((SELECT list(r.archive ORDER BY r.archive DESC) "
    "FROM related r WHERE r.keyword = t.keyword AND r.archive IS NOT NULL), []) AS urls FROM totals t"
)
WORD_WEIGHTS_SQL = (
    f"{BASE} SELECT keyword, mentions FROM totals ORDER BY mentions DESC, keyword LIMIT 5000"
)
TOP_RELATED_SQL = (
    f"{BASE}, ranked AS (SELECT *, row_number() OVER (ORDER BY mentions DESC, keyword) AS rank FROM scalar) "
    "SELECT topic, rank::INTEGER AS rank, keyword, mentions, sentiment, first_seen, last_seen "
    "FROM ranked WHERE rank <= 125"
)
NODE_SIZE_SQL = (
    f"{BASE}, top AS (SELECT keyword, mentions FROM totals ORDER BY mentions DESC, keyword LIMIT 125), "
    "m AS (SELECT min(mentions) AS m FROM top) SELECT keyword, mentions, "
    "CASE WHEN m > 0 THEN power(3 * ln(mentions / m), 1.5) + 50 END AS size FROM top, m"
)
SENTIMENT_CLASS_SQL_EXPR = (
    "CASE WHEN sentiment <= -0.75 THEN 'muito negativo' WHEN sentiment <= -0.25 THEN 'negativo' "
    "WHEN sentiment < 0.25 THEN 'neutro' WHEN sentiment < 0.75 THEN 'positivo' "
    "WHEN sentiment IS NOT NULL THEN 'muito positivo' END"
)
SENTIMENT_CLASSES_SQL = (
    f"{BASE} SELECT keyword, sentiment, {SENTIMENT_CLASS_SQL_EXPR} AS sentiment_class FROM totals"
)
SENTIMENT_PERCENT_SQL = (
    f"{BASE} SELECT keyword, sentiment, (sentiment + 1) / 2 * 100 AS sentiment_pct FROM totals"
)
TOPIC_COUNT_SQL = (
    f"WITH {TA} SELECT $topic AS topic, count(*)::BIGINT AS articles, count(*) > 0 AS has_results FROM ta"
)
SOURCE_SHARE_SQL = (
    f"WITH {TA}, per AS (SELECT topic, source, count(*)::BIGINT AS articles FROM ta GROUP BY topic, source) "
    "SELECT topic, source, articles, articles / sum(articles) OVER () AS share FROM per"
)
MONTHLY_VOLUME_SQL = (
    f"WITH {TA} SELECT topic, timestamp, count(archive)::BIGINT AS articles FROM ta GROUP BY topic, timestamp"
)
TOP5 = (
    "top5 AS (SELECT timestamp, keyword, coalesce(raw, 0)::BIGINT AS mentions, rank FROM ("
    "SELECT timestamp, keyword, raw, row_number() OVER (PARTITION BY timestamp "
    "ORDER BY raw DESC NULLS LAST, keyword) AS rank FROM (SELECT timestamp, e.key AS keyword, "
    "sum(e.value) AS raw FROM (SELECT timestamp, unnest(map_entries(keywords)) AS e FROM ta) "
    "WHERE $query IS NULL OR e.key <> $query GROUP BY timestamp, e.key)) WHERE rank <= 5)"
)
LISTS = "lists AS (SELECT timestamp, list(keyword ORDER BY rank) AS top_keywords FROM top5 GROUP BY timestamp)"
VOLUME = "volume AS (SELECT timestamp, count(archive)::BIGINT AS articles FROM ta GROUP BY timestamp)"
VWK = (
    "vwk AS (SELECT v.timestamp, v.articles, l.top_keywords FROM volume v JOIN lists l "
    "ON v.timestamp = l.timestamp WHERE v.timestamp IS NOT NULL)"
)
TIMELINE = (
    "valid AS (SELECT " + month_sql("timestamp") + " AS month, articles, top_keywords FROM vwk "
    "WHERE " + VALID_MONTH_SQL.format(t="timestamp") + "), "
    "grid AS (SELECT g::DATE AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM valid), "
    "generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g) WHERE lo IS NOT NULL), "
    "timeline AS (SELECT g.month, coalesce(v.articles, 0)::BIGINT AS articles, "
    + label_sql("g.month") + " AS label, "
    "coalesce(array_to_string(list_transform(v.top_keywords, lambda k, i: i::VARCHAR || '. ' || k), '<br>'), '-') "
    "AS top_text FROM grid g LEFT JOIN valid v ON g.month = v.month)"
)
TIMELINE_BASE = f"WITH {TA}, {TOP5}, {LISTS}, {VOLUME}, {VWK}, {TIMELINE}"

MONTHLY_TOP_KEYWORDS_SQL = (
    f"WITH {TA}, {TOP5} SELECT timestamp, rank::INTEGER AS rank, keyword, mentions FROM top5"
)
MONTHLY_KEYWORD_LISTS_SQL = f"WITH {TA}, {TOP5}, {LISTS} SELECT * FROM lists"
VOLUME_WITH_KEYWORDS_SQL = f"WITH {TA}, {TOP5}, {LISTS}, {VOLUME}, {VWK} SELECT * FROM vwk"
TOPIC_TIMELINE_SQL = f"{TIMELINE_BASE} SELECT month, articles, label, top_text FROM timeline"
RANKED_LIST_TEXT_SQL = f"{TIMELINE_BASE} SELECT month, top_text FROM timeline"
FIRST_TOPIC_MONTH_SQL = (
    f"{TIMELINE_BASE} SELECT month, label FROM timeline ORDER BY month LIMIT 1"
)
FILL_MONTHS_SQL = (
    f"WITH {TA}, {VOLUME}, valid AS (SELECT " + month_sql("timestamp") + " AS month, articles FROM volume "
    "WHERE " + VALID_MONTH_SQL.format(t="timestamp") + "), "
    "grid AS (SELECT g::DATE AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM valid), "
    "generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g) WHERE lo IS NOT NULL) "
    "SELECT $topic AS topic, g.month, coalesce(v.articles, 0)::BIGINT AS articles "
    "FROM grid g LEFT JOIN valid v ON g.month = v.month"
)
FOUND = (
    "found AS (SELECT * FROM scalar WHERE " + norm_sql("keyword") + " = $related "
    "ORDER BY mentions DESC, keyword LIMIT 1)"
)
FIND_RELATION_SQL = f"{BASE}, {FOUND} SELECT * FROM found"
SUPPORTED_KEYWORDS_SQL = f"{BASE} SELECT topic, keyword, mentions FROM totals WHERE mentions >= 3"
SUGGEST_KEYWORDS_SQL = (
    f"{BASE} SELECT row_number() OVER (ORDER BY md5('42:' || keyword), keyword)::INTEGER AS position, "
    "keyword FROM totals WHERE mentions >= 3 ORDER BY md5('42:' || keyword), keyword LIMIT 5"
)
RELATION_SUMMARY_SQL = (
    f"{BASE}, {FOUND} SELECT count(f.keyword) > 0 AS found, any_value(f.keyword) AS keyword, "
    "any_value(f.mentions) AS mentions, any_value(f.sentiment) AS sentiment, "
    "(any_value(f.sentiment) + 1) / 2 * 100 AS sentiment_pct FROM (SELECT 1) one LEFT JOIN found f ON true"
)
FOUND_MONTHS = (
    "fm AS (SELECT r.timestamp, sum(r.n)::BIGINT AS mentions FROM related r JOIN found f "
    "ON r.keyword = f.keyword WHERE r.timestamp IS NOT NULL GROUP BY r.timestamp)"
)
VWM = (
    "vwm AS (SELECT v.timestamp, v.articles, coalesce(fm.mentions, 0)::BIGINT AS mentions "
    "FROM volume v LEFT JOIN fm ON v.timestamp = fm.timestamp "
    "WHERE v.timestamp IS NOT NULL AND EXISTS (SELECT 1 FROM found))"
)
VOLUME_WITH_MENTIONS_SQL = f"{BASE}, {FOUND}, {VOLUME}, {FOUND_MONTHS}, {VWM} SELECT * FROM vwm"
RELATION_TIMELINE_SQL = (
    f"{BASE}, {FOUND}, {VOLUME}, {FOUND_MONTHS}, {VWM}, valid AS (SELECT "
    + month_sql("timestamp") + " AS month, articles, mentions FROM vwm WHERE "
    + VALID_MONTH_SQL.format(t="timestamp") + "), "
    "grid AS (SELECT g::DATE AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM valid), "
    "generate_series(lo, hi, INTERVAL 1 MONTH) AS s(g) WHERE lo IS NOT NULL) "
    "SELECT g.month, coalesce(v.articles, 0)::BIGINT AS articles, coalesce(v.mentions, 0)::BIGINT AS mentions "
    "FROM grid g LEFT JOIN valid v ON g.month = v.month"
)
CANDIDATES = (
    "cand AS (SELECT position::INTEGER AS position, archive, " + capture_date_sql("archive") + " AS capture_date "
    "FROM (SELECT r.archive, row_number() OVER (ORDER BY r.archive DESC) AS position FROM related r "
    "JOIN found f ON r.keyword = f.keyword WHERE r.archive IS NOT NULL) WHERE position <= 30)"
)
TITLED = (
    "titled AS (SELECT position, archive, capture_date, " + clean_sql(slug_sql("archive")) + " AS clean, "
    "CASE WHEN contains(" + clean_sql(slug_sql("archive")) + ", '-') THEN lower("
    + clean_sql(slug_sql("archive")) + ") ELSE " + slug_sql("archive") + " END AS title FROM cand)"
)
KEPT = (
    "kept AS (SELECT * FROM titled t WHERE NOT EXISTS (SELECT 1 FROM titled e "
    "WHERE e.position < t.position AND e.title = t.clean))"
)
EVIDENCE_CANDIDATES_SQL = (
    f"{BASE}, {FOUND}, {CANDIDATES} SELECT position, archive, capture_date, row_number() OVER "
    "(ORDER BY capture_date DESC NULLS LAST, position)::INTEGER AS shown FROM cand"
)
DEDUPE_TITLES_SQL = f"{BASE}, {FOUND}, {CANDIDATES}, {TITLED}, {KEPT} SELECT position, archive, clean, title FROM kept"
RELATION_ARTICLES_SQL = (
    f"{BASE}, {FOUND}, {CANDIDATES}, {TITLED}, {KEPT}, hosted AS (SELECT *, "
    + host_sql("archive") + " AS host FROM kept) SELECT position, row_number() OVER "
    "(ORDER BY capture_date DESC NULLS LAST, position)::INTEGER AS shown, capture_date, title, host, "
    + publisher_sql("host") + " AS publisher, archive FROM hosted"
)
RECENT_URLS_SQL = (
    f"{BASE} SELECT keyword, position::INTEGER AS position, archive, "
    + capture_month_sql("archive") + " AS capture_month, " + original_url_sql("archive") + " AS original_url "
    "FROM (SELECT keyword, archive, row_number() OVER (PARTITION BY keyword ORDER BY archive DESC) AS position "
    "FROM related WHERE archive IS NOT NULL) WHERE position <= 2500"
)
FILL_YEARS_SQL = (
    f"{BASE}, years AS (SELECT keyword, (timestamp // 100)::INTEGER AS year, sum(n)::BIGINT AS mentions "
    "FROM related WHERE timestamp IS NOT NULL GROUP BY keyword, year), "
    "bounds AS (SELECT s.keyword, least(min(y.year), substr(any_value(s.first_seen), 1, 4)::INTEGER, "
    "substr(any_value(s.last_seen), 1, 4)::INTEGER) AS lo, greatest(max(y.year), "
    "substr(any_value(s.first_seen), 1, 4)::INTEGER, substr(any_value(s.last_seen), 1, 4)::INTEGER) AS hi "
    "FROM scalar s LEFT JOIN years y ON s.keyword = y.keyword GROUP BY s.keyword) "
    "SELECT b.keyword, g.year::INTEGER AS year, coalesce(y.mentions, 0)::BIGINT AS mentions FROM bounds b, "
    "generate_series(b.lo, b.hi) AS g(year) LEFT JOIN years y ON y.keyword = b.keyword AND y.year = g.year "
    "WHERE b.lo IS NOT NULL"
)
TOPIC_GRAPH_SQL = (
    f"{BASE}, top AS (SELECT * FROM scalar ORDER BY mentions DESC, keyword LIMIT 125), "
    "m AS (SELECT min(mentions) AS m FROM top) SELECT topic, keyword, mentions, sentiment, "
    + SENTIMENT_CLASS_SQL_EXPR + " AS sentiment_class, "
    "CASE WHEN m > 0 THEN power(3 * ln(mentions / m), 1.5) + 50 END AS size, first_seen, last_seen FROM top, m"
)
TOPIC_SEARCH_SQL = (
    f"WITH {TA} SELECT $query AS query, $topic AS topic, count(*)::BIGINT AS articles, "
    "count(*) > 0 AS has_results FROM ta"
)
# The topic asked about or, in a corpus without it, the most covered one.
COVERED_TOPIC = (
    "(SELECT t FROM (SELECT unnest(list_distinct(significant_keywords)) AS t FROM news) "
    "WHERE regexp_full_match(t, '[a-z0-9]+( [a-z0-9]+)*') GROUP BY t ORDER BY t = $topic DESC, count(*) DESC, t LIMIT 1)"
)
RELATION_DRILLDOWN_SQL = RELATION_SUMMARY_SQL.replace("$topic", COVERED_TOPIC)
