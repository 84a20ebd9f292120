"""Forecasts, period profiles, publisher comparison and delivery checks, against plain searches."""

from collections import Counter, defaultdict
from fractions import Fraction
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from newslens.functions.archive import parse_archive_urls
from newslens.functions.text import normalize_text
from newslens.plans import forecast, periods, publishers, quality
from newslens.plans.tables import DELIVERIES, load_news, load_topics

norm = lru_cache(None)(normalize_text)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def listed(row):
    return {t for t in row["significant_keywords"] or () if t and norm(t) == t}


def month_of(row):
    stamp = row["timestamp"] or 0
    return (stamp // 100, stamp % 100) if 100000 <= stamp <= 999999 and 1 <= stamp % 100 <= 12 else None


def test_forecasts_beat_last_years_numbers(spark, folder):
    counts = Counter()
    for row in load_news(spark, folder).collect():
        counts.update((t, month_of(row)) for t in listed(row) if month_of(row))
    rows = forecast.coverage_forecast(spark, folder).collect()
    known = {t for t, month in counts if month < (2024, 1)}
    assert len(rows) == 24 * len(known) == len({(r["topic"], r["month"]) for r in rows})
    error = usual = expected = actual = 0
    for r in rows:
        assert r["topic"] in known and r["forecast"] >= 0
        if r["month"].year == 2025:
            assert r["articles"] is None
            continue
        n = counts[r["topic"], (2024, r["month"].month)]
        assert r["articles"] == n
        error += (r["forecast"] - n) ** 2
        usual += (counts[r["topic"], (2023, r["month"].month)] - n) ** 2
        expected, actual = expected + r["forecast"], actual + n
    assert error <= 0.7 * usual
    assert actual / 2 <= expected <= 2 * actual


def test_a_steady_topic_stays_steady(spark):
    months = F.explode(F.expr("sequence(date'1900-01-01', date'2025-12-01', interval 1 month)"))
    counts = spark.range(1).select(F.lit("sea").alias("topic"), months.alias("month"), F.lit(3).alias("n"))
    later = counts.withColumn("n", F.when(F.year("month") > 2023, 99).otherwise(3))
    for row in forecast.forecast_year(later, "2024-01-01").collect():
        assert row["forecast"] == pytest.approx(3)
    assert forecast.forecast_year(counts, "1900-01-01").count() == 0


def test_periods_agree_with_their_articles(spark, folder):
    wanted = {norm(r["query"]) for r in load_topics(spark, folder).collect()} - {None, ""}
    by_year = defaultdict(lambda: defaultdict(list))
    for row in load_news(spark, folder).collect():
        if month_of(row):
            for topic in wanted & set(row["significant_keywords"] or ()):
                by_year[topic][month_of(row)[0]].append(row)
    found = {(r["topic"], r["from_year"], r["to_year"]): r for r in periods.any_period_profile(spark, folder).collect()}
    expected = 0
    for topic, years in by_year.items():
        for first in range(1998, 2025):
            held, words, tones = 0, set(), []
            for last in range(first, 2025):
                for row in years.get(last, ()):
                    held += 1
                    words |= {norm(k) for k in row["keywords"] or ()} - {"", topic}
                    tones += [row["sentiment"]] if row["sentiment"] is not None else []
                if not held:
                    continue
                expected += 1
                r = found[topic, first, last]
                assert r["articles"] == held
                assert abs(r["keywords"] - len(words)) <= (0.05 * len(words) if len(words) >= 100 else 0)
                for p in (10, 50, 90):
                    value = r[f"p{p}"]
                    assert (value is None) == (not tones)
                    if tones:
                        assert 100 * sum(t < value for t in tones) <= (p + 1) * len(tones)
                        assert 100 * sum(t <= value for t in tones) >= (p - 1) * len(tones)
    assert len(found) == expected > 100


def test_publishers_are_compared_with_all_others(spark, folder):
    groups = defaultdict(lambda: defaultdict(list))
    articles = load_news(spark, folder).withColumn("entries", F.map_entries("keywords"))
    for row in articles.drop("keywords").collect():
        for topic in listed(row):
            groups[topic][row["source"]].append(row)

    def mentions(topic, rows):
        found = Counter()
        for row in rows:
            for key, n in row["entries"] or ():
                if norm(key) not in ("", topic):
                    found[norm(key)] += n or 0
        return found

    def tone(rows):
        return sum(r["sentiment"] or 0.0 for r in rows) / len(rows) if rows else None

    rows = publishers.publisher_angles(spark, folder).collect()
    assert len(rows) == sum(s is not None for sources in groups.values() for s in sources)
    for r in rows:
        own = groups[r["topic"]][r["source"]]
        others = [x for s, xs in groups[r["topic"]].items() if s != r["source"] for x in xs]
        assert r["articles"] == len(own)
        assert r["tone"] == pytest.approx(tone(own), abs=1e-12)
        assert r["others_tone"] == (pytest.approx(tone(others), abs=1e-12) if others else None)
        a, b = mentions(r["topic"], own), mentions(r["topic"], others)
        n_a, n_b = sum(a.values()), sum(b.values())
        excess = [
            (-(Fraction(n, n_a) if n_a > 0 else 0) + (Fraction(b[w], n_b) if n_b > 0 else 0), w)
            for w, n in a.items() if n > 0
        ]
        best = min((e for e in excess if e[0] < 0), default=(0, None))
        assert r["keyword"] == best[1]


def test_deliveries_are_checked(spark, folder):
    seen, faults, sizes = set(), Counter(), []
    for i, name in enumerate(DELIVERIES):
        table = parse_archive_urls(load_news(spark, folder, name)).withColumn("keywords", F.map_entries("keywords"))
        rows = table.collect()
        sizes.append(len(rows))
        for r in rows:
            words = None if r["keywords"] is None else tuple(sorted(map(tuple, r["keywords"]), key=str))
            key = str((r["timestamp"], r["source"], r["sentiment"], words, r["significant_keywords"], r["archive"]))
            faults[i, "month"] += month_of(r) is None
            faults[i, "link"] += r["capture_date"] is None or r["host"] is None
            faults[i, "tone"] += r["sentiment"] is None or not -1 <= r["sentiment"] <= 1
            faults[i, "keywords"] += not words
            faults[i, "topics"] += not listed(r)
            faults[i, "repeat"] += key in seen
            seen.add(key)
    found = {(r["delivery"], r["fault"]): r for r in quality.delivery_quality(spark, folder).collect()}
    assert found.keys() == {(i, fault) for i, fault in faults if i}
    for (i, fault), r in found.items():
        assert r["articles"] == faults[i, fault]
        assert r["share"] == pytest.approx(faults[i, fault] / sizes[i])
        assert r["usual"] == pytest.approx(faults[0, fault] / sizes[0])


def test_an_empty_delivery_has_no_shares(spark, folder, scratch):
    news = load_news(spark, folder)
    rows = quality.check_deliveries(news.where("false"), [news.where("false")], scratch + "/faults").collect()
    assert len(rows) == 6
    assert {(r["articles"], r["share"], r["usual"]) for r in rows} == {(0, None, None)}
