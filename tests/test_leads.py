"""Leading topics, against the correlations of all pairs."""

import warnings
from collections import Counter, defaultdict

import numpy as np
import pytest

from newslens.functions.text import normalize_text
from newslens.plans import leads
from newslens.plans.tables import load_news


@pytest.mark.parametrize("block", [leads.BLOCK, 20])
def test_leads_equal_correlating_all_pairs(spark, sf001, block):
    news = load_news(spark, sf001)
    counts = defaultdict(Counter)
    for r in news.select("timestamp", "significant_keywords").collect():
        stamp = r["timestamp"] or 0
        if 199801 <= stamp <= 202412 and 1 <= stamp % 100 <= 12:
            for t in {t for t in r["significant_keywords"] or () if t and normalize_text(t) == t}:
                counts[t][(stamp // 100 - 1998) * 12 + stamp % 100 - 1] += 1
    series = {t: np.diff([c[i] for i in range(324)]) for t, c in counts.items() if len(c) >= 24}
    expected = {}
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for t, y in series.items():
            found = [
                (-round(float(np.corrcoef(y[lag:], x[:-lag])[0, 1]), 6), leader, lag)
                for leader, x in series.items() if leader != t for lag in range(1, 13)
            ]
            expected[t] = min(f for f in found if f[0] == f[0])
    rows = leads.find_leads(news, block=block).collect()
    assert {r["topic"] for r in rows} == expected.keys() and len(rows) > 50
    for r in rows:
        c, leader, lag = expected[r["topic"]]
        assert r["correlation"] == pytest.approx(-c, abs=1.5e-6)
        assert (r["leader"], r["lag"]) == (leader, lag)


def test_no_leads_without_articles(spark, sf0001):
    assert leads.find_leads(load_news(spark, sf0001).where("false")).count() == 0
