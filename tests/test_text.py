"""The keyword normaliser: hand-worked cases, laws, and agreement of both forms."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.functions.text import is_normal_form, normalize_col, normalize_text, with_normal_forms

CASES = [
    ("Saúde", "saude"),
    ("inflação", "inflacao"),
    ("  José   Mourinho ", "jose mourinho"),
    ("COVID-19", "covid 19"),
    ("d'água", "d agua"),
    ("d’água", "dagua"),
    ("a–b", "ab"),
    ("1.º de Maio", "1 o de maio"),
    ("Straße", "strae"),
    ("ﬁm", "fim"),
    ("½", "12"),
    ("a™b", "a b"),
    ("\U0001d41ab", "ab"),
    ("東京", ""),
    ("Saúde", "saude"),
    ("a\tb\nc", "a b c"),
    ("", ""),
]


@pytest.mark.parametrize("raw,expected", CASES)
def test_python_form(raw, expected):
    assert normalize_text(raw) == expected


def test_column_form_matches_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in CASES] + [(None,)], "s string")
    got = [r.n for r in df.select(normalize_col("s").alias("n")).collect()]
    assert got == [e for _, e in CASES] + [None]


@given(st.text(max_size=40))
def test_idempotent(text):
    once = normalize_text(text)
    assert normalize_text(once) == once
    assert once == "" or all(c.isascii() and (c.islower() or c.isdigit() or c == " ") for c in once)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=50, max_size=50))
def test_column_form_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.n for r in df.select(normalize_col("s").alias("n")).collect()]
    assert got == [normalize_text(t) for t in texts]


def test_normal_form_check_agrees_with_norm(spark):
    words = ["saude", "covid 19", "Saude", " saude", "saude ", "a  b", "", "ação", "x1 y2"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.ok for r in df.select(is_normal_form("s").alias("ok")).collect()]
    assert got == [w != "" and normalize_text(w) == w for w in words]


def test_corpus_vocabulary_both_forms(spark, sf0001):
    from pyspark.sql import functions as F

    keys = (
        spark.read.parquet(f"{sf0001}/news.parquet")
        .select(F.explode(F.map_keys("keywords")).alias("k"))
        .distinct()
        .select("k", normalize_col("k").alias("n"))
        .collect()
    )
    assert keys
    assert all(normalize_text(r.k) == r.n for r in keys)


def test_strings_of_an_array_are_folded_together(spark):
    odd = ["Água\nfria", "½ x", "", " \t", "ΣΑΣ", "İI", "K™…", "ﬁn\n", "a\u0085b", "日本 x", "plain"]
    rows = spark.createDataFrame([(odd,), (["plain", "A  b"],), ([],), (None,)], "words array<string>")
    found = [r["forms"] for r in with_normal_forms(rows, "words", "forms").collect()]
    assert found == [[normalize_text(w) for w in odd], ["plain", "a b"], [""], None]
