"""Language-model scores against plain counts over the same texts."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm import scoring


def test_sequences_come_back():
    rng = np.random.default_rng(7)
    for high in (1, 200, 2**20, 2**63):
        for n in (0, 1, 5, 3000):
            values = np.sort(rng.integers(0, high, n, np.uint64))
            assert (scoring.EliasFano(values).values() == values).all()


def tokens_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [" "]


@pytest.mark.parametrize("sizes", [{}, {"SHARE_BYTES": 3000, "CHUNK_BYTES": 1000, "TASK_WORDS": 500, "COMMON": 20}])
def test_scores_equal_plain_counts(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(scoring, name, value)
    rng = np.random.default_rng(8)
    vocabulary = [f"W{i}" for i in range(60)]
    # Each word is mostly followed by the next of the list; a third of all texts are equal.
    texts = []
    for _ in range(200):
        at, words = int(rng.integers(60)), []
        for _ in range(int(rng.integers(1, 40))):
            words.append(vocabulary[at])
            at = (at + 1) % 60 if rng.random() < 0.8 else int(rng.integers(60))
        texts.append(" ".join(words))
    texts += [texts[0]] * 100 + [None, "", " \n", "never seen", "漢字 W1\x0bw2"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, share string, n int").repartition(4)
    learned = [tokens_of(t) for t in texts[:-2]] + [tokens_of(texts[5])]
    found = scoring.score_texts(frame, F.col("doc_id") < len(texts) - 2).collect()
    assert sorted(r["doc_id"] for r in found) == sorted([*range(len(texts)), 5])
    counts = Counter(w for t in learned for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        words = tokens_of(texts[r["doc_id"]])
        base = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    sums = [sum(r[c] for r in found) for c in ("score", "base_score")]
    assert sums[0] > 0.6 * sums[1]


def test_what_follows_a_word_sums_to_one():
    rng = np.random.default_rng(9)
    words = rng.integers(0, 30, 3000)
    hashes = np.sort(rng.integers(0, 2**64, 30, np.uint64))
    keys, n = np.unique(words[:-1] * 30 + words[1:], return_counts=True)
    known = np.bincount(words[1:], minlength=30)
    pairs = {"rare": hashes, "left": keys // 30, "right": keys % 30, "n": n}
    reader = scoring.Reader(scoring.Trie(pairs, 0), known, int(known.sum()), 30)
    left, right = np.divmod(np.arange(900), 30)
    unknown = 10 ** -(reader.trie.others / scoring.STEPS) / (known.sum() + 31)
    assert reader.after(left, right).reshape(30, 30).sum(1) + unknown == pytest.approx(1, abs=2e-3)


def test_nothing_to_score(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    assert scoring.score_texts(frame, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert scoring.score_texts(one, F.lit(False)).first()["train_tokens"] == 0
