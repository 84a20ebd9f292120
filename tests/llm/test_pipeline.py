"""The whole pipeline on small rows and on none."""

import corpus_pipeline
import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(i):
    return " ".join(f"word{i * 31 % 97}x{j * (i + 3) % 101}" for j in range(60))


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, scratch, empty):
    # Made up for the test: good texts, a copy, a passage of the benchmark, too short and missing texts.
    texts = [text(i) for i in range(40)]
    texts += [texts[3], f"{text(77)} {text(50)}", "short", None, ""]
    rows = [] if empty else [(i, t, "en", "abc"[i % 3], 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    items = [] if empty else [(1, text(50))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in found}
    assert kept <= set(range(40)) and (empty or len(kept) > 20)
    assert all(0 <= r["shard"] < 40 for r in found)
