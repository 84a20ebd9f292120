"""Shards of linked documents, against a placement that knows nothing of the links."""

import random

from newslens.llm.sharding import shard_documents

SCHEMA = "doc_id bigint, text string, source string"


def cut(found, links):
    shard = dict(zip(found["doc_id"], found["shard"], strict=True))
    return sum(shard[a] != shard[b] for a, b in links if a in shard and b in shard)


def test_linked_documents_come_together_in_even_shards(spark):
    draw = random.Random(7)
    rows = [(i, f"text {i} " + "x" * draw.randrange(200), "s") for i in range(1200)]
    groups = [range(i, i + 12) for i in range(0, 1200, 12)]
    # Chains inside every group, and one link in ten to any other document.
    links = [(a, a + 1) for g in groups for a in g[:-1]] + [(a, a + 2) for g in groups for a in g[:-2]]
    links += [(draw.randrange(1200), draw.randrange(1200)) for _ in range(len(links) // 10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([*links, (None, 3), (5, 10**9)], "a bigint, b bigint")
    plain, found = shard_documents(docs, 6).toPandas(), shard_documents(docs, 6, asked).toPandas()
    assert sorted(found["doc_id"]) == list(range(1200))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.05 * sizes.min()
    assert cut(found, links) < 0.5 * cut(plain, links)


def test_a_document_linked_to_all_others_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 5 else None, None) for i in range(300)], SCHEMA)
    star = spark.createDataFrame([(0, i) for i in range(300)], "a bigint, b bigint")
    found = shard_documents(docs, 3, star).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 300 and sizes.max() < 1.05 * sizes.min()
    assert len(shard_documents(docs, 3, star.limit(0)).toPandas()) == 300
    assert shard_documents(docs.limit(0), 3, star).count() == 0
