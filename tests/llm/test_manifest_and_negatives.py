"""The dataset manifest and hard negatives, against plain computations over the same rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm import manifest, negatives

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, place string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def runs(nodes):
    while len(nodes) > 1:
        yield nodes
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    yield nodes


def siblings(levels, at):
    out = []
    for nodes in levels[:-1]:
        first = at // 8 * 8
        out += [n for i, n in enumerate(nodes[first : first + 8], first) if i != at]
        at //= 8
    return out


def test_manifest_equals_a_plain_tree(spark):
    langs = ["en"] * 70 + ["de"] * 9 + [None] * 8 + ["", "zz"]
    rows = [(i * 3, "s" if i % 4 else None, lang, i, None if i % 5 == 0 else f"Text é {i}", "t", "p") for i, lang in enumerate(langs)]
    rows += [rows[3], (None, None, "en", None, None, None, None)]
    found = manifest.merkle_manifest(spark.createDataFrame(rows, DOCS).repartition(5), also={"chars": F.col("n_chars")})
    found = found.withColumns({"back": manifest.folded(F.col("leaf"), F.col("proof")), "hash": manifest.proof_digest(F.col("proof"))}).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[lang] = list(runs([leaf(r) for r in mine]))
    top = list(runs([levels[-1][0] for levels in trees.values()]))
    expected = []
    for at, levels in enumerate(trees.values()):
        for i, node in enumerate(levels[0]):
            expected.append((node, levels[-1][0], top[-1][0], digest(*siblings(levels, i), *siblings(top, at))))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["hash"]) for r in found) == sorted(expected)
    assert all(r["back"] == r["root"] for r in found)
    assert {r["doc_id"]: r["chars"] for r in found if r["doc_id"]} == {r[0]: r[3] for r in rows if r[0]}


@pytest.mark.parametrize("n", [0, 1, 8])
def test_small_manifests(spark, n):
    docs = spark.createDataFrame([(i, None, "x", 1, "", None, None) for i in range(n)], DOCS)
    rows = manifest.merkle_manifest(docs).collect()
    assert len(rows) == n
    if n == 1:
        assert rows[0]["leaf"] == rows[0]["root"] and rows[0]["proof"] == []


def plain_negatives(rows, is_anchor):
    used = [(i, label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, v in used:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other == label) for i, other, w in used if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once", [negatives.ANCHORS, 7])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(negatives, "TREE_PAGES", 5)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 7))
    rows = [(int(i), int(rng.integers(4)), [float(x) for x in centres[i % 6] + rng.normal(size=7) / 3]) for i in range(900)]
    # Many equal vectors, a shorter one, and rows that take no part.
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(400)]
    rows += [(2000, 1, [1.0, 2.0]), (2001, None, rows[1][2]), (2002, 1, None), (2003, 1, [float("nan")] * 7), (2004, 1, [None] * 7)]
    rows += [(2010, 0, [float("inf")] * 7), (2020, 9, rows[5][2])]
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumns({"row": F.lit(1), "id": F.lit(2)})
    monkeypatch.setattr(negatives, "packed", lambda r, page=20, pack=negatives.packed: pack(r, page))
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, anchors_at_once=anchors_at_once)
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 200
    assert negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [float(2**21 + i), float(i), -3.0]) for i in range(20)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i == 0)
