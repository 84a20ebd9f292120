"""Operators on documents, on small rows with nulls, empty texts, ties and repeats."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from newslens.llm import decontamination, language, licenses, lines, mixing, quality, sharding, simhash, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, row string, size string, shard string"

# Made up for the tests: plain words, copies, an unusual letter, a very long text and no text.
LONG = " ".join(f"w{i}" for i in range(30_000))
TEXTS = [
    "one two three four five six seven eight nine ten eleven",
    "one two three four five six seven eight nine ten eleven",
    "ONE two three four five six seven eight nine ten eleven",
    "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda",
    "spam eggs ham spam eggs " * 12,
    "same line here\nother words\nsame line here",
    "",
    None,
    "été 漢字  x",
    LONG,
]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "b", "b", "a", "c", None, "c", "b"]
    rows = [(i, t, None, s, None, "r", "s", "h") for i, (t, s) in enumerate(zip(TEXTS, sources, strict=True))]
    return spark.createDataFrame([*rows, rows[3], (None, None, None, None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_words_match_a_plain_count():
    rng = np.random.default_rng(1)
    for _ in range(200):
        words = [b"%d" % i for i in rng.integers(0, 3, rng.integers(0, 30))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert quality.repeated_words(words) == len(hit)


def test_ledger_and_policies(docs, nothing):
    ledger = quality.quality_ledger(docs).cache()
    rows = by_id(ledger)
    assert ledger.count() == docs.count()
    assert (rows[0]["n_words"], rows[0]["fail_bits"]) == (11, 0)
    assert rows[4]["fail_bits"] == 0b10
    assert (rows[5]["n_dup_lines"], rows[5]["n_lines"]) == (1, 3)
    assert rows[7]["fail_bits"] == rows[None]["fail_bits"] == 1
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {0: 1, 1: 1, 2: 1, 3: 2, 9: 1}
    found = {r["rule"]: r for r in quality.ablation(ledger, quality.BASE).collect()}
    assert (found["few_words"]["rejected"], found["few_words"]["rejected_alone"]) == (5, 5)
    assert found["repeated_windows"]["rejected_alone"] == 1
    assert quality.keep_good(nothing).count() == 0


def test_pieces_match_greedy_search(docs, nothing):
    pieces = [tokens.WORD_START, *"abc", "ab", "abca", "bca", "cab", "▁ab", "▁abcab", "xyz"]
    counter = tokens.PieceCounter(pieces)
    rng = np.random.default_rng(2)
    for _ in range(2000):
        word = tokens.WORD_START + "".join(rng.choice(list("abcxyz漢"), rng.integers(1, 15)))
        at = total = 0
        while at < len(word):
            fits = [p for p in pieces if word.startswith(p, at)]
            total += 1 if fits else len(word[at].encode())
            at += len(max(fits, key=len)) if fits else 1
        assert counter.count(word) == total
    rows = by_id(tokens.token_counts(docs, pieces))
    assert (rows[0]["n_words"], rows[7]["n_tokens"], rows[6]["n_words"]) == (11, 0, 0)
    assert tokens.token_counts(nothing, pieces).count() == 0


def test_mix_reaches_targets(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 7), None, "abc"[i % 10 // 4], None, None, None, None) for i in range(3000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, SCHEMA)).toPandas()
    taken = (plan["copies"] * plan["size"]).groupby(plan["target"]).sum()
    assert abs(taken - taken.index).max() <= 7 * 3
    assert plan["copies"].max() <= 3
    again = mixing.mixing_plan(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).toPandas()
    key = ["doc_id", "copies"]
    assert plan[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()
    mix = mixing.mix(docs)
    assert mix.columns == docs.columns
    assert {r["doc_id"] for r in mix.collect()} <= set(range(10)) - {6, 7}
    assert mixing.mix(nothing).count() == 0


def test_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, source_size bigint")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    # b is full at 30; the other 170 go to a and null by 1 to 3.
    assert targets == {"a": pytest.approx(42.5), "b": 30, None: pytest.approx(127.5)}


def test_shards_are_even_and_keep_copies_together(spark, docs, nothing):
    texts = [f"text {i // 3} " * 5 if i < 300 else f"alone {i} " * (1 + i % 9) for i in range(3000)]
    texts += ["the same large group"] * 2000
    rows = [(i, t, None, "s", None, None, None, None) for i, t in enumerate(texts)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()
    groups = found.sort_values("doc_id").head(300).groupby("text_crc32")["shard"].nunique()
    assert (groups == 1).all()
    slots = found.groupby("shard")["slot"].apply(sorted)
    assert all(s == list(range(len(s))) for s in slots)
    placed = sharding.with_shard(docs, 3)
    assert placed.count() == docs.count()
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert sharding.with_shard(nothing, 3).count() == 0


def test_groups_are_cut_only_where_no_shard_has_room(spark):
    # Of 4 shards of 1,000 texts each, the groups fill 0.9, 0.6 and 1.5.
    sizes = {"a": 900, "b": 600, "c": 1500}
    texts = [f"{name}{'-' * 9}" for name, n in sizes.items() for _ in range(n)]
    texts += [f"{i:010}" for i in range(1000)]
    rows = [(i, t, None, "s", None, None, None, None) for i, t in enumerate(texts)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    assert found["doc_id"].nunique() == 4000
    assert found.groupby("shard")["size"].sum().between(25_900, 26_100).all()
    assert found.groupby("text_crc32")["shard"].nunique().nlargest(3).tolist() == [2, 1, 1]


def test_benchmark_matches_equal_plain_search(spark, docs, nothing):
    rng = np.random.default_rng(3)

    def words(n):
        return " ".join(rng.choice(list("abcde"), n))

    items = [(i, words(n)) for i, n in enumerate([10, 12, 15, 3, 0])] + [(9, None), (None, "zz zz zz")]
    texts = [words(n) for n in rng.integers(0, 400, 30)]
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(rows, SCHEMA)
    found = by_id(decontamination.benchmark_matches(frame, benchmark))
    blocks = by_id(decontamination.benchmark_matches(frame, benchmark, block_bytes=20))
    for i, text in enumerate(texts):
        doc, hit, names, longest = text.split(), set(), set(), 0
        for name, item in items:
            item = (item or "").split()
            size = min(10, len(item))
            for a in range(len(item) - size + 1) if size else ():
                for b in range(len(doc) - size + 1):
                    if doc[b : b + size] == item[a : a + size]:
                        hit |= set(range(b, b + size))
                        names.add(str(name))
                        same = [x == y for x, y in zip(doc[b:], item[a:], strict=False)]
                        longest = max(longest, [*same, False].index(False))
        expected = (len(doc), len(hit), longest, sorted(names))
        starts = [k for k in sorted(hit) if k - 1 not in hit]
        stops = [k + 1 for k in sorted(hit) if k + 1 not in hit]
        for row in (found[i], blocks[i]):
            assert (row["n_words"], row["n_hit"], row["longest"], row["items"]) == expected
            assert [(s["start"], s["stop"]) for s in row["spans"]] == list(zip(starts, stops, strict=True))
    clean = decontamination.without_benchmark(
        docs, spark.createDataFrame([(1, "Seven, eight; NINE")], "item_id bigint, text string")
    )
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 6, 7, 8, 9, None}
    assert decontamination.without_benchmark(docs, benchmark.where("false")).count() == docs.count()
    assert decontamination.without_benchmark(nothing, benchmark).count() == 0


def test_license_notices(spark, nothing):
    filler = " ".join(f"word{i}" for i in range(90))
    notices = [text for _, text in licenses.TEMPLATES]
    texts = [f"{filler} {text.upper()} {filler}" for text in notices] + [filler, None, "", "MIT License."]
    texts.append(" ".join(notices))
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    found = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    names = {(r["doc_id"], r["license"]) for r in found}
    expected = {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)}
    assert names == expected | {(len(texts) - 1, name) for name, _ in licenses.TEMPLATES}
    assert {r["place"] for r in found if r["doc_id"] < len(notices)} == {90}
    assert licenses.license_notices(nothing).count() == 0


def licenses_in(spark, texts):
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    found = licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    return [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(texts))]


def test_license_versions_are_told_apart(spark):
    standard = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version {} of the License, "
        "or (at your option) any later version."
    )
    short = "This work is licensed under the GNU General Public License, version {}."
    texts = [standard.format(2), standard.format(3), short.format(2), short.format(3)]
    texts += [f"{short.format(2)} {short.format(3)}", f"{standard.format(3)} {standard.format(2)}"]
    both = {"GPL-2.0", "GPL-3.0"}
    assert licenses_in(spark, texts) == [{"GPL-2.0"}, {"GPL-3.0"}, {"GPL-2.0"}, {"GPL-3.0"}, both, both]


def test_short_license_notices_are_found(spark):
    wanted = {
        "All rights reserved.": "All-Rights-Reserved",
        "licensed under the MIT License": "MIT",
        "Distributed under the Apache License, Version 2.0": "Apache-2.0",
        "available under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "available under the CC BY-SA 3.0 licence": "CC-BY-SA-3.0",
        "released under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "under the terms of the GNU Lesser General Public License, version 2.1 or later": "LGPL-2.1",
        "covered by the terms of the GNU Affero General Public License v3.0": "AGPL-3.0",
        "free software under the GPLv2": "GPL-2.0",
        "free software under the GNU General Public License": "GPL",
        "distributed under the ISC license": "ISC",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "the terms of the talks, all rights were reserved": None,
    }
    texts = [f"before it {text} after it" for text in wanted] + list(wanted)
    assert licenses_in(spark, texts) == [{name} - {None} for name in wanted.values()] * 2


def test_ordinary_sentences_are_no_notices(spark):
    # Made up for the test: names of licences that mean something else.
    texts = [
        "a village under Apache attack", "Under the EPL rules a club may buy", "written under artistic licence",
        "captured under the Apache flag", "clubs under the MPL umbrella", "sent under cc by the editor",
        "teams under GPL contracts", "under an Apache helicopter", "under the artistic licence of the painter",
        "under the MIT roof", "under a BSD diagnosis", "under the general public eye", "under the creative commons of the town",
        "works under the boost of the state", "a font under the page", "under the public domain of the king",
        "under the terms of the lease", "under the open sky", "under the expat community", "rights reserved for all",
    ]
    assert licenses_in(spark, texts) == [set()] * len(texts)
    clear = ["released under the Apache licence", "licensed under the EPL", "software under the GPL", "under the MPL 2.0"]
    assert licenses_in(spark, clear) == [{"Apache"}, {"EPL"}, {"GPL"}, {"MPL-2.0"}]


def test_texts_without_letters_have_no_language():
    assert not any(len(language.letters_of(t)) for t in ("\u2764\ufe0f 123", "\u0301", "12 \u20e3", "", None))
    assert len(language.letters_of("e\u0301")) == language.ORDER + 3


def test_language_is_learned_from_text(spark, docs, nothing):
    rng = np.random.default_rng(4)
    alphabets = {"xx": "abcde", "yy": "abcfg", "zz": "абвг"}
    rows = [
        (i, " ".join("".join(rng.choice(list(letters), 6)) for _ in range(20)), lang, None, None, None, None, None)
        for i, (lang, letters) in enumerate(list(alphabets.items()) * 60)
    ]
    model = language.fit(spark.createDataFrame(rows[:120], SCHEMA))
    found = by_id(language.identify_language(spark.createDataFrame(rows[120:], SCHEMA), model))
    assert all(found[r[0]]["lang_pred"] == r[2] for r in rows[120:])
    odd = by_id(language.identify_language(docs, model))
    assert odd[7]["lang_pred"] == odd[6]["lang_pred"] == odd[None]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    total = np.exp2(model._log_probabilities(np.array([1, 1, 1, 32], np.uint32))).sum()
    assert total < len(model.langs)
    assert language.identify_language(nothing, model).count() == 0
    with pytest.raises(ValueError, match="no labelled text"):
        language.fit(nothing)


def test_shared_lines_go(spark, docs, nothing):
    texts = [f"Common LINE \nown {i}\n\n common line\t\n{'rare' if i < 9 else 'x'}" for i in range(12)]
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate([*texts, None, ""])]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = by_id(lines.drop_shared_lines(frame))
    assert found[0]["text"] == "own 0\n\nrare" and found[0]["n_dropped"] == 2
    assert found[11]["text"] == "own 11\n\nx"
    assert found[12]["text"] is None and found[12]["n_lines"] == found[13]["n_lines"] == 1
    first = by_id(lines.drop_shared_lines(frame, keep_first=True))
    assert first[0]["n_dropped"] == 0 and first[1]["n_dropped"] == 2
    assert lines.drop_shared_lines(docs).count() == docs.count()
    assert lines.drop_shared_lines(nothing).count() == 0


def test_few_unshared_lines_are_suspected(spark):
    numbered = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat_ws(" ", F.col("id"), i))
    text = F.concat(F.array_join(numbered, "\n"), F.lit("\nshared"))
    frame = spark.range(20_000, numPartitions=8).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("web").alias("source")
    )
    assert lines.filter_bits(frame) == 1 << 24
    suspected = lines.suspected_lines(frame)
    shared = xxhash.xxh3_128_digest(b"shared")
    assert suspected.where(F.col("digest") == shared).count() == 20_000
    assert suspected.where(F.col("digest") != shared).count() < 0.05 * 60 * 20_000


def test_chunks_of_lines_fill_the_same_filter(monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["\n".join(map(str, rng.integers(0, 5_000, 40))) for _ in range(200)]
    held = Counter(key for text in texts for key in set(text.split("\n")))
    batch = pa.RecordBatch.from_pydict({"text": texts})
    bits = 2 * lines.SEGMENT_BITS
    for chunk in (100, 1_000_000):
        monkeypatch.setattr(lines, "CHUNK_LINES", chunk)
        parts = pa.Table.from_batches(lines._fill_filters(1, bits)(iter([batch])))
        merged = pa.Table.from_batches(lines._merge_filters(parts.sort_by("segment").to_batches()))
        twice = np.unpackbits(np.frombuffer(b"".join(merged["twice"].to_pylist()), np.uint8))
        for key, n in held.items():
            places = lines._places([xxhash.xxh3_128_digest(key.encode())], bits)
            assert twice[places].all() or n == 1


def test_fingerprint_is_the_majority_of_hashes():
    words = "The quick brown fox jumps over the lazy dog THE quick brown".split()
    shingles = [" ".join(words[i : i + 3]).lower() for i in range(len(words) - 2)]
    hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))
    assert simhash.fingerprint("\t".join(words)) % 2**64 == bits
    assert simhash.fingerprint("Two Words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_the_components_of_all_pairs(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**64, 12, np.uint64)
    flipped = [c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (8, 2))]
    prints = np.unique(np.array([*centres, *flipped, 0], np.uint64))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")

    def components(pairs):
        parent = {int(p): int(p) for p in prints.view(np.int64)}

        def top(a):
            while parent[a] != a:
                a = parent[a]
            return a

        for a, b in pairs:
            low, high = sorted((top(int(a)), top(int(b))))
            parent[high] = low
        return {p: top(p) for p in parent}

    every = [
        (a.view(np.int64), b.view(np.int64))
        for i, a in enumerate(prints)
        for b in prints[i + 1 :]
        if int(a ^ b).bit_count() <= distance
    ]
    links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(frame, len(prints), distance).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    assert components(links) == components(every)


def test_near_duplicates(docs, nothing):
    rows = by_id(simhash.near_duplicates(docs))
    assert [rows[i]["component_id"] for i in (0, 1, 2, 3, 6, 7, None)] == [0, 0, 0, 3, 6, 6, 6]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 9]
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_hot_keys_attach_like_others(spark, monkeypatch):
    from newslens.llm.common import attach

    rows = spark.range(5000).select((F.col("id") % 50 * F.col("id") % 7).alias("k"), F.col("id").alias("spread"))
    table = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("spread").alias("top")).where("k <> 3")
    found = attach(rows, table, "k", "spread", 5000)
    expected = rows.join(table.drop("n"), "k", "left").select("k", "spread", "top")
    assert found.exceptAll(expected).count() == 0 and found.count() == 5000


def test_sf_queries_hash_what_operators_return(spark, sf0001):
    from newslens.llm import queries

    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in queries.shared_lines(spark, sf0001).collect():
        if not row["n_dropped"]:
            assert row["kept_sha256"] == sha256((docs[row["doc_id"]] or "").encode()).hexdigest()
    if "TOKENIZER_DIR" in os.environ:
        assert queries.token_counts(spark, sf0001).where("n_tokens < n_words").count() == 0


def test_mix_ends_at_the_last_copy_within_the_budget(spark):
    rng = np.random.default_rng(5)
    times = [*rng.random(500), *np.nextafter(0.5, rng.integers(0, 2, 50)), *[0.25] * 50]
    copies = spark.createDataFrame([(1 + i % 5, float(t)) for i, t in enumerate(times)], "size bigint, finish double")
    rows = [tuple(r) for r in copies.collect()]
    for budget in (0, 1, 300, 420, 900, 10_000):
        within = [t for _, t in rows if sum(s for s, u in rows if u <= t) <= budget]
        cut = mixing._cut(copies, budget)
        assert [t for _, t in rows if t <= cut] == within


def test_language_sample_is_bounded(spark):
    # Made up for the test: one language with far more text than the sample takes.
    rows = [(i, f"{'ab' if i % 50 else 'xy'} {i % 7} " * 50, "aa" if i % 50 else "bb") for i in range(5000)]
    rows.append((5000, "", "cc"))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    small, whole = language.fit(frame, 50_000), language.fit(frame)
    assert small.langs == whole.langs == ["aa", "bb"]
    found = language.identify_language(frame, small)
    wrong = found.join(frame, "doc_id").where("lang <> lang_pred")
    assert [r["lang_pred"] for r in wrong.collect()] == ["und"]


def test_every_language_is_learned(spark):
    # Made up for the test: languages of one text each, some far longer than the sample takes.
    rows = [(i, f"{chr(0x4E00 + i)}{chr(0x5E00 + i)} " * (2000 if i % 2 else 5), f"l{i:02}") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    model = language.fit(frame, 1000)
    assert model.langs == [lang for _, _, lang in rows]
    found = by_id(language.identify_language(frame, model))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
