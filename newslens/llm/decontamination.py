"""Benchmark decontamination: verbatim benchmark passages in training texts.

Texts are searched in shards. A shard has a suffix array: the places from which
benchmark words could be continued, sorted by the ten words that follow. Every
suffix of every benchmark item is looked up in it by binary search. That gives
all places where ten of an item's words stand in a row, and neighbouring places
join to the longest match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from newslens.llm.common import stored

WINDOW = 10
SHARD_WORDS = 1_000_000
# Benchmark text in one broadcast index; a larger benchmark is searched block by block.
BLOCK_BYTES = 8 << 20

# Bytes to words: A-Z in lower case, other ASCII than letters and digits to blanks.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

SPAN = StructType([StructField("start", LongType()), StructField("stop", LongType())])
MATCH = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("longest", LongType()),
        StructField("spans", ArrayType(SPAN)),
        StructField("items", ArrayType(StringType())),
    ]
)
ARROW_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
ARROW_MATCH = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_hit", "longest")]
    + [("spans", pa.list_(ARROW_SPAN)), ("items", pa.list_(pa.string()))]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


def _as_key(ids: np.ndarray) -> np.ndarray:
    """Rows of ten word numbers as byte strings that sort like them."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BenchmarkSuffixes:
    """All benchmark suffixes, cut to ten words; a shorter item is one window of its length."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.names: list[str | None] = []
        texts = []
        for name, text in items:
            words = words_of(text)
            numbers = (self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            # The blanks behind an item keep windows from running into the next one.
            texts.append(np.zeros(len(words) + WINDOW, np.int32))
            texts[-1][: len(words)] = np.fromiter(numbers, np.int32, len(words))
            self.names.append(name)
        sizes = np.array([len(t) - WINDOW for t in texts], np.int64)
        begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
        ids = np.concatenate([*texts, np.zeros(WINDOW, np.int32)])
        pairs = (ids[:-1].astype(np.int64) << 32) + ids[1:]
        self.pairs = np.unique(pairs[(ids[:-1] > 0) & (ids[1:] > 0)])

        n_windows = np.where(sizes > 0, np.maximum(sizes - WINDOW, 0) + 1, 0)
        item = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
        at = _ranges(np.zeros(len(texts), np.int64), n_windows).astype(np.int32)
        keys = _as_key(sliding_window_view(ids, WINDOW)[begins[item] + at])
        order = np.argsort(keys, kind="stable")
        keys, self.place_item, self.place_at = keys[order], item[order], at[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        self.first_place = np.flatnonzero(new)
        self.n_places = np.diff(np.append(self.first_place, len(keys)))
        self.windows = keys[new]
        self.lengths = np.minimum(sizes[self.place_item[self.first_place]], WINDOW)
        # A shorter window stands for all suffixes that begin with it.
        self.short = np.flatnonzero(self.lengths < WINDOW)
        first = begins[self.place_item[self.first_place[self.short]]]
        last = sliding_window_view(ids, WINDOW)[first].astype(np.uint32)
        self.short_ends = _as_key(np.where(last > 0, last, np.uint32(2**32 - 1)))

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        """Where the shortest window could start: its word pairs all occur in the benchmark."""
        need = int(self.lengths.min()) - 1
        if not need:
            return np.flatnonzero(ids)
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pair = (ids[known].astype(np.int64) << 32) + ids[known + 1]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = np.zeros(len(ids) + need, np.int64)
        good[known[self.pairs[found] == pair]] = 1
        run = np.concatenate([[0], np.cumsum(good)])
        return np.flatnonzero(run[need : need + len(ids)] - run[: len(ids)] == need)

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place in the shard where a window occurs, and which window."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(ids):
            return none, none
        starts = self._starts(ids)
        padded = np.concatenate([ids, np.zeros(WINDOW, ids.dtype)])
        keys = _as_key(padded[starts[:, None] + np.arange(WINDOW)])
        order = np.argsort(keys, kind="stable")
        suffixes, starts = keys[order], starts[order]
        first = np.searchsorted(suffixes, self.windows, "left")
        stop = np.searchsorted(suffixes, self.windows, "right")
        stop[self.short] = np.searchsorted(suffixes, self.short_ends, "right")
        count = stop - first
        return starts[_ranges(first, count)], np.repeat(np.arange(len(count)), count)

    def search(self, texts: list[list[int]]) -> list[dict]:
        """Matches of each text, which is given as word numbers with 0 for other words."""
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        begins = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()), np.int32)
        for begin, text in zip(begins, texts, strict=True):
            ids[begin : begin + len(text)] = text
        at, window = self.occurrences(ids)
        edges = np.zeros(len(ids) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + self.lengths[window], -1)
        covered = np.cumsum(edges[:-1]) > 0
        # One row for each place of the window in an item; on the same diagonal of the same
        # item, neighbouring starts belong to one longer match.
        n = self.n_places[window]
        place = _ranges(self.first_place[window], n)
        start, item = np.repeat(at, n), self.place_item[place]
        diagonal, length = start - self.place_at[place], np.repeat(self.lengths[window], n)
        order = np.lexsort((start, diagonal, item))
        start, item, diagonal, length = (x[order] for x in (start, item, diagonal, length))
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(start) != 1) | (np.diff(item) != 0) | (np.diff(diagonal) != 0)
        heads = np.flatnonzero(new)
        runs = np.diff(np.append(heads, len(start))) - 1 + length[heads]
        matches: dict[int, list[tuple[int, int]]] = {}
        texts_hit = np.searchsorted(begins, start[heads], "right") - 1
        for text, name, run in zip(texts_hit.tolist(), item[heads].tolist(), runs.tolist(), strict=True):
            matches.setdefault(text, []).append((name, run))
        out = []
        for i, (begin, text) in enumerate(zip(begins.tolist(), texts, strict=True)):
            found = matches.get(i, [])
            hit = covered[begin : begin + len(text)] if found else np.zeros(0, bool)
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2).tolist()
            names = {self.names[k] for k, _ in found}
            out.append(
                {
                    "n_words": len(text),
                    "n_hit": int(hit.sum()),
                    "longest": max((run for _, run in found), default=0),
                    "spans": [{"start": a, "stop": b} for a, b in turns],
                    "items": sorted(n for n in names if n is not None),
                }
            )
        return out

    def search_all(self, texts: Iterable[str | None]) -> Iterator[dict]:
        """Matches of each text, in shards of about a million words."""
        shard: list[list[int]] = []
        size = 0
        for text in texts:
            shard.append(np.fromiter(map(self.numbers.get, words := words_of(text), repeat(0)), np.int32, len(words)))
            size += len(shard[-1])
            if size >= SHARD_WORDS:
                yield from self.search(shard)
                shard, size = [], 0
        yield from self.search(shard)


def merged(old: dict | None, new: dict) -> dict:
    """Matches of a text in two blocks of the benchmark together."""
    if not old:
        return new
    spans: list[dict] = []
    for span in sorted(old["spans"] + new["spans"], key=lambda s: s["start"]):
        if spans and span["start"] <= spans[-1]["stop"]:
            spans[-1] = {**spans[-1], "stop": max(spans[-1]["stop"], span["stop"])}
        else:
            spans.append(span)
    return {
        "n_words": new["n_words"],
        "n_hit": sum(s["stop"] - s["start"] for s in spans),
        "longest": max(old["longest"], new["longest"]),
        "spans": spans,
        "items": sorted({*old["items"], *new["items"]}),
    }


def _matcher(block: DataFrame):
    """A column function that adds a block's matches to those found before."""
    rows = ((r["item"], r["text"]) for r in block.collect())  # BLOCK_BYTES at most
    shared = block.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(rows))

    @F.arrow_udf(MATCH)
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = shared.value.search_all(t.as_py() for t in texts)
        both = zip(before, found, strict=True)
        return pa.array([merged(old.as_py(), new) for old, new in both], ARROW_MATCH)

    return match.asNondeterministic()


def _matched(docs: DataFrame, carried: Column, benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """``row`` (what is carried along) and ``match`` of every document row."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    number = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = docs.select(carried.alias("row"), "text", F.lit(None).cast(MATCH).alias("match"))
    for i in range(blocks):
        match = _matcher(items.where(number == i))
        found = found.select("row", "text", match("text", "match").alias("match"))
        found = stored(found) if i + 1 < blocks else found
    return found.drop("text")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Verbatim matches of ``benchmark`` (``item_id``, ``text``) in every document row.

    Words are runs of ASCII letters and digits and all other characters, with
    A-Z in lower case. Ten words of an item in a row are a match, as is the
    whole of an item of fewer words. Returns ``doc_id``, ``n_words``, ``n_hit``
    (words in matches), ``longest`` (words of the longest match), ``spans`` (of
    word positions) and ``items`` (ids as strings, sorted). Null and empty texts
    match nothing on either side; items without an id match but aren't listed.
    """
    found = _matched(docs, F.col("doc_id"), benchmark, block_bytes)
    return found.select(F.col("row").alias("doc_id"), "match.*")


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents in which nothing of the benchmark occurs, with all their columns."""
    found = _matched(docs, F.struct(*(docs[f"`{c}`"] for c in docs.columns)), benchmark, block_bytes)
    return found.where("match.n_hit = 0").select("row.*")
