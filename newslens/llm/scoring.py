"""Scoring texts with a language model learned from the corpus itself.

The model gives every word its probability after the word before it. Its pairs
of words are kept in tries of two levels, one trie for each share of the first
words. A trie holds sorted numbers only: the first words, pointers to each one's
followers and the followers themselves are Elias-Fano sequences, and smoothed
probabilities are rounded to 16 bits. A pair is found by a successor search
among the followers of its first word.

Neither the counts nor the model ever meet in one place. Texts are read in
chunks; what a chunk holds for a share travels there in one packed row, and the
share's part of each document's score travels back. Words are hashes on the way,
but the commonest ones, which every task knows, are short numbers.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import stored
from newslens.operators.common import broadcast_if_small

# Stands before the first word and after the last; no word holds a blank.
END = b" "
# Text that is read together before anything is sent.
CHUNK_BYTES = 6 << 20
# Text whose pairs one trie holds, about.
SHARE_BYTES = 24 << 20
# Words that are merged, or scored with one copy of a trie, by one task.
TASK_WORDS = 1 << 24
# Words that all tasks know by a number, at most.
COMMON = 1 << 20
# Rounding of log10 probabilities: so many steps for a factor of ten.
STEPS = 2000


def pack(**arrays: object) -> bytes:
    """Whole numbers in the smallest type that holds them, byte by byte, and other values; compressed."""
    small = {}
    for name, a in arrays.items():
        if getattr(a, "dtype", None) in (np.int64, np.uint64):
            a = a.astype(np.min_scalar_type(a.max(initial=0)))
            a = (a.dtype.str, np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T) if len(a) else a)
        small[name] = a
    return zstandard.compress(pickle.dumps(small, protocol=5), 3)


def unpack(data: bytes) -> dict:
    found = pickle.loads(zstandard.decompress(data))
    return {k: np.ascontiguousarray(v[1].T).view(v[0]).ravel() if isinstance(v, tuple) else v for k, v in found.items()}


class EliasFano:
    """An ascending sequence: low bytes as they are, what is above them as gaps in a row of bits."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        spread = int(values[-1]) // len(values) if len(values) else 0
        self.n, self.low_bytes = len(values), (spread.bit_length() + 7) // 8
        self.low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes].T)
        high = self._high(values) + np.arange(self.n, dtype=np.int64)
        bits = np.zeros(int(high[-1]) + 1 if self.n else 0, np.uint8)
        bits[high] = 1
        self.bits = np.packbits(bits)

    def _high(self, values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(8 * self.low_bytes)).astype(np.int64) if self.low_bytes < 8 else np.zeros(len(values), np.int64)

    def values(self) -> np.ndarray:
        whole = np.zeros((self.n, 8), np.uint8)
        whole[:, : self.low_bytes] = self.low.T
        low = whole.view("<u8").ravel()
        if self.low_bytes == 8:
            return low
        high = np.flatnonzero(np.unpackbits(self.bits)) - np.arange(self.n)
        return low + (high.astype(np.uint64) << np.uint64(8 * self.low_bytes))


# ---------------------------------------------------------------- reading texts


@dataclass
class Common:
    """The commonest words' hashes in ascending order, and how often each was learned from."""

    hashes: np.ndarray
    known: np.ndarray


@dataclass
class Chunk:
    """Texts as one row of words, each text ended by ``END``.

    Words are numbered by the share and then by their code: their place among the
    common words or, after those, among the chunk's ``rare`` ones.
    """

    codes: np.ndarray
    rare: np.ndarray
    starts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    text: np.ndarray
    lengths: np.ndarray


def read_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words, the row of all words as places among those, and the texts' lengths."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    row = [np.array([numbers[END]])]
    for text in texts:
        words = text.split()
        words.append(END)
        row.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    return hashes, np.concatenate(row), np.array([len(r) for r in row[1:]], np.int64)


def _share_of(hashes: np.ndarray, shares: int) -> np.ndarray:
    return (hashes % np.uint64(shares)).astype(np.int64)


def read_chunk(texts: list[bytes], shares: int, common: Common) -> Chunk:
    hashes, row, lengths = read_words(texts)
    codes = np.searchsorted(common.hashes, hashes)
    known = np.zeros(len(hashes), bool)
    known[codes < len(common.hashes)] = common.hashes[codes[codes < len(common.hashes)]] == hashes[codes < len(common.hashes)]
    rare = np.sort(hashes[~known])
    codes[~known] = len(common.hashes) + np.searchsorted(rare, hashes[~known])
    share = _share_of(hashes, shares)
    order = np.lexsort((codes, share))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    row = rank[row]
    starts = np.searchsorted(share[order], np.arange(shares + 1))
    return Chunk(codes[order], rare, starts, row[:-1], row[1:], np.repeat(np.arange(len(texts)), lengths), lengths)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[bytes], list]]:
    """Texts in lower case and their second column, about ``CHUNK_BYTES`` at a time; a longer text comes alone.

    Each chunk has a number of its own, the same whenever the task is repeated,
    and one that deals chunks out evenly.
    """
    number = TaskContext.get().partitionId() << 32
    texts: list[bytes] = []
    others: list = []
    size = 0
    for batch in batches:
        for text, other in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
            if texts and size + len(raw) > CHUNK_BYTES:
                yield number, xxhash.xxh32_intdigest(number.to_bytes(8)) >> 1, texts, others
                texts, others, size, number = [], [], 0, number + 1
            texts.append(raw)
            others.append(other)
            size += len(raw) + 1
    if texts:
        yield number, xxhash.xxh32_intdigest(number.to_bytes(8)) >> 1, texts, others


def _by_share(starts: np.ndarray, keys: np.ndarray, scale: int = 1) -> Iterator[tuple[int, slice]]:
    """Where each share's part of the sorted ``keys`` lies; they start with a word's number times ``scale``."""
    bounds = np.searchsorted(keys, starts * scale)
    for share in np.flatnonzero(np.diff(bounds)):
        yield int(share), slice(bounds[share], bounds[share + 1])


def _coded(chunk: Chunk, left: np.ndarray, right: np.ndarray, n_common: int) -> dict[str, np.ndarray]:
    """Codes of the words in some pairs, and the hashes of the rare ones among them."""
    both = chunk.codes[np.concatenate([left, right])]
    is_rare = both >= n_common
    used, places = np.unique(both[is_rare], return_inverse=True)
    both[is_rare] = n_common + places
    return {"rare": chunk.rare[used - n_common], "left": both[: len(left)], "right": both[len(left) :]}


# ---------------------------------------------------------------- counting

PACKED = pa.schema([("share", pa.int32()), ("part", pa.int32()), ("data", pa.binary())])
PACKED_FIELDS = "share int, part int, data binary"


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def _count_words(shares: int):
    """Per chunk and share: its different words, and how often each occurs in texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, texts, learn in chunks(batches):
            hashes, row, lengths = read_words(texts)
            n = np.bincount(row[1:], np.repeat(np.array(learn, float), lengths), len(hashes)).astype(np.int64)
            share = _share_of(hashes, shares)
            order = np.lexsort((hashes, share))
            found = _by_share(np.arange(shares + 1), share[order])
            yield _rows(PACKED, [(s, part, pack(words=hashes[order[p]], n=n[order[p]])) for s, p in found])

    return run


def merge_words(parts: list[dict]) -> dict[str, np.ndarray]:
    words, places = np.unique(np.concatenate([p["words"] for p in parts]).astype(np.uint64), return_inverse=True)
    n = np.bincount(places, np.concatenate([p["n"] for p in parts]), len(words))
    return {"words": words, "n": n.astype(np.int64)}


def _count_pairs(shares: int, shared: Broadcast):
    """Per chunk and share: how often each pair of words occurs in texts to learn from, 0 for other pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = len(shared.value.hashes)
        for _, part, texts, learn in chunks(batches):
            chunk = read_chunk(texts, shares, shared.value)
            size = len(chunk.codes)
            keys, places = np.unique(chunk.left * size + chunk.right, return_inverse=True)
            n = np.bincount(places, np.array(learn, float)[chunk.text]).astype(np.int64)
            found = _by_share(chunk.starts, keys, size)
            yield _rows(PACKED, [(s, part, pack(**_coded(chunk, keys[p] // size, keys[p] % size, common), n=n[p])) for s, p in found])

    return run


def merge_pairs(parts: list[dict], n_common: int) -> dict[str, np.ndarray]:
    """Counts of several chunks together, in the order of their codes; rare words in that of their hashes."""
    rare = np.unique(np.concatenate([p["rare"] for p in parts]).astype(np.uint64))
    size, keys = n_common + len(rare), []
    for part in parts:
        codes = np.concatenate([np.arange(n_common), n_common + np.searchsorted(rare, part["rare"])])
        keys.append(codes[part["left"]] * size + codes[part["right"]])
    together = np.concatenate(keys)
    order = np.argsort(together)
    together = together[order]
    heads = np.flatnonzero(np.diff(together, prepend=-1))
    counts = np.add.reduceat(np.concatenate([p["n"] for p in parts]).astype(np.int64)[order], heads)
    return {"rare": rare, "left": together[heads] // size, "right": together[heads] % size, "n": counts}


def merged(found: DataFrame, parts: int, merge: Callable[[list[dict]], dict]) -> DataFrame:
    """One row a share; what is too much for one task is merged in ``parts`` first."""

    def together(table: pa.Table) -> pa.Table:
        data = pack(**merge([unpack(d) for d in table.column("data").to_pylist()]))
        return pa.table([table.column("share")[:1], table.column("part")[:1], [data]], schema=PACKED)

    while True:
        part = F.col("part") % parts
        found = found.withColumn("part", part).groupBy("share", "part").applyInArrow(together, PACKED_FIELDS)
        if parts == 1:
            return found
        parts = ceil(parts / 16)


# ---------------------------------------------------------------- the model


def discounts(counts: np.ndarray) -> np.ndarray:
    """What pairs seen once, twice and more often give up for unseen ones (Chen and Goodman's estimate)."""
    n = [max(1, int((counts == i).sum())) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    each = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.clip([0.0, *each], [0.0, 0.1, 0.1, 0.1], [0.0, 0.99, 1.99, 2.99])


def _rounded(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * STEPS), 0, 2**16 - 1).astype(np.uint16)


class Trie:
    """A share of the model: the probability that is left to each follower of a word, and to all others."""

    def __init__(self, pairs: dict[str, np.ndarray], n_common: int):
        seen = pairs["n"] > 0
        left, right, n = (pairs[c][seen].astype(np.int64) for c in ("left", "right", "n"))
        self.rare, self.size = pairs["rare"].astype(np.uint64), n_common + len(pairs["rare"])
        firsts, place = np.unique(left, return_inverse=True)
        self.words = EliasFano(firsts)
        self.pointers = EliasFano(np.searchsorted(left, np.append(firsts, self.size)))
        # Followers start anew with each word; its place in front makes one ascending sequence of all.
        self.followers = EliasFano(place * self.size + right)
        given = discounts(n)[np.minimum(n, 3)]
        sums = np.bincount(place, n, len(firsts))
        self.follows = _rounded((n - given) / sums[place])
        self.others = _rounded(np.bincount(place, given, len(firsts)) / sums)


class Reader:
    """A trie opened for lookups, with how often each of its words was learned from."""

    def __init__(self, trie: Trie, known: np.ndarray, total: int, distinct: int):
        self.trie, self.words = trie, trie.words.values().astype(np.int64)
        self.pointers = trie.pointers.values().astype(np.int64)
        self.followers = (trie.followers.values() % np.uint64(max(1, trie.size))).astype(np.int64)
        self.known, self.alone = known, (known + 1) / (total + distinct + 1)

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The probability of each right word after the left one."""
        if not len(self.words):
            return self.alone[right]
        place = np.minimum(np.searchsorted(self.words, left), len(self.words) - 1)
        is_known = self.words[place] == left
        low, end = self.pointers[place], self.pointers[place + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            below = open_ & (self.followers[np.minimum(middle, len(self.followers) - 1)] < right)
            low = np.where(below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        found = np.flatnonzero(is_known & (low < end))
        found = found[self.followers[low[found]] == right[found]]
        p = np.where(is_known, 10 ** -(self.trie.others[place] / STEPS), 1) * self.alone[right]
        p[found] += 10 ** -(self.trie.follows[low[found]] / STEPS)
        return p


def _frozen(trie: Trie) -> bytes:
    return zstandard.compress(pickle.dumps(trie, protocol=5), 3)


COUNTS = pa.schema([("share", pa.int32()), ("owner", pa.int32()), ("data", pa.binary())])
COUNT_FIELDS = "share int, owner int, data binary"


def rare_counts(tries: DataFrame, words: DataFrame, shares: int) -> DataFrame:
    """For each trie, how often its rare words were learned from, as counted by the shares that own them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for share, data in zip(batch.column("share").to_pylist(), batch.column("data"), strict=True):
                rare = pickle.loads(zstandard.decompress(data.as_py())).rare
                owner = _share_of(rare, shares)
                yield _rows(COUNTS, [(share, int(o), pack(words=rare[owner == o])) for o in np.unique(owner)])

    def reply(asked: pa.Table, own: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows:
            counted = unpack(own.column("data")[0].as_py())
            for data in asked.column("data"):
                place = np.searchsorted(counted["words"], unpack(data.as_py())["words"])
                out.append(pack(n=counted["n"][place].astype(np.int64)))
        return pa.table([asked.column("share"), asked.column("owner"), pa.array(out, pa.binary())], schema=COUNTS)

    asked = tries.select("share", "data").mapInArrow(ask, COUNT_FIELDS)
    owners = words.select(F.col("share").alias("owner"), "data")
    return asked.groupBy("owner").cogroup(owners.groupBy("owner")).applyInArrow(reply, COUNT_FIELDS)


# ---------------------------------------------------------------- scoring


ASKED = pa.schema([("share", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("data", pa.binary()), ("texts", pa.binary())])
ASKED_FIELDS = "share int, part int, chunk bigint, data binary, texts binary"
ANSWER = pa.schema([("chunk", pa.int64()), ("data", pa.binary()), ("texts", pa.binary())])


def _ask(shares: int, shared: Broadcast):
    """Per chunk and share: the pairs of words in each text. One of the rows also lists the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = len(shared.value.hashes)
        for number, part, texts, ids in chunks(batches):
            chunk = read_chunk(texts, shares, shared.value)
            size, docs = len(chunk.codes), len(texts)
            keys, n = np.unique((chunk.left * size + chunk.right) * docs + chunk.text, return_counts=True)
            rows: list[tuple] = []
            for share, p in _by_share(chunk.starts, keys, size * docs):
                pairs = keys[p] // docs
                data = pack(**_coded(chunk, pairs // size, pairs % size, common), text=keys[p] % docs, n=n[p])
                rows.append((share, part, number, data, None if rows else pack(ids=ids, lengths=chunk.lengths)))
            yield _rows(ASKED, rows)

    return run


def _answer(shares: int, shared: Broadcast, total: int, distinct: int):
    """Each text's part of the scores that one trie gives."""

    def run(asked: pa.Table, model: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return ANSWER.empty_table()
        owned = dict(zip(model.column("owner").to_pylist(), model.column("data").to_pylist(), strict=True))
        trie: Trie = pickle.loads(zstandard.decompress(owned.pop(-1)))
        common, owner = shared.value, _share_of(trie.rare, shares)
        known = np.concatenate([common.known, np.zeros(len(owner), np.int64)])
        for share, data in owned.items():
            known[len(common.known) + np.flatnonzero(owner == share)] = unpack(data)["n"]
        reader, out = Reader(trie, known, total, distinct), []
        for data in asked.column("data"):
            pairs = unpack(data.as_py())
            codes = np.concatenate([np.arange(len(common.known)), len(common.known) + np.searchsorted(trie.rare, pairs["rare"])])
            left, right, n = codes[pairs["left"]], codes[pairs["right"]], pairs["n"]
            text, where = np.unique(pairs["text"], return_inverse=True)
            sums = [np.bincount(where, n * x) for x in (known[right] > 0, np.log10(reader.alone[right]), np.log10(reader.after(left, right)))]
            out.append(pack(text=text.astype(np.int64), known=sums[0].astype(np.int64), base=sums[1], score=sums[2]))
        return pa.table([asked.column("chunk"), out, asked.column("texts")], schema=ANSWER)

    return run


def _total(parts: pa.Table) -> pa.Table:
    """The scores of a chunk's texts, summed over all shares."""
    texts = unpack(next(t for t in parts.column("texts").to_pylist() if t is not None))
    n = len(texts["lengths"])
    known, base, score = np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
    for data in sorted(parts.column("data").to_pylist()):
        part = unpack(data)
        known[part["text"]] += part["known"]
        base[part["text"]] += part["base"]
        score[part["text"]] += part["score"]
    columns = [pa.array(texts["ids"], pa.int64()), texts["lengths"].astype(np.int64), known, base, score]
    return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


SUMMARY = pa.schema([("share", pa.int32()), ("n", pa.int64()), ("distinct", pa.int64()), ("top", pa.binary())])


def _summary(most: int):
    """Per share: its words learned from, the different ones, and the ``most`` commonest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for share, data in zip(batch.column("share").to_pylist(), batch.column("data"), strict=True):
                counted = unpack(data.as_py())
                n = counted["n"].astype(np.int64)
                top = np.argsort(-n, kind="stable")[:most]
                commonest = pack(words=counted["words"][top], n=n[top])
                yield _rows(SUMMARY, [(share, int(n.sum()), int((n > 0).sum()), commonest)])

    return run


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every text under a model learned from the rows where ``learn`` holds.

    Words are split at ASCII white space with A-Z in lower case; every text ends
    with one more word that stands for its end. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (words that occur in the learned texts), ``train_tokens``,
    ``base_score``, in which each word counts for itself alone, and ``score``,
    in which it follows the word before it. Null and empty texts are an end
    alone. Repeated rows are learned from and scored each for itself; ``learn``
    counts as false where it is null. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    shares = ceil(size / SHARE_BYTES)
    texts = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(merged(texts.mapInArrow(_count_words(shares), PACKED_FIELDS), 1, merge_words))
    summary = words.mapInArrow(_summary(COMMON // shares), "share int, n bigint, distinct bigint, top binary")
    found = stored(summary)
    total, distinct, most = found.agg(F.sum("n"), F.sum("distinct"), F.max("n")).first()
    total, distinct = total or 0, distinct or 0
    top = merge_words([unpack(r["top"]) for r in found.select("top").collect()] or [{"words": [], "n": []}])  # COMMON words at most
    shared = context.broadcast(Common(top["words"], top["n"]))
    n_common = len(top["words"])

    pairs = merged(
        texts.mapInArrow(_count_pairs(shares, shared), PACKED_FIELDS),
        ceil((most or 1) / TASK_WORDS),
        lambda parts: merge_pairs(parts, n_common),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for share, data in zip(batch.column("share").to_pylist(), batch.column("data"), strict=True):
                yield _rows(COUNTS, [(share, -1, _frozen(Trie(unpack(data.as_py()), n_common)))])

    tries = stored(pairs.mapInArrow(build, COUNT_FIELDS))
    # A share with much to score is answered by several tasks, each with its own copy of the trie.
    copies = broadcast_if_small(found.select("share", F.ceil(F.greatest("n", F.lit(1)) / TASK_WORDS).cast("int").alias("copies")))
    asked = docs.select("text", F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(_ask(shares, shared), ASKED_FIELDS)
    dealt = asked.join(copies, "share").withColumn("part", F.col("part") % F.col("copies")).drop("copies")
    model = tries.unionByName(rare_counts(tries, words, shares)).join(copies, "share").select(
        "share", "owner", "data", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("part")
    )
    answers = dealt.groupBy("share", "part").cogroup(model.groupBy("share", "part")).applyInArrow(
        _answer(shares, shared, total, distinct), "chunk bigint, data binary, texts binary"
    )
    scored = answers.groupBy("chunk").applyInArrow(_total, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
