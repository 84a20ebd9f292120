"""Removing lines that many documents share.

A first pass over the texts sets bits in two Bloom filters: one for line keys
seen at least once, one for keys seen again. The filters of all tasks are
merged, and a second pass sends only the keys that the second filter suspects
through a shuffle, where they are counted exactly. The filters grow with the
number of lines, up to ``MAX_FILTER_BITS``: beyond that more keys are
suspected, but none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newslens.llm.common import attach, row_key, stored

# With eight bits a line, at most one in twenty keys that stand in one document is suspected.
BITS_PER_LINE = 8
MAX_FILTER_BITS = 1 << 31
SEGMENT_BITS = 1 << 20
# Lines that a task turns into filter bits at once. Its memory depends on this alone.
CHUNK_LINES = 1_000_000


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: ASCII white space stripped, A-Z in lower case."""
    return [x.strip() for x in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def distinct_digests(text: str | None, min_chars: int) -> list[bytes]:
    """128-bit digests of a text's distinct line keys of ``min_chars`` code points or more."""
    keys = {k for k in line_keys(text) if len(k) >= min_chars}
    if min_chars > 1:
        keys = {k for k in keys if len(k.decode("utf-8", "surrogatepass")) >= min_chars}
    return [xxhash.xxh3_128_digest(k) for k in keys]


def filter_bits(docs: DataFrame) -> int:
    """Size of the filters for the lines of ``docs``: a power of two, at least one segment."""
    lines = docs.agg(F.sum(F.regexp_count("text", F.lit("\n")) + F.lit(1).cast("bigint"))).first()[0]
    wanted = max(SEGMENT_BITS, BITS_PER_LINE * (lines or 0))
    return min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """The two bits that stand for each digest, one row each."""
    return (np.frombuffer(b"".join(digests), np.uint64) % np.uint64(bits)).astype(np.int64).reshape(-1, 2)


def _packed(places: np.ndarray) -> bytes:
    """Ascending places as compressed steps; few bits of a segment are set by one chunk."""
    return zlib.compress(np.diff(places, prepend=0).astype(np.uint32).tobytes(), 1)


def _unpacked(steps: bytes) -> np.ndarray:
    """The bits of a segment, eight to a byte."""
    bits = np.zeros(SEGMENT_BITS, bool)
    bits[np.cumsum(np.frombuffer(zlib.decompress(steps), np.uint32), dtype=np.int64)] = True
    return np.packbits(bits)


def _segments(digests: dict[bytes, bool], bits: int) -> pa.RecordBatch:
    """Both filters over a chunk of digests, each marked if it was seen again."""
    places = _places(list(digests), bits)
    again = np.fromiter(digests.values(), bool, len(digests))
    once, twice = np.unique(places), np.unique(places[again])
    used = np.unique(once // SEGMENT_BITS)
    columns = [pa.array(used, pa.int32())]
    for found in (once, twice):
        edges = np.searchsorted(found, [used * SEGMENT_BITS, (used + 1) * SEGMENT_BITS]).T
        packed = [
            _packed(found[a:b] - s * SEGMENT_BITS) for s, (a, b) in zip(used, edges, strict=True)
        ]
        columns.append(pa.array(packed, pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["segment", "once", "twice"])


def _fill_filters(min_chars: int, bits: int):
    """Filters over the lines of a task, chunk by chunk."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, bool] = {}
        for batch in batches:
            for text in batch.column(0):
                for digest in distinct_digests(text.as_py(), min_chars):
                    seen[digest] = digest in seen
                if len(seen) >= CHUNK_LINES:
                    yield _segments(seen, bits)
                    seen = {}
        if seen:
            yield _segments(seen, bits)

    return fill


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of each segment, which follow each other: seen once in two chunks is twice."""

    def merged(segment: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"segment": pa.array([segment], pa.int32()), "twice": pa.array([twice.tobytes()], pa.binary())}
        )

    current = None
    for batch in batches:
        for segment, *steps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            new_once, new_twice = map(_unpacked, steps)
            if segment != current:
                if current is not None:
                    yield merged(current)
                current, once, twice = segment, new_once, new_twice
            else:
                twice |= new_twice | (once & new_once)
                once |= new_once
    if current is not None:
        yield merged(current)


def repeat_filter(docs: DataFrame, min_chars: int = 1) -> np.ndarray:
    """Bits of the filter for line keys that more than one document may hold."""
    size = filter_bits(docs)
    parts = docs.select("text").mapInArrow(
        _fill_filters(min_chars, size), "segment int, once binary, twice binary"
    )
    together = parts.repartition("segment").sortWithinPartitions("segment")
    merged = together.mapInArrow(_merge_filters, "segment int, twice binary")
    bits = np.zeros((size // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for row in merged.collect():  # MAX_FILTER_BITS in all
        bits[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    return bits.reshape(-1)


def suspected_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``doc_id``, ``row_key`` and ``digest`` of the line keys that the filter suspects."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            each = [distinct_digests(t.as_py(), min_chars) for t in batch.column("text")]
            digests = [d for ds in each for d in ds]
            rows = np.repeat(np.arange(len(each)), [len(ds) for ds in each])
            hit = np.ones(len(digests), bool)
            for place in _places(digests, 8 * len(bits)).T:
                hit &= (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            kept = np.flatnonzero(hit)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows[kept])),
                    batch.column("row_key").take(pa.array(rows[kept])),
                    pa.array([digests[i] for i in kept], pa.binary()),
                ],
                ["doc_id", "row_key", "digest"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(suspects, "doc_id bigint, row_key bigint, digest binary")


@F.arrow_udf(
    StructType(
        [
            StructField("text", StringType()),
            StructField("n_lines", LongType()),
            StructField("n_dropped", LongType()),
        ]
    )
)
def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    out = []
    for text, drop in zip(texts, drops, strict=True):
        text, gone = text.as_py(), set(drop.as_py() or ())
        lines = (text or "").split("\n")
        kept = lines
        if gone:
            keys = line_keys(text)
            kept = [
                x for x, k in zip(lines, keys, strict=True) if xxhash.xxh3_128_digest(k) not in gone
            ]
        out.append((text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    columns = list(zip(*out, strict=True)) or [(), (), ()]
    types = (pa.string(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        ["text", "n_lines", "n_dropped"],
    )


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Drop every line whose key stands in ``min_docs`` documents or more.

    Returns ``doc_id``, the ``text`` of the lines that stay, ``n_lines`` before
    and ``n_dropped``. With ``keep_first``, the document with the smallest id
    keeps its lines. A null text stays null and counts as one empty line; a
    repeated row counts as one more document; empty keys are never dropped.
    """
    suspects = stored(suspected_lines(docs, min_chars))
    shared = (
        suspects.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "row_key")).alias("first"))
        .where(F.col("n") >= min_docs)
    )
    spread = suspects.withColumn("spread", F.unhex(F.hex("row_key")))
    found = attach(spread, shared, "digest", "spread", suspects.count()).where("first is not null")
    if keep_first:
        found = found.where(F.col("first.row_key") != F.col("row_key"))
    drops = found.groupBy("row_key").agg(F.collect_set("digest").alias("drops"))
    rows = docs.select("doc_id", "text", row_key().alias("row_key")).join(drops, "row_key", "left")
    cleaned = rows.select("doc_id", _without.asNondeterministic()("text", "drops").alias("c"))
    return cleaned.select("doc_id", "c.*")
