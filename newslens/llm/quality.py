"""Quality rules kept as a ledger of failure bits, judged later by versioned policies.

Every rule is evaluated once per document. The ledger stores one bit per
failed rule beside the measurements, so a new policy, or the effect of leaving
a rule out, is a bitwise operation on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from newslens.llm.common import ASCII_SPACES

SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_small",
]


@dataclass(frozen=True)
class Rule:
    """One rule of the ledger: its bit and when a document fails it."""

    bit: int
    name: str
    fails: Callable[[], Column]


# A rule keeps its bit for good; retired rules leave a gap.
RULES = [
    Rule(0, "few_words", lambda: F.col("n_words") < 10),
    Rule(1, "repeated_windows", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule(2, "many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule(3, "repeated_lines", lambda: 10 * F.col("n_dup_lines") > 4 * F.col("n_lines")),
    Rule(4, "shouting", lambda: F.col("n_capitals") > F.col("n_small")),
    Rule(5, "no_real_words", lambda: F.col("word_chars") > 200 * F.col("n_words")),
]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document passes if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << r.bit for r in RULES if r.name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STRICT = Policy("strict", 1, tuple(r.name for r in RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five found twice or more, first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for null."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(raw) - len(raw.translate(None, b"abcdefghijklmnopqrstuvwxyz")),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measured(texts: pa.Array) -> pa.Array:
    found = [measure_text(text.as_py()) for text in texts]
    columns = list(zip(*found, strict=True)) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


# Evaluated once wherever it is used, never repeated by a filter pushed below it.
measured = _measured.asNondeterministic()


def failure_bits() -> Column:
    """One bit for each rule that the measured row fails."""
    bits = [F.when(r.fails(), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in RULES]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint")


def passes(policy: Policy, bits: str = "fail_bits") -> Column:
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) == 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, the measurements and ``fail_bits``.

    Null and empty texts measure 0 everywhere and fail ``few_words``. Repeated
    rows are measured each for itself; further columns are ignored.
    """
    rows = docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
    return rows.withColumn("fail_bits", failure_bits())


def judged(docs: DataFrame) -> DataFrame:
    """Every document as ``row``, with all its columns, beside its measurements and ``fail_bits``."""
    whole = docs.select(F.struct("*").alias("row"), measured("text").alias("m"))
    return whole.select("row", "m.*").withColumn("fail_bits", failure_bits())


def passing(ledger: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents of a ledger made by ``judged`` that pass ``policy``; no text is measured again."""
    return ledger.where(passes(policy)).select("row.*")


def keep_good(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass ``policy``, with all their columns."""
    return passing(judged(docs), policy)


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy rejects, and what only that rule rejects.

    One row per rule: ``policy``, ``version``, ``rule``, ``rejected`` and
    ``rejected_alone``, the documents that would pass without it. Documents are
    first counted by their pattern of bits, so only patterns are combined.
    """
    masked = F.col("fail_bits").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(masked.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = [r for r in RULES if r.name in policy.rules]
    each = F.explode(F.array(*(F.struct(F.lit(r.name), F.lit(1 << r.bit)) for r in rules)))
    rows = patterns.select("bits", "n", each.alias("r")).select("bits", "n", "r.*")
    rows = rows.toDF("bits", "n", "rule", "bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    def count(when: Column) -> Column:
        return F.sum(F.when(when, F.col("n")).otherwise(0))

    return rows.groupBy(
        F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "rule"
    ).agg(
        count(hit).alias("rejected"),
        count(F.col("bits") == F.col("bit")).alias("rejected_alone"),
    )
