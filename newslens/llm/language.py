"""Language identification with character n-gram models.

Each language gets an interpolated Kneser-Ney model of four-character windows.
The models share sorted arrays of hashed n-grams, one row an n-gram and one
column a language, with the interpolation already worked out. A text gets the
language under which its characters cost the fewest bits on average; texts that
cost far more than held-back texts of that language are marked as rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from newslens.llm.common import row_key

ORDER = 4
UNDETERMINED = "und"
# Characters of each language that the model is fitted on, about.
SAMPLE_CHARS = 2_000_000
# A text gives the sample so many parts at most, one after the other.
PARTS = 100
# Texts of each language that the rejection limit and the score are calibrated on, at most.
CALIBRATION_TEXTS = 500
BLOCK = 1 << 20
# A code point that no text has left once its letters are taken.
START = 1
# Multiplier of the rolling hash: 2**64 divided by the golden ratio, made odd.
STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter or a mark, else a blank."""
    points = range(sys.maxunicode + 1)
    return np.array([i if unicodedata.category(chr(i))[0] in "LM" else 32 for i in points], np.uint32)


@cache
def _marks() -> np.ndarray:
    """For every code point: whether it is a mark, which only counts together with a letter."""
    return np.array([unicodedata.category(chr(i))[0] == "M" for i in range(sys.maxunicode + 1)])


def letters_of(text: str | None) -> np.ndarray:
    """Lower-case letters as code points, words apart by one blank, after three ``START``.

    Empty if the text has no letter.
    """
    raw = (text or "").lower().encode("utf-32-le", "surrogatepass")
    codes = _letters()[np.frombuffer(raw, np.uint32)]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    blank = codes == 32
    if (blank | _marks()[codes]).all():
        return codes[:0]
    codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
    return np.concatenate([np.full(ORDER - 1, START, np.uint32), codes])


def _spread(keys: np.ndarray) -> np.ndarray:
    """Let every bit of the rolling hash reach the first ones."""
    return (keys ^ (keys >> np.uint64(29))) * STEP


def hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters that end at each position from ORDER - 1 on."""
    out = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for back in range(size - 1, -1, -1):
        first = ORDER - 1 - back
        out = out * STEP + codes[first : first + len(out)].astype(np.uint64) + np.uint64(1)
    return _spread(out)


def gram_counts(texts: Iterable[str | None]) -> Counter[str]:
    """All windows of four characters in the texts."""
    counts: Counter[str] = Counter()
    for text in texts:
        line = letters_of(text).tobytes().decode("utf-32-le", "surrogatepass")
        counts.update(map("".join, zip(*(line[i:] for i in range(ORDER)), strict=False)))
    return counts


class Table:
    """Rows of numbers by hashed n-gram, sorted by the hash.

    The first bits of a hash tell where in the array to start looking; few
    others start there too.
    """

    def __init__(self, grams: list[str], values: np.ndarray):
        points = np.array([[ord(c) for c in g] for g in grams], np.uint32)
        keys = np.zeros(len(grams), np.uint64)
        for column in points.reshape(len(grams), -1).T:
            keys = keys * STEP + column.astype(np.uint64) + np.uint64(1)
        keys = _spread(keys)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = np.vstack([values[order], values[:1]]).astype(np.float32)
        bits = min(24, len(grams).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys[order] >> self.shift, np.arange(1 << bits, dtype=np.uint64))
        self.steps = int(np.bincount((keys >> self.shift).astype(np.int64)).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key, and whether it is there."""
        rows = self.first[keys >> self.shift]
        for _ in range(self.steps):
            rows += self.keys[rows] < keys
        return rows, self.keys[rows] == keys


class LanguageModel:
    """Interpolated Kneser-Ney models of several languages side by side.

    ``counts`` has one row for each ``lang`` and ``gram`` of four characters
    with its count ``n``. Shorter n-grams count the different characters seen
    before them.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        number = {lang: i for i, lang in enumerate(self.langs)}
        tables = [pd.DataFrame({"gram": counts["gram"], "lang": counts["lang"].map(number), "n": counts["n"]})]
        while len(tables) < ORDER:
            shorter = tables[-1].assign(gram=tables[-1]["gram"].str[1:])
            tables.append(shorter.groupby(["gram", "lang"], as_index=False).agg(n=("n", "size")))
        tables.reverse()
        self.floor = -np.log2(len(tables[0]["gram"].unique()) + 1.0)
        below, row_below = np.full((1, len(self.langs)), 2.0**self.floor), {"": 0}
        self.grams, self.backoffs = [], []
        for table in tables:
            grams = sorted(table["gram"].unique())
            row = {gram: i for i, gram in enumerate(grams)}
            contexts = sorted({gram[:-1] for gram in grams})
            context_row = {gram: i for i, gram in enumerate(contexts)}
            shape = len(self.langs)
            n = np.zeros((len(grams), shape))
            n[table["gram"].map(row).to_numpy(), table["lang"].to_numpy()] = table["n"].to_numpy()
            single, double = (n == 1).sum(0), (n == 2).sum(0)
            discount = np.where(single > 0, single / np.maximum(single + 2 * double, 1), 0.5)
            of = np.array([context_row[g[:-1]] for g in grams])
            total, kinds = np.zeros((len(contexts), shape)), np.zeros((len(contexts), shape))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            seen = total > 0
            backoff = np.where(seen, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.where(seen[of], np.maximum(n - discount, 0) / np.maximum(total[of], 1), 0)
            lower = below[[row_below[g[1:]] for g in grams]]
            below, row_below = own + backoff[of] * lower, row
            self.grams.append(Table(grams, np.log2(below)))
            self.backoffs.append(Table(contexts, np.log2(backoff)))
        # Set by calibrate().
        self.limits, self.sharpness = np.full(len(self.langs), np.inf), 1.0

    def _log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """For every character and language: log2 of its probability after the three before it."""
        rows, there = self.grams[-1].find(hashes(codes, ORDER))
        out = self.grams[-1].values[rows]
        left = np.flatnonzero(~there)
        out[left] = 0
        before = np.concatenate([[START], codes[:-1]]).astype(np.uint32)
        for size in range(ORDER - 1, -1, -1):
            rows, there = self.backoffs[size].find(hashes(before, size)[left])
            out[left[there]] += self.backoffs[size].values[rows[there]]
            if size:
                rows, there = self.grams[size - 1].find(hashes(codes, size)[left])
                out[left[there]] += self.grams[size - 1].values[rows[there]]
                left = left[~there]
        out[left] += self.floor
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and the texts' lengths."""
        bits, sizes = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            codes = letters_of(text)
            sizes[i] = max(0, len(codes) - ORDER + 1)
            for at in range(0, int(sizes[i]), BLOCK):
                waiting.append((i, codes[at : at + BLOCK + ORDER - 1]))
                size += len(waiting[-1][1])
                if size >= BLOCK:
                    self._add(bits, waiting)
                    waiting, size = [], 0
        self._add(bits, waiting)
        return bits / np.maximum(sizes, 1)[:, None], sizes

    def _add(self, bits: np.ndarray, parts: list[tuple[int, np.ndarray]]) -> None:
        if not parts:
            return
        costs = -self._log_probabilities(np.concatenate([codes for _, codes in parts]))
        ends = np.cumsum([len(codes) for _, codes in parts])
        starts = ends - [len(codes) for _, codes in parts]
        # Windows that reach from one text into the next don't count.
        for (i, _), start, end in zip(parts, starts, ends, strict=True):
            bits[i] += costs[start : end - ORDER + 1].sum(0, dtype=np.float64)

    def calibrate(self, texts: list[str | None], langs: list[str]) -> None:
        """Set the rejection limits and how sharply scores tell languages apart.

        A limit lies four standard deviations above the mean bits of a
        language's own texts. The sharpness is the one of a few powers of two
        that gives the true languages the highest likelihood.
        """
        bits, sizes = self.entropies(texts)
        true = np.array([self.langs.index(lang) for lang in langs], np.int64)
        for i in range(len(self.langs)):
            own = bits[(true == i) & (sizes > 0), i]
            if len(own) > 1:
                self.limits[i] = own.mean() + 4 * own.std()
        used = np.flatnonzero(sizes)
        if len(used):
            options = [2.0**k for k in range(-4, 8)]
            self.sharpness = max(
                options,
                key=lambda s: np.log(self.scores(bits, sizes, s)[used, true[used]] + 1e-9).sum(),
            )

    def scores(self, bits: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
        """How likely each language is, from the difference in bits to the best."""
        worse = bits - bits.min(1, keepdims=True)
        odds = np.exp2(-sharpness * np.sqrt(sizes)[:, None] * worse)
        return odds / odds.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float | None, bool]]:
        """Language, score, bits per character and rejection of each text."""
        bits, sizes = self.entropies(texts)
        best = bits.argmin(1)
        score = self.scores(bits, sizes, self.sharpness)
        return [
            (self.langs[k], float(score[i, k]), float(bits[i, k]), bool(bits[i, k] > self.limits[k]))
            if sizes[i]
            else (UNDETERMINED, 0.0, None, True)
            for i, k in enumerate(best.tolist())
        ]


def fit(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit the models on ``text`` and ``lang`` of a bounded sample of labelled rows.

    Texts are cut into parts of a hundredth of ``sample_chars``. Each language
    gets the first parts of all its texts, then the second ones and so on, until
    it has about ``sample_chars`` characters; of the last ones a hash of the row
    takes a share. Every tenth text is held back for calibration, but never a
    language's first one by that hash. Rows without language or letters are left out.
    """
    size = max(1, -(-sample_chars // PARTS))
    # The hash as a number from 0 to 1.
    place = F.shiftrightunsigned("key", 11) / 2.0**53
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("text", "lang", row_key(seed=1).alias("key"))
        .withColumn("place", place)
    )
    length = F.length("text")
    last = F.least(F.ceil(length / size), F.lit(PARTS)).cast("int") - 1
    parts = rows.select("lang", "place", length.alias("length"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
    chars = F.least(F.lit(size), F.col("length") - F.col("part") * size)
    sums = parts.groupBy("lang", "part").agg(F.sum(chars).alias("chars"), F.min("place").alias("first"))
    before = F.sum("chars").over(Window.partitionBy("lang").orderBy("part")) - F.col("chars")
    share = ((sample_chars - before) / F.col("chars")).alias("share")
    shares = (
        sums.select("lang", "part", "first", share)
        .where("share > 0")
        .groupBy("lang")
        .agg(
            F.min_by("first", "part").alias("first"),
            F.transform(F.array_sort(F.collect_list(F.struct("part", "share"))), lambda p: p["share"]).alias("shares"),
        )
    )
    is_first = F.col("place") == F.col("first")
    taken = F.filter(
        F.sequence(F.lit(0), F.least(last, F.size("shares") - 1)),
        lambda i: (F.col("place") <= F.get("shares", i)) | (is_first & (i == 0)),
    )
    piece = F.explode(F.transform(taken, lambda i: F.substring("text", i * size + 1, F.lit(size)))).alias("text")
    sample = rows.join(F.broadcast(shares), "lang").select("lang", "key", is_first.alias("is_first"), piece)
    held_back = (F.pmod(F.xxhash64("key"), F.lit(10)) == 0) & ~F.col("is_first")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[str]] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                counts.setdefault(lang, Counter()).update(gram_counts(texts))
        grams = [(lang, gram, n) for lang, c in counts.items() for gram, n in c.items()]
        columns = list(zip(*grams, strict=True)) or [(), (), ()]
        types = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "gram", "n"]
        )

    counted = sample.where(~held_back).select("lang", "text").mapInArrow(
        count, "lang string, gram string, n bigint"
    )
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        raise ValueError("there is no labelled text to learn languages from")
    model = LanguageModel(counts)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    kept = sample.where(held_back).withColumn("place", place).where(F.col("place") <= CALIBRATION_TEXTS)
    known = [r for r in kept.select("text", "lang").collect() if r["lang"] in model.langs]
    model.calibrate([r["text"] for r in known], [r["lang"] for r in known])
    return model


PREDICTION = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("bits_per_char", DoubleType()),
        StructField("rejected", BooleanType()),
    ]
)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document row's whole text, from nothing but the text.

    Returns ``doc_id``, ``lang_pred``, ``score`` from 0 to 1, ``bits_per_char``
    and ``rejected``, true if the text is unlike all known languages. Texts
    without a letter, null ones included, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predicted(texts: pa.Array) -> pa.Array:
        columns = list(zip(*shared.value.predict(texts.to_pylist()), strict=True)) or [()] * 4
        types = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], PREDICTION.names
        )

    return docs.select("doc_id", predicted.asNondeterministic()("text").alias("p")).select(
        "doc_id", "p.*"
    )
