"""Month numbers (``yyyyMM``), calendar months and their Portuguese labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-case Portuguese month names, January to December.
MONTH_NAMES_PT = [
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
]


def month_of(timestamp: Column | str) -> Column:
    """First day of the month for a six-digit ``yyyyMM`` with month 1-12, else null."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    valid = ts.between(100000, 999999) & (ts % 100).between(1, 12)
    return F.when(valid, F.make_date(F.floor(ts / 100).cast("int"), (ts % 100).cast("int"), F.lit(1)))


def is_valid_month(timestamp: Column | str) -> Column:
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return ts.between(100000, 999999) & (ts % 100).between(1, 12)


def parse_months(df: DataFrame, col: str = "timestamp", out: str = "month") -> DataFrame:
    """Add ``out``: the calendar month of ``col``, null for invalid months."""
    return df.withColumn(out, month_of(col))


def month_label(month: Column | str) -> Column:
    """Label such as ``março de 2020`` for a date column."""
    d = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.concat(
        F.element_at(names, F.month(d)), F.lit(" de "), F.lpad(F.year(d).cast("string"), 4, "0")
    )


def month_labels(df: DataFrame, col: str = "month", out: str = "label") -> DataFrame:
    return df.withColumn(out, month_label(col))


def ranked_text(keywords: Column | str, sep: str = "<br>") -> Column:
    """Number an ordered keyword list as ``1. a<sep>2. b``; ``-`` when the list is null."""
    arr = F.col(keywords) if isinstance(keywords, str) else keywords
    numbered = F.transform(
        arr, lambda k, i: F.concat((i + 1).cast("string"), F.lit(". "), k)
    )
    return F.coalesce(F.array_join(numbered, sep), F.lit("-"))


def dense_months(series: DataFrame, keys: list[str], month: str = "month") -> DataFrame:
    """Every calendar month from each key group's first to last month, inclusive.

    Returns ``keys + [month]``; the caller left-joins its values back. The
    span per group is bounded by the calendar, not by the data volume.
    """
    spans = series.where(F.col(month).isNotNull()).groupBy(*keys).agg(
        F.min(month).alias("_first"), F.max(month).alias("_last")
    )
    return spans.select(
        *keys,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(month),
    )
