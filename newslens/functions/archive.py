"""Fields of web-archive replay links.

A replay link looks like
``https://<archive-host>/<seg>/<seg>/<yyyyMMddHHmmss>/<original URL>``. Split
on ``/`` and counted from 0, field 5 is the capture stamp, fields 6 onward the
original URL, field 8 the publisher host and the last non-empty field the
slug. Malformed links give null fields, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(archive: Column) -> Column:
    return F.split(archive, "/")


def capture_stamp(archive: Column) -> Column:
    return F.get(_parts(archive), 5)


def capture_date(archive: Column) -> Column:
    stamp = capture_stamp(archive)
    head = F.substring(stamp, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def capture_month(archive: Column) -> Column:
    """``yyyy/MM`` from the first six characters of the stamp, null unless six digits."""
    head = F.substring(capture_stamp(archive), 1, 6)
    return F.when(
        head.rlike("^[0-9]{6}$"), F.concat(F.substring(head, 1, 4), F.lit("/"), F.substring(head, 5, 2))
    )


def original_url(archive: Column) -> Column:
    parts = _parts(archive)
    return F.when(F.size(parts) > 6, F.array_join(F.slice(parts, 7, F.size(parts) - 6), "/"))


def host(archive: Column) -> Column:
    """Field 8 with every ``www.`` removed, wherever it stands."""
    return F.replace(F.get(_parts(archive), 8), F.lit("www."), F.lit(""))


def parse_archive_urls(df: DataFrame, col: str = "archive") -> DataFrame:
    """Add ``capture_date``, ``capture_month``, ``original_url`` and ``host``."""
    a = F.col(col)
    return df.select(
        "*",
        capture_date(a).alias("capture_date"),
        capture_month(a).alias("capture_month"),
        original_url(a).alias("original_url"),
        host(a).alias("host"),
    )


def slug(archive: Column) -> Column:
    """The last ``/`` field, or the one before it when the last is empty."""
    parts = _parts(archive)
    last = F.element_at(parts, -1)
    return F.when(last == "", F.try_element_at(parts, F.lit(-2))).otherwise(last)


def url_titles(df: DataFrame, col: str = "archive") -> DataFrame:
    """Add ``slug``, ``clean`` and ``title``.

    ``clean`` is the slug cut before its first ``?``, then before its first
    ``_``, less a leading ``dddd-dd-dd-``. ``title`` is ``lower(clean)`` when
    ``clean`` has a hyphen, otherwise the uncut slug.
    """
    s = slug(F.col(col))
    cut = F.substring_index(F.substring_index(s, "?", 1), "_", 1)
    clean = F.regexp_replace(cut, "^[0-9]{4}-[0-9]{2}-[0-9]{2}-", "")
    with_parts = df.withColumn("slug", s).withColumn("clean", clean)
    return with_parts.withColumn(
        "title", F.when(F.col("clean").contains("-"), F.lower("clean")).otherwise(F.col("slug"))
    )


def publisher_of(host_col: Column, stems: list[str]) -> Column:
    """First stem, in list order, found as a plain substring of the host; else null."""
    if not stems:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(s) for s in stems])
    return F.get(F.filter(arr, lambda s: F.instr(host_col, s) > 0), 0)
