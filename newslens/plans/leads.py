"""Topics whose coverage rises and falls some months before another's."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.operators import topics
from newslens.plans.tables import load_news
from newslens.session import written

FIRST, LAST = "1998-01-01", "2024-12-01"
LAGS = 12
LEAST_MONTHS = 24
# Possible leaders that all topics are compared with at once.
BLOCK = 4096

BEST = "topic string, leader string, lag int, correlation double"


def _months(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def monthly_counts(news: DataFrame, first: str, last: str) -> DataFrame:
    """``topic`` and ``months``, pairs of a month's number from ``first`` on and the topic's articles in it."""
    start, end = (F.lit(x).cast("date") for x in (first, last))
    dated = topics.all_topic_articles(news).select("topic", month_of("timestamp").alias("month")).where(F.col("month").between(start, end))
    counts = dated.groupBy("topic", (_months(F.col("month")) - _months(start)).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("topic").agg(F.collect_list(F.struct("at", "n")).alias("months"))


def changes(months: list[list[dict]], size: int) -> np.ndarray:
    """A row for each topic: how its articles changed from month to month."""
    counts = np.zeros((len(months), size))
    for row, found in zip(counts, months, strict=True):
        for month in found:
            row[month["at"]] = month["n"]
    return np.diff(counts, axis=1)


def correlations(later: np.ndarray, earlier: np.ndarray, lag: int) -> np.ndarray:
    """Of each later row with each earlier one, ``lag`` months apart; -2 where a side never varies."""
    y, x = later[:, lag:], earlier[:, : earlier.shape[1] - lag]
    n = y.shape[1]
    # Sums of whole numbers are exact, so equal correlations stay equal.
    spread_y, spread_x = (n * (v * v).sum(1) - v.sum(1) ** 2 for v in (y, x))
    shared = n * (y @ x.T) - np.outer(y.sum(1), x.sum(1))
    scale = np.sqrt(np.outer(spread_y, spread_x))
    return np.round(np.divide(shared, scale, out=np.full(scale.shape, -2.0), where=scale > 0), 6)


def _compare(leaders: Broadcast, size: int, lags: int):
    """The best of some leaders for each topic; of equal ones the first, with the smallest lag."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, earlier = leaders.value
        for batch in batches:
            topic = batch.column("topic").to_pylist()
            later = changes(batch.column("months").to_pylist(), size)
            itself = np.array(topic, object)[:, None] == np.array(names, object)[None, :]
            best = np.full((len(topic), len(names)), -2.0)
            best_lag = np.zeros(best.shape, int)
            for lag in range(1, lags + 1):
                found = np.where(itself, -2.0, correlations(later, earlier, lag))
                better = found > best
                best[better], best_lag[better] = found[better], lag
            at = best.argmax(1)
            rows = [
                {"topic": t, "leader": names[j], "lag": int(best_lag[i, j]), "correlation": float(best[i, j])}
                for i, (t, j) in enumerate(zip(topic, at, strict=True))
                if best[i, j] > -2
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("topic", pa.string()), ("leader", pa.string()), ("lag", pa.int32()), ("correlation", pa.float64())]))

    return run


def find_leads(
    news: DataFrame, first: str = FIRST, last: str = LAST, lags: int = LAGS, least_months: int = LEAST_MONTHS, block: int = BLOCK
) -> DataFrame:
    """For each topic the other one whose monthly changes best match its own some months later.

    Topics with articles in ``least_months`` months take part. Every topic is
    compared with all others, a block of them at a time. Returns ``topic``,
    ``leader``, ``lag`` in months and the ``correlation``.
    """
    spark = news.sparkSession
    size = spark.range(1).select(_months(F.lit(last).cast("date")) - _months(F.lit(first).cast("date")) + 1).first()[0]
    series = written(monthly_counts(news, first, last).where(F.size("months") >= least_months))
    blocks = max(1, ceil(series.count() / block))
    found = []
    for i in range(blocks):
        own = series.where(F.pmod(F.xxhash64("topic"), F.lit(blocks)) == i).collect()  # a block, about
        own.sort(key=lambda r: r["topic"])
        shared = spark.sparkContext.broadcast(([r["topic"] for r in own], changes([r["months"] for r in own], size)))
        if own:
            found.append(series.repartition("topic").mapInArrow(_compare(shared, size, lags), BEST))
    if not found:
        return spark.createDataFrame([], BEST)
    order = F.struct((-F.col("correlation")).alias("c"), "leader", "lag")
    return reduce(DataFrame.unionByName, found).groupBy("topic").agg(F.min(order).alias("best")).select(
        "topic", "best.leader", "best.lag", (-F.col("best.c")).alias("correlation")
    )


def topic_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic that best announces each topic's ups and downs."""
    return find_leads(load_news(spark, data_dir))
