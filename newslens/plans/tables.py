"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name: ``news``, ``search_requests``,
``topics`` and ``publisher_stems``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import ensure_job_settings, finely_reading, shared_dir
from newslens.sources import news as sources

# Example arguments for the single-topic jobs: the corpus' most covered topic
# as a user would type it (with its accents), and a related keyword typed in
# capitals without accents, which matches several stored spellings.
EXAMPLE_QUERY = "Jemolínhõ"
EXAMPLE_RELATED = "QUACHUFLECAO"

# The article table and the later deliveries, in the order of their arrival.
DELIVERIES = ["news", "news_delivery_1", "news_delivery_2", "news_delivery_3"]

# Publisher stems accepted by default; they are written into the plan.
MAX_STEMS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_news(spark: SparkSession, data_dir: str, name: str = "news") -> DataFrame:
    ensure_job_settings(spark)
    return sources.scan_news(spark, table_path(data_dir, name))


def load_news_finely(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_news`` in small parts, for jobs that sum up nearly as many groups as there are mentions.

    Each task keeps its groups in memory before they are shuffled, so what it
    reads bounds what it needs.
    """
    ensure_job_settings(spark)
    news = sources.scan_news(finely_reading(spark), table_path(data_dir, "news"))
    # The way of reading stays with the table; the union belongs to the caller's session.
    return spark.createDataFrame([], sources.NEWS_SCHEMA).unionByName(news)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return sources.scan_requests(spark, table_path(data_dir, "search_requests"))


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.scan_topics(spark, table_path(data_dir, "topics"))


def load_stems(spark: SparkSession, data_dir: str, max_stems: int = MAX_STEMS) -> list[str]:
    """Publisher stems in the order of their trial.

    They become part of every plan that names publishers, so a list of more
    than ``max_stems`` is refused; pass a higher limit to use one anyway.
    """
    stems = sources.scan_stems(spark, table_path(data_dir, "publisher_stems"))
    rows = (
        stems.where(F.col("stem").isNotNull())
        .orderBy("position", "stem")
        .limit(max_stems + 1)
        .collect()
    )
    if len(rows) > max_stems:
        raise ValueError(f"more than {max_stems} publisher stems; raise max_stems to use them")
    return [r.stem for r in rows]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/newslens/{name}-{uuid.uuid4().hex}"


__all__ = [
    "DELIVERIES",
    "EXAMPLE_QUERY",
    "EXAMPLE_RELATED",
    "load_news",
    "load_news_finely",
    "load_requests",
    "load_stems",
    "load_topics",
    "run_folder",
    "table_path",
]
