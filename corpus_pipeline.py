"""From raw documents to training shards.

Quality rules, near-duplicates, benchmark passages, the mix of sources and the
shards follow each other. Every stage reads what the stage before it wrote, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from newslens.llm import decontamination, mixing, quality, sharding, simhash
from newslens.session import shared_dir, written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules.

    The ledger of all documents is stored below the shared folder, so another
    policy can be applied to it without reading the texts again.
    """
    return quality.passing(written(quality.judged(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_benchmark(docs, benchmark)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources by weight; a small source's documents come up to three times."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents and their shard."""
    return sharding.with_shard(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written below ``spark.checkpoint.dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
