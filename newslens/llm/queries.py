"""The training-data operators over the tables of a data folder, one function a job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import (
    decontamination,
    language,
    licenses,
    lines,
    mixing,
    quality,
    scoring,
    sharding,
    simhash,
    tokens,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements and whether it passes the base and the strict policy."""
    ledger = quality.quality_ledger(_documents(spark, data_dir))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STRICT).alias("kept"),
        "fail_bits",
    )


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Words and word pieces of each document.

    ``model`` is a SentencePiece file; the default is one in ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(_documents(spark, data_dir), tokens.load_pieces(path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    plan = mixing.mixing_plan(_documents(spark, data_dir))
    taken = (F.col("copies") * F.col("size")).cast("bigint").alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken)


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards are even in bytes."""
    return sharding.shard_documents(_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(_documents(spark, data_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.license_notices(_documents(spark, data_dir)).drop("row_key")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    found = lines.drop_shared_lines(_documents(spark, data_dir))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return found.select("doc_id", "n_lines", "n_dropped", kept)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", digits, "component_id")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scoring.score_texts(_documents(spark, data_dir), ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
