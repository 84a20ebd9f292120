"""Checking deliveries of articles before they are taken in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions import archive
from newslens.functions.months import month_of
from newslens.functions.text import is_normal_form
from newslens.plans.tables import DELIVERIES, load_news, run_folder
from newslens.sources.news import NEWS_SCHEMA

REPEAT = "repeat"


def article_faults() -> dict[str, Column]:
    """What can be wrong with a single article, by the name of the fault."""
    link, tone, topics = F.col("archive"), F.col("sentiment"), F.col("significant_keywords")
    return {
        "month": month_of("timestamp").isNull(),
        "link": archive.capture_date(link).isNull() | archive.host(link).isNull(),
        "tone": tone.isNull() | ~tone.between(-1, 1),
        "keywords": F.col("keywords").isNull() | (F.size("keywords") == 0),
        "topics": ~F.coalesce(F.exists(topics, lambda t: F.coalesce(is_normal_form(t), F.lit(False))), F.lit(False)),
    }


def faulty_articles(tables: list[DataFrame]) -> DataFrame:
    """Articles with faults in ``tables``, which are given in the order of their arrival.

    Equal articles of a table are one row with their number, ``articles``. All
    of them but the first that arrived have the fault ``repeat``, so an article
    can have two rows: with and without it. ``delivery`` is the table's place in
    the list; ``faults`` names what is wrong. ``keywords`` are the map's entries in
    order, because maps themselves can't be compared.
    """
    entries = {"keywords": F.array_sort(F.map_entries("keywords"))}
    rows = [
        t.select(*NEWS_SCHEMA.names).withColumns({**entries, "delivery": F.lit(i)})
        for i, t in enumerate(tables)
    ]
    held = [F.count_if(F.col("delivery") == i).alias(f"n{i}") for i in range(len(tables))]
    different = reduce(DataFrame.unionByName, rows).groupBy(*NEWS_SCHEMA.names).agg(*held)
    named = [F.when(wrong, F.lit(name)) for name, wrong in article_faults().items()]
    checked = different.withColumn("own", F.array_compact(F.array(*named)))

    def parts(i: int) -> list[Column]:
        earlier = sum((F.col(f"n{j}") for j in range(i)), F.lit(0))
        first = F.when((earlier == 0) & (F.col(f"n{i}") > 0), 1).otherwise(0).cast("bigint")
        repeated = F.array_append("own", F.lit(REPEAT))
        return [
            F.struct(F.lit(i).alias("delivery"), faults.alias("faults"), n.alias("articles"))
            for faults, n in ((F.col("own"), first), (repeated, F.col(f"n{i}") - first))
        ]

    each = F.explode(F.array(*(p for i in range(len(tables)) for p in parts(i)))).alias("part")
    found = checked.select(each, *NEWS_SCHEMA.names)
    return found.where("part.articles > 0 and size(part.faults) > 0").select("part.*", *NEWS_SCHEMA.names)


def check_deliveries(archived: DataFrame, deliveries: list[DataFrame], path: str) -> DataFrame:
    """Count the faults of each delivery and set them beside the archive's usual rate.

    The faulty articles are written to ``path``, a folder for each delivery (0:
    the archive itself). Returns one row per ``delivery``, from 1, and ``fault``:
    the ``articles`` that have it, their ``share`` of the delivery and the
    ``usual`` share in the archive. Shares of an empty table are null.
    """
    tables = [archived, *deliveries]
    faulty_articles(tables).write.partitionBy("delivery").parquet(path)
    spark = archived.sparkSession
    schema = "faults array<string>, articles bigint, delivery int"
    stored = spark.read.schema(schema).parquet(path)
    counts = stored.select("delivery", F.explode("faults").alias("fault"), "articles")
    counts = counts.groupBy("delivery", "fault").agg(F.sum("articles").alias("articles"))
    sizes = [(i, t.count()) for i, t in enumerate(tables)]
    grid = spark.createDataFrame(
        [(i, n, fault) for i, n in sizes for fault in (*article_faults(), REPEAT)],
        "delivery int, n bigint, fault string",
    )
    found = grid.join(counts, ["delivery", "fault"], "left").select(
        "delivery", "fault", F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles"), "n"
    )
    shares = found.select("delivery", "fault", "articles", F.try_divide("articles", "n").alias("share"))
    usual = shares.where("delivery = 0").select("fault", F.col("share").alias("usual"))
    return shares.where("delivery > 0").join(usual, "fault").select("delivery", "fault", "articles", "share", "usual")


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of the three deliveries, compared with those of the archive."""
    archived, *deliveries = (load_news(spark, data_dir, name) for name in DELIVERIES)
    return check_deliveries(archived, deliveries, run_folder(spark, "faulty-articles"))
