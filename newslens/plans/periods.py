"""Keywords and tone of topics in any range of years, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.functions.text import normalize_col
from newslens.operators import topics
from newslens.plans.tables import load_news, load_topics, run_folder
from newslens.session import written

FIRST_YEAR, LAST_YEAR = 1998, 2024
# Sketch sizes: distinct keywords to about 1% (exact for a few hundred), ranks to about 0.3%.
KEYWORD_SKETCH = 14
TONE_SKETCH = 2000


def monthly_summaries(articles: DataFrame) -> DataFrame:
    """A summary of each topic's articles per valid month; summaries of several months can be merged.

    Holds the number of ``articles``, of those with a tone (``scored``), and two
    sketches: ``keywords``, the distinct normalised keywords other than the
    topic itself, and ``tones``.
    """
    dated = articles.withColumn("month", month_of("timestamp")).where("month is not null")
    counts = dated.groupBy("topic", "month").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("sentiment").alias("scored"),
        F.kll_sketch_agg_double("sentiment", TONE_SKETCH).alias("tones"),
    )
    spellings = dated.select("topic", "month", F.explode(F.map_keys("keywords")).alias("keyword")).distinct()
    words = spellings.select("topic", "month", normalize_col("keyword").alias("word"))
    related = words.where((F.col("word") != "") & (F.col("word") != F.col("topic")))
    sketches = related.groupBy("topic", "month").agg(F.hll_sketch_agg("word", KEYWORD_SKETCH).alias("keywords"))
    return counts.join(sketches, ["topic", "month"], "left")


def period_profiles(summaries: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every range of whole years from ``first`` to ``last`` in which a topic has articles.

    Returns ``topic``, ``from_year``, ``to_year``, the exact number of
    ``articles``, about how many ``keywords`` occur with the topic, and the tone's
    ``p10``, ``p50`` and ``p90`` (null if no article has a tone). Months are merged
    to years once; each range then adds one year to the range before it.
    """
    scored = F.when(F.col("scored") > 0, F.col("tones"))
    years = written(
        summaries.groupBy("topic", F.year("month").alias("to_year"))
        .agg(
            F.sum("articles").alias("articles"),
            # The union of no sketches would be one of another size.
            F.when(F.count("keywords") > 0, F.hll_union_agg("keywords")).alias("keywords"),
            F.sum("scored").alias("scored"),
            F.kll_merge_agg_double(scored, TONE_SKETCH).alias("tones"),
        )
        .where(F.col("to_year").between(first, last))
    )
    starts = years.select("topic").distinct().withColumn(
        "from_year", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    ranges = starts.withColumn("to_year", F.explode(F.sequence("from_year", F.lit(last))))
    so_far = Window.partitionBy("topic", "from_year").orderBy("to_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = ranges.join(years, ["topic", "to_year"], "left").select(
        "topic",
        "from_year",
        "to_year",
        F.sum("articles").over(so_far).alias("articles"),
        F.hll_sketch_estimate(F.hll_union_agg("keywords").over(so_far)).alias("keywords"),
        F.sum("scored").over(so_far).alias("scored"),
        F.kll_merge_agg_double(F.when(F.col("scored") > 0, F.col("tones")), TONE_SKETCH).over(so_far).alias("tones"),
    )
    quantiles = [
        F.when(F.col("scored") > 0, F.kll_sketch_get_quantile_double("tones", F.lit(p / 100))).alias(f"p{p}")
        for p in (10, 50, 90)
    ]
    found = merged.where("articles > 0")
    return found.select(
        "topic", "from_year", "to_year", "articles", F.coalesce("keywords", F.lit(0).cast("bigint")).alias("keywords"), *quantiles
    )


def any_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listed topics' monthly summaries and answer every range of years from them."""
    wanted = topics.normalized_topics(load_topics(spark, data_dir))
    path = run_folder(spark, "monthly-summaries")
    monthly_summaries(topics.articles_for_topics(load_news(spark, data_dir), wanted)).write.parquet(path)
    return period_profiles(spark.read.parquet(path))
