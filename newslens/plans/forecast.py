"""How many articles each topic can expect in the months to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.operators import topics
from newslens.plans.tables import load_news

# Months after which an article weighs half as much for the forecast.
HALF_LIFE = 12
# Years that show how coverage is spread over the calendar.
SEASON_YEARS = 5

TESTED, NEXT = "2024-01-01", "2025-01-01"


def monthly_articles(news: DataFrame) -> DataFrame:
    """``n`` articles of every searchable topic in each valid month that has any."""
    dated = topics.all_topic_articles(news).select("topic", month_of("timestamp").alias("month"))
    return dated.where("month is not null").groupBy("topic", "month").agg(F.count(F.lit(1)).alias("n"))


def forecast_year(counts: DataFrame, start: str, half_life: float = HALF_LIFE) -> DataFrame:
    """Expected articles of each topic in the twelve months from ``start`` on.

    Only ``counts`` (``topic``, ``month``, ``n``) of earlier months are used. A
    topic's level is the mean of its months, where recent ones weigh more; the
    calendar month then raises or lowers it as in the whole corpus. Returns
    ``topic``, ``month`` and ``forecast`` for topics with articles before ``start``.
    """
    first = F.lit(start).cast("date")
    known = counts.where(F.col("month") < first)
    fade = 0.5 ** (1 / half_life)
    # The weights of all past months, however many, add up to fade / (1 - fade).
    weight = F.pow(F.lit(fade), F.months_between(first, "month")) * ((1 - fade) / fade)
    levels = known.groupBy("topic").agg(F.sum(F.col("n") * weight).alias("level"))

    recent = known.where(F.col("month") >= F.add_months(first, -12 * SEASON_YEARS))
    season = recent.groupBy(F.month("month").alias("number")).agg(F.sum("n").alias("n"))
    # The window holds twelve rows at most.
    season = season.select("number", (12 * F.col("n") / F.expr("sum(n) over ()")).alias("factor"))
    months = F.explode(F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month")))
    ahead = levels.select("topic", "level", months.alias("month")).withColumn("number", F.month("month"))
    return ahead.join(F.broadcast(season), "number", "left").select(
        "topic", "month", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast")
    )


def coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast for 2025, and one for 2024 made without its articles beside their number."""
    counts = monthly_articles(load_news(spark, data_dir))
    tested = forecast_year(counts, TESTED).join(counts, ["topic", "month"], "left")
    tested = tested.select("topic", "month", F.coalesce("n", F.lit(0).cast("bigint")).alias("articles"), "forecast")
    known = counts.where(F.col("month") < F.lit(TESTED).cast("date")).select("topic").distinct()
    coming = forecast_year(counts, NEXT).join(known, "topic", "left_semi")
    return tested.unionByName(
        coming.select("topic", "month", F.lit(None).cast("bigint").alias("articles"), "forecast")
    )
