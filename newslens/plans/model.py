"""Learning article tone from keyword counts, and scoring articles that arrived without one.

An article's tone is modelled as the mention-weighted mean of its keywords'
tones. These are fitted together by ridge regression, so that a keyword isn't
credited with the tone of those it tends to stand beside. Keywords are hashed
into a fixed number of features, which bounds the model at any vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.months import month_of
from newslens.functions.text import with_normal_forms
from newslens.plans.tables import load_news, run_folder
from newslens.session import checkpointed

SPLIT_MONTH = "2023-01-01"
FEATURES = 1 << 18
# Articles' worth of belief that a keyword has no tone of its own.
RIDGE = 0.05
MAX_ITERATIONS = 25
# An article's mentions are written as about this many words.
PARTS = 100


def _with_words(news: DataFrame) -> DataFrame:
    """Add ``_words``, an article's normalised keywords, each repeated in proportion to its mentions."""
    counted = F.filter(F.map_entries("keywords"), lambda e: e["value"] > 0)
    entries = news.withColumn("_counted", counted).withColumn("_keys", F.col("_counted.key"))
    total = F.aggregate("_counted", F.lit(0.0), lambda sum_, e: sum_ + e["value"])
    rows = with_normal_forms(entries.withColumn("_total", total), "_keys", "_forms")

    def repeat(word: Column, entry: Column) -> Column:
        times = F.ceil(entry["value"] * PARTS / F.col("_total")).cast("int")
        return F.array_repeat(word, F.when(word == "", 0).otherwise(times))

    repeated = F.zip_with("_forms", "_counted", repeat)
    return rows.withColumn("_words", F.coalesce(F.flatten(repeated), F.array().cast("array<string>"))).drop(
        "_counted", "_keys", "_total", "_forms"
    )


def with_features(news: DataFrame) -> DataFrame:
    """Add ``month`` and ``features``, the share of each hashed keyword in the article's mentions."""
    rows = _with_words(news).withColumn("month", month_of("timestamp"))
    counted = HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_counts").transform(rows)
    shares = Normalizer(p=1.0, inputCol="_counts", outputCol="features").transform(counted)
    return shares.drop("_words", "_counts")


@dataclass
class ToneModel:
    regression: LinearRegressionModel | None
    metrics: DataFrame
    scored: DataFrame


def train_tone_model(news: DataFrame, split: str = SPLIT_MONTH) -> ToneModel:
    """Fit before ``split``, evaluate from ``split`` on, score the articles without tone.

    Without any article to learn from, all predictions are null.
    """
    toned = with_features(news.where("sentiment is not null")).where("month is not null")
    labelled = checkpointed(toned.select("month", "sentiment", "features"))
    early = F.col("month") < F.lit(split).cast("date")
    train = labelled.where(early)
    n, mean = train.agg(F.count(F.lit(1)), F.avg("sentiment")).first()
    model = None
    if n:
        model = LinearRegression(
            labelCol="sentiment",
            predictionCol="predicted_sentiment",
            regParam=RIDGE / n,
            standardization=False,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
        ).fit(train.select("features", "sentiment"))

    def predict(articles: DataFrame) -> DataFrame:
        if model is None:
            return articles.withColumn("predicted_sentiment", F.lit(None).cast("double"))
        return model.transform(articles)

    def error(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("sentiment") - prediction, 2)))

    metrics = predict(labelled.where(~early)).agg(
        F.lit(n).cast("bigint").alias("train_articles"),
        F.count(F.lit(1)).alias("test_articles"),
        error(F.lit(mean)).alias("baseline_rmse"),
        error(F.col("predicted_sentiment")).alias("rmse"),
    )
    scored = predict(with_features(news.where("sentiment is null"))).select(
        "timestamp", "source", "keywords", "significant_keywords", "archive", "predicted_sentiment"
    )
    return ToneModel(model, metrics, scored)


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate, write predicted tone for unscored articles; returns the metrics row."""
    result = train_tone_model(load_news(spark, data_dir))
    result.scored.write.parquet(run_folder(spark, "predicted-sentiment"))
    return result.metrics
