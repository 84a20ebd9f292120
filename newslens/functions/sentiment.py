"""Tone classes and the 0-100 gauge value of a sentiment score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Five tone classes, most negative first, as shown on the graph.
SENTIMENT_CLASSES = ["muito negativo", "negativo", "neutro", "positivo", "muito positivo"]


def sentiment_class(sentiment: Column | str) -> Column:
    """First that applies: <= -0.75, <= -0.25, < 0.25, < 0.75, otherwise."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return (
        F.when(s <= -0.75, SENTIMENT_CLASSES[0])
        .when(s <= -0.25, SENTIMENT_CLASSES[1])
        .when(s < 0.25, SENTIMENT_CLASSES[2])
        .when(s < 0.75, SENTIMENT_CLASSES[3])
        .when(s.isNotNull(), SENTIMENT_CLASSES[4])
    )


def sentiment_percent(sentiment: Column | str) -> Column:
    """``(s + 1) / 2 * 100``, not clamped."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return (s + F.lit(1.0)) / F.lit(2.0) * F.lit(100.0)


def sentiment_classes(df: DataFrame, col: str = "sentiment") -> DataFrame:
    return df.withColumn("sentiment_class", sentiment_class(col))
