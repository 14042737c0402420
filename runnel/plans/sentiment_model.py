"""Sentiment labels for streamed chat text, learned from lines that people have rated.

A Spark ML pipeline (hashed word counts, multinomial logistic regression) is
fitted on the ratings.  It is a plain transformer, so
it labels the chat stream micro-batch by micro-batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import stream_result

LABELS = ["negative", "neutral", "positive"]


def usable_ratings(rated: DataFrame) -> DataFrame:
    """The ratings whose label, without outer white space and case, is one of ``LABELS``: ``value`` and ``label``'s number."""
    name = F.lower(F.regexp_replace("label", r"^\s+|\s+$", ""))
    number = F.array_position(F.array(*map(F.lit, LABELS)), name) - 1
    return rated.select("value", number.cast("double").alias("label")).where("label >= 0 AND value IS NOT NULL")


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Rare words tell as much as common ones, so features are not scaled by how often they occur."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="value", outputCol="tokens", pattern=r"\s+", gaps=True, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.0001, standardization=False),
    ])


def train(ratings: DataFrame) -> PipelineModel | None:
    """Fit on usable ratings; None if there are none.  Repeated ratings of a line all count."""
    return None if ratings.isEmpty() else sentiment_pipeline().fit(ratings)


def label_lines(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    """The ``line_id`` of each line and the label that a rater would most likely give; null without a model."""
    name: Column = F.lit(None).cast("string")
    if model:
        lines = model.transform(lines.select("line_id", "value"))
        name = F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int"))
    return lines.select("line_id", name.alias("label"))


def text_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Label every streamed chat line as the raters of similar lines would."""
    model = train(usable_ratings(read_table(spark, root, "rated_lines", ["value", "label"])))
    chat = stream_table(spark, root, "text_lines").where(F.col("channel") == "chat")
    return stream_result(spark, label_lines(model, chat), "sentiment-model", "append")
