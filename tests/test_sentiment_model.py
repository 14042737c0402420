import os

from pyspark.sql import functions as F

from runnel.plans.sentiment_model import LABELS, label_lines, text_sentiment_model, train, usable_ratings


def test_usable_ratings(spark):
    rows = [("a", "Positive"), ("b", " neutral\t"), ("c", "both"), ("d", None), ("e", ""), ("f", "?"), ("g", "NEGATIVE"), (None, "neutral")]
    found = usable_ratings(spark.createDataFrame(rows, "value string, label string")).collect()
    assert {r["value"]: LABELS[int(r["label"])] for r in found} == {"a": "positive", "b": "neutral", "g": "negative"}


def test_held_out_ratings(spark, data_dir):
    rated = spark.read.parquet(os.path.join(data_dir, "sf0.1", "rated_lines.parquet"))
    rated = usable_ratings(rated).withColumn("line_id", F.xxhash64("value")).cache()
    held_out = F.pmod("line_id", F.lit(5)) == 0  # by text, so that a line's ratings are all on one side
    found = label_lines(train(rated.where(~held_out)), rated.where(held_out)).distinct().withColumnRenamed("label", "given")
    answers = [(r["given"], LABELS[int(r["label"])]) for r in found.join(rated, "line_id").collect()]
    right, n = sum(a == b for a, b in answers), len(answers)
    assert n > 3000 and right / n >= 0.75, right / n


def test_every_chat_line_is_labelled(spark, small_root):
    found = text_sentiment_model(spark, small_root)
    lines = spark.read.parquet(f"{small_root}/text_lines.parquet").where("channel = 'chat'")
    assert found.count() == lines.count()
    assert lines.join(found, "line_id").groupBy("value").agg(F.countDistinct("label").alias("n")).where("n != 1").isEmpty()


def test_without_ratings_there_is_no_label(spark):
    rated = spark.createDataFrame([("a", "?")], "value string, label string")
    lines = spark.createDataFrame([(1, "a")], "line_id long, value string")
    assert [tuple(r) for r in label_lines(train(usable_ratings(rated)), lines).collect()] == [(1, None)]
