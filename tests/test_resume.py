"""Streams over tables stored as folders: whole results, and a stop and restart on the same input."""

import datetime as dt
import os

import pytest

from runnel.plans import cars, reactions, stocks, text
from runnel.sources.tables import read_table


def _parts(df, root, name, numbers, parts=3):
    """Store some of ``parts`` shares of the rows as part files of the table ``name``."""
    for k, share in enumerate(df.randomSplit([1.0] * parts, seed=1)):
        if k in numbers:
            share.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("name,job", [
    ("text_lines", text.short_lines_stream), ("text_lines", text.running_line_count), ("car_records", cars.cars_by_origin),
    ("car_records", cars.car_json_ingest)])
def test_folder_of_part_files_equals_single_file(spark, small_root, scratch, name, job):
    _parts(read_table(spark, small_root, name), scratch, name, {0, 1, 2})
    want = job(spark, small_root).collect()
    assert want and sorted(job(spark, scratch).collect(), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name,job", [
    ("kafka_messages", lambda s, r, t: reactions.kafka_topic_read(s, r, t + "/out", t + "/checkpoint")),
    ("kafka_messages", lambda s, r, t: reactions.reactions_rolling_average(
        s, r, t + "/table", t + "/landing", t + "/rejects", t + "/checkpoint")),
    ("stock_lines", lambda s, r, t: stocks.stock_new_files_only(
        s, r, output=t + "/out", rejects=t + "/rejects", checkpoint=t + "/checkpoint"))])
def test_restart_takes_up_where_it_stopped(spark, small_root, scratch, name, job):
    rows = read_table(spark, small_root, name).limit(3000).persist()
    _parts(rows, scratch + "/early", name, {0, 1, 2})
    want = sorted(job(spark, scratch + "/early", scratch + "/once").collect(), key=str)
    _parts(rows, scratch + "/late", name, {0})
    first = job(spark, scratch + "/late", scratch + "/twice").count()
    _parts(rows, scratch + "/late", name, {1, 2})
    again = job(spark, scratch + "/late", scratch + "/twice").collect()
    assert 0 < first < len(again) and sorted(again, key=str) == want


def test_distinct_counts_are_close(spark, small_root):
    words = text._hourly_words(spark, small_root).distinct().groupBy("window_start").count()
    close = text.distinct_words_per_hour_approx(spark, small_root).join(words, "window_start")
    assert close.count() == words.count() > 0
    assert close.where("abs(distinct_words - count) > 0.1 * count").count() == 0
    clicks = reactions.clicks(spark, small_root).selectExpr("date_trunc('hour', sentAt) AS window_start", "subject")
    exact = clicks.distinct().groupBy("window_start").count()
    close = reactions.distinct_subjects_per_hour_approx(spark, small_root).join(exact, "window_start")
    assert close.count() == exact.count() > 0
    assert close.where("abs(subjects - count) > 0.1 * count").count() == 0


def test_schema_inference_and_latest_pairs(spark, scratch):
    values = ['{"Name":"a","Horsepower":1}', '{"Name":"b","Horsepower":1.5}', "{'Other':1}", '{"Cut":', None]
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(scratch + "/car_records.parquet")
    assert sorted(map(tuple, cars.car_json_schema_inference(spark, scratch).collect())) == [
        ("Horsepower", "double"), ("Name", "string")]
    at = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (15, 16)]
    spark.createDataFrame([(b"k", b"v", "t", 0, i, t, 0) for i, t in enumerate(at)],
                          "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                          "timestampType int").write.parquet(scratch + "/kafka_messages.parquet")
    assert [tuple(r) for r in reactions.kafka_pairs_latest(spark, scratch).collect()] == [("t", 0, 1, "k", "v")]
