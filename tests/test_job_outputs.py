"""Jobs whose result is in the files they write, or is only fixed within an error bound."""

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from runnel.plans import cars, posts, reactions, text


def _arrivals(spark, scratch, table, lines, channel=None):
    """Made-up lines, one every 400 milliseconds, stored as an input table."""
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, value string")
    arrival = F.timestamp_millis(F.lit(1_700_000_000_000) + F.col("line_id") * 400)
    rows = rows.withColumn("arrival", arrival)
    if channel:
        rows = rows.withColumn("channel", F.lit(channel))
    rows.write.parquet(f"{scratch}/{table}.parquet")


def test_each_second_of_words_has_its_text_folder(spark, scratch):
    lines = ["red blue", "", "one two two", "last  word"]
    _arrivals(spark, scratch, "text_lines", lines, "chat")
    for _ in range(2):  # writing the batches again changes nothing
        text.word_batches_to_text(spark, scratch, f"{scratch}/words")
        stored = spark.read.text(f"{scratch}/words")
        found = defaultdict(Counter)
        for r in stored.collect():
            found[str(r["batch"])][r["value"]] += 1
        assert sorted(map(dict, found.values()), key=str) == sorted(
            [{"red": 1, "blue": 1, "": 1, "one": 1, "two": 2}, {"last": 1, "": 1, "word": 1}], key=str)


def test_car_messages_hold_the_whole_record(spark, small_root):
    found = Counter((r["key"], tuple(sorted(json.loads(r["value"]).items())))
                    for r in cars.cars_to_kafka_json(spark, small_root).collect())
    want = Counter()
    for r in cars.car_json_ingest(spark, small_root).collect():
        record = {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in r.asDict().items()
                  if v is not None and k in cars.CAR_FIELDS}
        want[(r["Name"].upper(), tuple(sorted(record.items())))] += 1
    assert found == want


def test_milestones_of_the_stream_equal_running_sums(spark, small_root):
    stream, bounded = posts.state_multi_output(spark, small_root), posts.storage_milestones(spark, small_root)
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, bounded.select(*stream.columns).collect()))


def test_processing_windows_hold_every_character(spark, small_root):
    lines = spark.read.parquet(f"{small_root}/text_lines.parquet")
    windows = text.chars_per_processing_window(spark, small_root).collect()
    assert sum(r["charCount"] for r in windows) == sum(len(r["value"] or "") for r in lines.collect())
    assert all(r["start"].second % 10 == 0 and (r["end"] - r["start"]).seconds == 10 for r in windows)


def test_quantiles_are_within_their_rank_error(spark, small_root):
    times = defaultdict(list)
    for r in reactions.clicks(spark, small_root).collect():
        times[r["subject"]].append(r["deltaTime"])
    found = reactions.reaction_time_quantiles(spark, small_root).collect()
    assert {r["subject"]: r["clicks"] for r in found} == {s: len(t) for s, t in times.items()}
    for r in found:
        ordered, n = sorted(times[r["subject"]]), r["clicks"]
        for q, value in ((0.5, r["median_ms"]), (0.95, r["p95_ms"])):
            at, slack = math.ceil(q * n) - 1, max(1, n // 100)
            assert value in ordered[max(0, at - slack):at + slack + 1]


def test_subject_summary_parses_each_message_once_and_counts_retries_once(spark, scratch):
    click = '{"subject":%s,"session":"%s","seq":%d,"deltaTime":%d,"sentAt":0}'
    # Invented messages: a click, its retry with another time, other clicks, and messages that cannot be read.
    values = [click % (1, "a", 1, 300), click % (1, "a", 1, 900), click % (1, "a", 2, 100), click % (1, "b", 1, 200),
              click % ("null", "a", 1, 5), click % ('"1"', "a", 3, 5), "{", "", None]
    rows = [("reactions", 0, i, None if v is None else v.encode()) for i, v in enumerate(values)] + [("lines", 0, 0, values[0].encode())]
    spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").write.parquet(f"{scratch}/kafka_messages.parquet")
    summary = reactions.reaction_subject_summary(spark, scratch)
    assert [tuple(r) for r in summary.collect()] == [(1, 2, 3, 200.0, 100, 300)]
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
