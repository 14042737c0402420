"""Queries that stay up: files picked up between triggers, continuous processing, a stop midway, logged event times."""

import datetime as dt
import time

from runnel.plans import cars
from runnel.plans.colors import watermarked_counts_stream
from runnel.plans.reactions import passthrough_continuous
from runnel.sources.files import csv_stream, text_stream
from runnel.sources.tables import stream_table
from runnel.streaming.event_times import EventTimeLog
from runnel.streaming.runner import start


def _wait(until, seconds=60):
    end = time.time() + seconds
    while not until() and time.time() < end:
        time.sleep(0.2)
    assert until()


def test_interval_trigger_picks_up_files_as_they_land(spark, scratch):
    drop = lambda lines: spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
    drop(["a", "b"])
    query = start(text_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint", trigger={"processingTime": "1 second"})
    rows = lambda: sorted(r["value"] for r in spark.read.schema("value string").parquet(f"{scratch}/out").collect())
    try:
        _wait(lambda: query.lastProgress and query.lastProgress.batchId >= 0 and rows() == ["a", "b"])
        drop(["c", "a"])
        _wait(lambda: rows() == ["a", "a", "b", "c"])
        assert query.isActive
    finally:
        query.stop()


def test_continuous_trigger_passes_rows_through(spark, scratch):
    rate = spark.readStream.format("rate").option("rowsPerSecond", 50).option("numPartitions", 1).load()
    records = rate.selectExpr("0 AS partition", "value AS offset", "concat('line ', value) AS value")
    query = passthrough_continuous(records, "memory", {"queryName": "passed_through"}, f"{scratch}/checkpoint", "1 second")
    try:
        _wait(lambda: spark.table("passed_through").count() >= 20)
    finally:
        query.stop()
    rows = spark.table("passed_through").collect()
    assert [r["value"] for r in sorted(rows, key=lambda r: r["offset"])] == [f"line {i}" for i in range(len(rows))]


def test_text_files_hold_each_name_once_after_a_stop_midway(spark, scratch):
    names = [f"car {i}" for i in range(40)] + ["", "two\nlines"]
    rows = spark.createDataFrame([(i, f'{{"Name": "{n}"}}'.replace("\n", "\\n")) for i, n in enumerate(names)], "record_id long, value string")
    rows.repartition(8).write.parquet(f"{scratch}/car_records.parquet")
    folder, checkpoint = f"{scratch}/names", f"{scratch}/checkpoint"
    slow = cars.decode_cars(stream_table(spark, scratch, "car_records", max_files_per_trigger=1)).select("Name")
    query = (slow.selectExpr("coalesce(Name, '') AS value").writeStream.format("text").option("path", folder)
             .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
    _wait(lambda: query.lastProgress and query.lastProgress.batchId >= 1)
    query.stop()
    assert 0 < spark.read.text(folder).count() < len(names)
    found = cars.car_names_to_text(spark, scratch, folder, checkpoint)
    assert sorted(r["value"] for r in found.collect()) == sorted([*names[:-1], "two", "lines"])


def test_csv_folder_is_read_with_its_schema(spark, scratch):
    lines = ["QA,May 12 2005,229.50", "QB,Jan 1 2001,n/a"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    from runnel.operators.decode import STOCK_SCHEMA
    query = start(csv_stream(spark, f"{scratch}/in", STOCK_SCHEMA), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    rows = {r["company"]: (r["date"], r["value"], r["_corrupt"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert rows == {"QA": (dt.date(2005, 5, 12), 229.5, None), "QB": (dt.date(2001, 1, 1), None, lines[1])}


def test_event_times_of_each_batch_are_logged(spark, scratch):
    log, second = EventTimeLog(spark, f"{scratch}/log"), lambda s: dt.datetime(2024, 3, 1, 0, 0, s)
    spark.streams.addListener(log)
    try:
        for number, seconds in enumerate([(10, 4), (7,), (20,)]):
            rows = spark.createDataFrame([(second(s), "red") for s in seconds], "event_time timestamp, color string")
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            events = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
            start(watermarked_counts_stream(events), f"{scratch}/out", f"{scratch}/checkpoint", query_name="counts").awaitTermination()
            _wait(lambda: log.read().count() == number + 1 if number or time.sleep(2) is None else False)
    finally:
        spark.streams.removeListener(log)
    found = [(r["rows"], r["min"], r["max"], r["watermark"]) for r in log.read().orderBy("batch_id").collect()]
    epoch = dt.datetime(1970, 1, 1)
    # The delay is two seconds, and the event of second 7 does not move the watermark back.
    assert found == [(2, second(4), second(10), epoch), (1, second(7), second(7), second(8)), (1, second(20), second(20), second(8))]
