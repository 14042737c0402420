"""Landing all topics in typed tables, and the table of current cars: results worked out by hand, restarts, replays."""

import datetime as dt
import json
import os

from runnel.plans.topics import CURRENT_CARS, TOPIC_TABLES, kafka_cars_current, kafka_topics_to_tables, read_topics
from runnel.streaming.upserts import UpsertTable

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _message(topic, partition, offset, value, key=b"k", minute=0):
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return key, value, topic, partition, offset, dt.datetime(2024, 3, 1, 0, minute), 0


def _append(spark, root, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "kafka_messages.parquet"))


CLICK = {"subject": 1, "session": "s1", "seq": 1, "deltaTime": 300, "sentAt": 1709251200000}
# Invented messages: good ones, and each way for one to be unreadable.
FIRST = [
    _message("reactions", 0, 5, CLICK), _message("reactions", 0, 6, CLICK), _message("reactions", 0, 7, {**CLICK, "seq": "1"}),
    _message("reactions", 1, 0, None), _message("lines", 0, 1, b""), _message("lines", 0, 2, b"\xff"),
]
SECOND = [
    _message("lines", 0, 3, "é".encode(), None), _message("lines", 0, 9, None), _message("cars", 0, 0, {"Name": "a"}),
    _message("cars", 0, 1, {"Name": 5}), _message("cars", 0, 2, b'{"Name":"a\xff"}'), _message("other", 3, 4, {"Name": "a"}),
]


def test_every_record_lands_or_is_quarantined_also_after_a_restart(spark, scratch):
    where = {"folder": f"{scratch}/tables", "checkpoint": f"{scratch}/checkpoint"}
    _append(spark, scratch, FIRST)
    found = {tuple(r) for r in kafka_topics_to_tables(spark, scratch, **where).collect()}
    assert found == {("reactions", 0, 3, 2, 1, 5, 7), ("reactions", 1, 1, 0, 1, 0, 0), ("lines", 0, 2, 1, 1, 1, 2)}
    _append(spark, scratch, SECOND)
    for _ in range(2):  # the last time there is nothing new
        found = {tuple(r) for r in kafka_topics_to_tables(spark, scratch, **where).collect()}
        assert found == {("reactions", 0, 3, 2, 1, 5, 7), ("reactions", 1, 1, 0, 1, 0, 0), ("lines", 0, 4, 2, 2, 1, 9),
                         ("cars", 0, 3, 1, 2, 0, 2), ("other", 3, 1, 0, 1, 4, 4)}
    raw = spark.read.parquet(f"{scratch}/tables/quarantine").where("topic = 'lines' AND offset = 2").first()
    assert bytes(raw["raw_value"]) == b"\xff"
    assert spark.read.parquet(f"{scratch}/tables/clicks").first()["deltaTime"] == 300


def test_messages_are_read_and_parsed_in_one_pass(spark):
    read = read_topics(spark.createDataFrame(FIRST + SECOND, SCHEMA), TOPIC_TABLES)
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and plan.count("parseJson") == 2  # clicks and cars
    found = {(r["topic"], r["partition"], r["offset"]): r for r in read.collect()}
    assert len(found) == len(FIRST + SECOND)
    click, bad, other = found["reactions", 0, 5], found["reactions", 0, 7], found["other", 3, 4]
    assert click["lands_in"] == "clicks" and click["clicks"]["deltaTime"] == 300 and click["raw_value"] is None
    assert bad["lands_in"] is None and bytes(bad["raw_key"]) == b"k" and b'"seq": "1"' in bytes(bad["raw_value"])
    assert other["lands_in"] is None and bytes(other["raw_value"]) == b'{"Name": "a"}'


def test_all_messages_are_accounted_for(spark, small_root):
    rows = kafka_topics_to_tables(spark, small_root).collect()
    assert sum(r["records"] for r in rows) == spark.read.parquet(f"{small_root}/kafka_messages.parquet").count()
    assert all(r["landed"] + r["quarantined"] == r["records"] for r in rows) and {r["topic"] for r in rows} == {"reactions", "lines", "cars"}


def test_current_cars_follow_the_latest_message(spark, scratch):
    where = {"table": f"{scratch}/table", "rejects": f"{scratch}/rejects", "checkpoint": f"{scratch}/checkpoint"}
    car = lambda offset, value, key, minute, partition=0: _message("cars", partition, offset, value, key, minute)
    _append(spark, scratch, [
        car(1, {"Name": "a", "Horsepower": 9}, b"A", 1), car(2, {"Name": "a2"}, b"A", 2), car(3, None, b"B", 5),
        car(4, {"Name": "c"}, b"C", 1), car(5, b"{", b"C", 9), car(6, {"Name": "x"}, None, 1), car(7, {"Name": "x"}, b"\xff", 1)])
    now = lambda: {(r["key"], r["Name"], r["Horsepower"], r["updated"].minute) for r in kafka_cars_current(spark, scratch, **where).collect()}
    assert now() == {("A", "a2", None, 2), ("C", "c", None, 1)}
    # Late and repeated messages; B was deleted after its first car and comes back later.
    _append(spark, scratch, [car(1, {"Name": "a", "Horsepower": 9}, b"A", 1), car(8, {"Name": "b"}, b"B", 4), car(0, {"Name": "p"}, b"C", 1, 1),
                             car(9, {"Name": " "}, b" a", 1)])
    assert now() == {("A", "a2", None, 2), ("C", "p", None, 1), (" a", " ", None, 1)}
    _append(spark, scratch, [car(10, {"Name": "b2"}, b"B", 6), car(11, None, b"A", 6)])
    assert now() == {("B", "b2", None, 6), ("C", "p", None, 1), (" a", " ", None, 1)}
    assert spark.read.parquet(where["rejects"]).count() == 3


def test_merged_changes_give_the_same_table(spark, scratch):
    def change(key, name, minute, offset):
        return {"key": key, "Name": name, "updated": dt.datetime(2024, 3, 1, 0, minute), "partition": 0, "offset": offset, "deleted": name is None}

    batches = [[change("a", "1", 3, 1), change("b", "1", 1, 2)], [change("a", "0", 2, 3)], [change("b", None, 2, 4)],
               [change("b", "late", 1, 5), change("c", "1", 1, 6)], [change("c", "2", 1, 7)]]
    tables = [UpsertTable(f"{scratch}/{n}", CURRENT_CARS, ["key"], ["updated", "partition", "offset"], "deleted", n) for n in (2, 99)]
    for table in tables:
        for number in (0, 1, 2, 2, 3, 3, 4):  # some batches are written twice
            table.write(spark.createDataFrame(batches[number], CURRENT_CARS), number)
        assert {(r["key"], r["Name"]) for r in table.read(spark).collect()} == {("a", "1"), ("c", "2")}
    assert sorted(os.listdir(f"{scratch}/2/bases")) == ["batch=1", "batch=3"]
