"""Live averages with corrections against a plain replay of the arrival batches, also across a restart."""

import datetime as dt
import json
import os
import random

from runnel.operators.live_average import live_averages
from runnel.plans.reactions import reaction_live_corrections, reactions_rolling_average
from runnel.session import ROCKSDB, settings


def _replay(records):
    """Average every click anew after each minute of records."""
    seen, shown = {}, {}
    for minute in sorted({r[0] for r in records}):
        for _, partition, offset, subject, session, seq, delta in (r for r in records if r[0] == minute):
            key = subject, session, seq
            if key not in seen or (partition, offset) < seen[key][:2]:
                seen[key] = partition, offset, delta
        for key in seen:
            before = sorted(k for k in seen if k[:2] == key[:2] and k[2] <= key[2])[-10:]
            average = sum(seen[k][2] for k in before) / len(before)
            if key not in shown:
                shown[key] = [average, average, 0]
            elif shown[key][1] != average:
                shown[key][1:] = average, shown[key][2] + 1
    return {(*key, *values) for key, values in shown.items()}


def _store(spark, root, records):
    start = dt.datetime(2024, 3, 1)
    rows = [(b"1", json.dumps({"subject": u, "session": s, "seq": q, "deltaTime": d, "sentAt": 0}).encode(), "reactions", p, o,
             start + dt.timedelta(minutes=m, seconds=o % 60), 0) for m, p, o, u, s, q, d in records]
    rows.append((None, b"{", "reactions", 9, len(records), start, 0))
    rows.append((None, rows[0][1].replace(b"1", b"9"), "reactions", 8, len(records), None, 0))  # in no batch, since it has no time
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
         .repartition(2).write.mode("append").parquet(os.path.join(root, "kafka_messages.parquet"))


def test_equals_a_replay_of_the_batches_also_after_a_restart(spark, scratch):
    rng = random.Random(7)
    records = [(q // 8 + rng.choice([0, 0, 0, 1, 3]), rng.randrange(2), 100 * i + q, u, s, q, rng.choice([200, 250, 400]))
               for i, (u, s) in enumerate([(1, "a"), (1, "b"), (2, "a")]) for q in range(1, 31) if rng.random() < 0.9]
    records += [(m + rng.randrange(3), p, o + 1000, u, s, q, d + rng.choice([0, 0, 50])) for m, p, o, u, s, q, d in records[::4]]
    where = {"table": f"{scratch}/table", "rejects": f"{scratch}/rejects", "checkpoint": f"{scratch}/checkpoint"}
    for part in ([r for r in records if r[0] < 3], [r for r in records if r[0] >= 3]):
        _store(spark, scratch, part)
        found = {tuple(r) for r in reaction_live_corrections(spark, scratch, **where).collect()}
    assert found == _replay(records) and any(r[-1] > 1 for r in found)
    assert spark.read.parquet(where["rejects"]).count() == 2


def test_final_averages_equal_the_bounded_job(spark, small_root):
    found = {(r["subject"], r["session"], r["seq"]): r["final_avg"] for r in reaction_live_corrections(spark, small_root).collect()}
    want = {(r["subject"], r["session"], r["seq"]): r["rolling_avg"] for r in reactions_rolling_average(spark, small_root).collect()}
    assert found == want


def test_only_what_the_averages_need_is_shuffled(spark, small_root):
    columns = "subject long, session string, seq int, partition int, offset long, deltaTime int, batch timestamp, value string, sentAt timestamp"
    plan = live_averages(spark.readStream.schema(columns).parquet(small_root), 10)._jdf.queryExecution().analyzed()
    sent = plan.children().head().output().mkString(" ")
    assert "deltaTime" in sent and "value" not in sent and "sentAt" not in sent


def test_works_in_a_session_with_the_default_state_store(spark, scratch):
    _store(spark, scratch, [(m, 0, m, 1, "a", m, 100 * m) for m in range(1, 4)])
    name, = ROCKSDB
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with settings(spark, {name: default}):
        found = {(r["seq"], r["final_avg"]) for r in reaction_live_corrections(spark, scratch).collect()}
        assert spark.conf.get(name) == default
    assert found == {(1, 100.0), (2, 150.0), (3, 200.0)}
