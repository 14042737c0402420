"""Watermark replay against hand-derived sequences and against a live stream."""

import os

from pyspark.sql import functions as F

from runnel.operators.decode import decode_timed_colors, good
from runnel.operators.watermark import batch_watermarks, running_max
from runnel.plans.colors import color_window_counts_watermark, color_late_rows, watermarked_counts_stream

# Out-of-order timed color sequences; one list per arrival batch (epoch ms, color).
SEQUENCE_1 = [[(7000, "blue")], [(8000, "green")], [(14000, "blue")], [(9000, "red")],
              [(15000, "red"), (8000, "blue")], [(13000, "green")], [(21000, "green")],
              [(4000, "purple")], [(17000, "green")]]
SEQUENCE_3 = [[(9000, "blue")], [(2000, "green"), (1000, "blue"), (8000, "red")],
              [(5000, "red"), (18000, "blue")], [(2000, "green")], [(30000, "purple"), (10000, "green")]]


def _write_table(spark, root, batches):
    rows = [(b, f"{ms},{c}") for b, batch in enumerate(batches, start=1) for ms, c in batch]
    spark.createDataFrame(rows, "batch_id int, value string").coalesce(1).write.parquet(
        os.path.join(root, "color_lines.parquet"))


def test_batch_watermarks_sequence_1(spark):
    rows = [(b, ms) for b, batch in enumerate(SEQUENCE_1, start=1) for ms, _ in batch]
    df = spark.createDataFrame(rows, "b int, ms long")
    got = {r["b"]: r["watermark_us"] for r in batch_watermarks(df, "b", "ms", 2000).collect()}
    assert got == {1: None, 2: 5000, 3: 6000, 4: 12000, 5: 12000, 6: 13000, 7: 13000, 8: 19000, 9: 19000}


def test_running_max_across_blocks(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(0, 50)]
    df = spark.createDataFrame(rows, "b int, v long")
    got = {r["b"]: r["m"] for r in running_max(df, "b", "v", inclusive=True, out="m", block=8).collect()}
    best = -1
    for b, v in rows:
        best = max(best, v)
        assert got[b] == best


def test_sequence_1_counts_and_drops(spark, scratch):
    _write_table(spark, scratch, SEQUENCE_1)
    counts = {(r["start"].second, r["color"]): r["count"]
              for r in color_window_counts_watermark(spark, scratch).collect()}
    assert counts == {(6, "blue"): 1, (8, "green"): 1, (12, "green"): 1, (14, "blue"): 1, (14, "red"): 1}
    dropped = sorted((r["batch_id"], r["color"]) for r in color_late_rows(spark, scratch).collect())
    assert dropped == [(4, "red"), (5, "blue"), (8, "purple"), (9, "green")]


def test_sequence_3_counts(spark, scratch):
    _write_table(spark, scratch, SEQUENCE_3)
    counts = {(r["start"].second, r["color"]): r["count"]
              for r in color_window_counts_watermark(spark, scratch).collect()}
    assert counts == {(8, "blue"): 1, (8, "red"): 1, (18, "blue"): 1}


def test_replay_equals_live_stream(spark, scratch):
    """Feed one batch file at a time to a real append-mode stream and compare."""
    _write_table(spark, os.path.join(scratch, "table"), SEQUENCE_1)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = "batch_id int, value string"
    stream = good(decode_timed_colors(
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)))
    query = (watermarked_counts_stream(stream).writeStream.outputMode("append").format("memory")
             .queryName("wm_sequence_1").start())
    try:
        for b, batch in enumerate(SEQUENCE_1, start=1):
            rows = [(b, f"{ms},{c}") for ms, c in batch]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"batch-{b:03d}"))
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    live = sorted((r["start"], r["color"], r["count"]) for r in spark.table("wm_sequence_1").collect())
    replay = sorted((r["start"], r["color"], r["count"])
                    for r in color_window_counts_watermark(spark, os.path.join(scratch, "table")).collect())
    assert live == replay
