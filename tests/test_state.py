"""Running post averages: built-in window form, keyed-state stream, and restarts."""

import os

from runnel.plans.posts import (
    milestone_fold, post_average_storage, running_average_history, running_average_fold,
    running_average_from_folder, storage_milestones,
)
from runnel.streaming.runner import read_output
from pyspark.sql.types import _parse_datatype_string
from runnel.plans.posts import OUTPUT_SCHEMA

# Four arrival batches of post lines with hand-derived running averages.
BATCHES = [["text,3,3000", "text,4,5000", "video,1,500000", "audio,3,60000"],
           ["text,1,2500"],
           ["video,1,450000", "text,2,4000", "audio,2,20000", "image,1,12000"],
           ["video,3,1350000", "text,5,6000", "image,2,18000"]]
EXPECTED = {(1, "text"): 8000 / 7, (1, "video"): 500000.0, (1, "audio"): 20000.0,
            (2, "text"): 10500 / 8,
            (3, "video"): 475000.0, (3, "text"): 1450.0, (3, "audio"): 16000.0, (3, "image"): 12000.0,
            (4, "video"): 460000.0, (4, "text"): 20500 / 15, (4, "image"): 10000.0}


def _write(spark, path, batches, first=1):
    rows = [(b, v) for b, lines in enumerate(batches, start=first) for v in lines]
    spark.createDataFrame(rows, "batch_id int, value string").coalesce(1).write.parquet(path)


def test_window_form_matches_hand_results(spark, scratch):
    _write(spark, os.path.join(scratch, "post_lines.parquet"), BATCHES)
    got = {(r["batch_id"], r["postType"]): r["averageStorage"]
           for r in running_average_history(spark, scratch).collect()}
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert abs(got[k] - v) < 1e-9, k


def test_zero_count_and_large_storage(spark, scratch):
    _write(spark, os.path.join(scratch, "post_lines.parquet"),
           [["poll,0,0", "video,1,2147483647", "video,1,2147483647"]])
    got = {r["postType"]: r["avgStorage"] for r in post_average_storage(spark, scratch).collect()}
    assert got["poll"] is None
    assert got["video"] == 2147483647.0


def test_state_stream_with_restart_equals_window_form(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _write(spark, os.path.join(landing, "drop-1"), BATCHES[:2])
    run = running_average_from_folder(spark, landing, out, ckpt)
    _write(spark, os.path.join(landing, "drop-2"), BATCHES[2:], first=3)
    run = running_average_from_folder(spark, landing, out, ckpt)
    rows = read_output(spark, run, "update", _parse_datatype_string(OUTPUT_SCHEMA)).collect()
    got = {(r["batch_id"], r["postType"]): r["averageStorage"] for r in rows}
    assert len(rows) == len(EXPECTED)
    for k, v in EXPECTED.items():
        assert abs(got[k] - v) < 1e-9, k


def test_folds_directly():
    rows, state = running_average_fold(("text",), [(1, 7, 8000), (2, 1, 2500)], None)
    assert rows == [(1, "text", 8000 / 7), (2, "text", 10500 / 8)] and state == (8, 10500)
    rows, state = milestone_fold(("v",), [(1, 1, 2_500_000_000), (2, 1, 100)], None)
    assert [r[2] for r in rows] == [1, 2] and state == (2, 2_500_000_100)


def test_milestones_bounded_form(spark, scratch):
    _write(spark, os.path.join(scratch, "post_lines.parquet"),
           [["video,1,1500000000"], ["video,1,1500000000", "text,1,5"]])
    got = sorted((r["batch_id"], r["postType"], r["milestone"]) for r in storage_milestones(spark, scratch).collect())
    assert got == [(1, "video", 1), (2, "video", 2), (2, "video", 3)]
