"""Gap-based activity sessions that stay balanced when one key is very hot.

A session is a maximal run of events, each less than ``gap`` after the one
before.  Events are first reduced per key and ``gap``-long time bucket to
(first, last, count, sum): two events in one bucket are always less than
``gap`` apart, so a bucket never splits a session.  Only these bucket
summaries -- bounded by a key's time span, not its event count -- are then
ordered per key to chain buckets into sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runnel.operators.windows import duration_us


def gap_sessions(df: DataFrame, key: str, time_col: str, gap: str, value: str) -> DataFrame:
    """Per key and session: start, end (last event + gap), clicks, mean_ms of ``value``."""
    gap_us = duration_us(gap)
    us = F.unix_micros(F.col(time_col))
    buckets = df.groupBy(key, F.floor(us / gap_us).alias("_bucket")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value).cast("bigint")).alias("_sum"))
    order = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(order)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last >= gap_us), 1).otherwise(0))
    sid = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    chained = starts.withColumn("_sid", sid)
    return chained.groupBy(key, "_sid").agg(
        F.timestamp_micros(F.min("_first")).alias("start"),
        F.timestamp_micros(F.max("_last") + gap_us).alias("end"),
        F.sum("_n").alias("clicks"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_ms")).drop("_sid")
