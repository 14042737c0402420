"""Watermarks over ordered arrival batches, computed as a bounded job.

A streaming query that processes arrival batch ``b`` only after batch
``b - 1`` has finished drops late rows with the watermark left by earlier
batches: the greatest event time seen before ``b`` minus the delay.  These
operators compute that watermark for every batch at once, so the rows a
stream would keep, drop and finally emit can be derived from the whole
history in one distributed plan instead of thousands of micro-batches.

The per-batch maxima are a small table (one row per batch).  Their running
maximum is taken in two levels -- within blocks of batches, then across the
block maxima -- so no single task has to walk the whole batch history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 4096


def running_max(per_batch: DataFrame, batch_col: str, value_col: str,
                inclusive: bool, out: str = "running_max", block: int = BLOCK) -> DataFrame:
    """Running maximum of ``value_col`` in ``batch_col`` order.

    ``inclusive=False`` gives the maximum over strictly earlier batches
    (null for the first).  ``batch_col`` must be an integer.
    """
    blocked = per_batch.withColumn("_block", F.floor(F.col(batch_col) / block))
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    carry = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    upper = 0 if inclusive else -1
    within = F.max(value_col).over(
        Window.partitionBy("_block").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, upper))
    return (blocked.select("_block", batch_col, within.alias("_within"))
                   .join(carry, "_block")
                   .select(batch_col, F.greatest("_within", "_carry").alias(out)))


def batch_watermarks(events: DataFrame, batch_col: str, event_us: str, delay_us: int) -> DataFrame:
    """Watermark (epoch microseconds) in force while each batch is processed.

    One row per batch holding events: ``batch_col``, ``batch_max_us`` and
    ``watermark_us`` (null before any event was seen).  The per-batch maxima
    are reliably checkpointed once, so the input is scanned a single time
    for them and the small table's lineage is cut.
    """
    from runnel.session import shared_dir
    shared_dir(events.sparkSession)
    per_batch = events.groupBy(batch_col).agg(F.max(event_us).alias("batch_max_us")).checkpoint()
    earlier = running_max(per_batch, batch_col, "batch_max_us", inclusive=False, out="_earlier")
    return (per_batch.join(earlier, batch_col)
                     .select(batch_col, "batch_max_us",
                             (F.col("_earlier") - F.lit(delay_us)).alias("watermark_us")))


def attach_watermark(events: DataFrame, marks: DataFrame, batch_col: str) -> DataFrame:
    """Attach ``watermark_us`` (the watermark of the row's batch) to every row.

    ``marks`` has one row per batch; adaptive execution broadcasts it when
    its measured size is small, else the join shuffles on the batch.
    """
    return events.join(marks.select(batch_col, "watermark_us"), batch_col, "left")
