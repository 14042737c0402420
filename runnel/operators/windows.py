"""Time windows: epoch-aligned tumbling and sliding windows, and pane aggregation.

``assign_windows`` gives one row per (row, window) with Spark's own
``window`` function and works on streams.  ``sliding_sum`` computes additive
window aggregates through panes: rows are first summed into tumbling panes
of ``gcd(size, slide)``, and only the pane partials are fanned out to the
``size / slide`` windows that cover them.  A 60-minute window sliding by 30
seconds copies each row 120 times in the direct form; with panes the fan-out
is over pane partials, whose number does not grow with the row count.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_us(text: str) -> int:
    """``"10 seconds"`` -> microseconds (fixed-length units only)."""
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower()):
        if unit not in _UNITS_US:
            raise ValueError(f"unsupported duration unit in {text!r}")
        total += int(amount) * _UNITS_US[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {text!r}")
    return total


def assign_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per input row and window covering its time, epoch-aligned, [start, end)."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.select(w.getField("start").alias(start), w.getField("end").alias(end), "*")


def window_start_col(time_col: str, size: str) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time_col``."""
    size_us = duration_us(size)
    us = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def sliding_sum(df: DataFrame, time_col: str, size: str, slide: str,
                keys: list[str], measures: dict[str, Column],
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Sum ``measures`` per key and sliding window, through panes.

    Exact for sums and counts (a count is the sum of 1).  A measure is null
    for a window whose values are all null, as ``sum`` is.  Windows appear
    only if they hold at least one row.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane_us = math.gcd(size_us, slide_us)
    fan = -(-size_us // slide_us)
    us = F.unix_micros(F.col(time_col))
    panes = (df.select(*keys, (us - F.pmod(us, F.lit(pane_us))).alias("_pane"),
                       *[m.alias(n) for n, m in measures.items()])
               .groupBy(*keys, "_pane")
               .agg(*[F.sum(n).alias(n) for n in measures]))
    last_start = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_us))
    starts = F.sequence(last_start - F.lit((fan - 1) * slide_us), last_start, F.lit(slide_us))
    fanned = (panes.select("*", F.explode(starts).alias("_start"))
                   .where(F.col("_start") + F.lit(size_us) >= F.col("_pane") + F.lit(pane_us)))
    return (fanned.groupBy(*keys, "_start")
                  .agg(*[F.sum(n).alias(n) for n in measures])
                  .select(F.timestamp_micros("_start").alias(start),
                          F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias(end),
                          *keys, *measures.keys()))


def direct_window_sum(df: DataFrame, time_col: str, size: str, slide: str,
                      keys: list[str], measures: dict[str, Column],
                      start: str = "window_start", end: str = "window_end") -> DataFrame:
    """The same result as ``sliding_sum`` with Spark's window expansion (works on streams)."""
    w = F.window(time_col, size, slide)
    return (df.groupBy(w.alias("_w"), *keys)
              .agg(*[F.sum(m).alias(n) for n, m in measures.items()])
              .select(F.col("_w.start").alias(start), F.col("_w.end").alias(end),
                      *keys, *measures.keys()))
