"""Jobs over timed color lines (``color_lines``: batch_id, value ``epochMillis,color``).

The color stream is processed in arrival batches (``batch_id``), each
finished before the next.  Late events are judged by the watermark left
by earlier batches; ``runnel.operators.watermark`` derives those
watermarks for the whole history in one plan, and
``watermarked_counts_stream`` is the same logic as a live append-mode query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.decode import decode_timed_colors, good
from runnel.operators.watermark import attach_watermark, batch_watermarks, running_max
from runnel.operators.windows import direct_window_sum, duration_us
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import stream_result

TABLE = "color_lines"
MS = 1000

# Valid color lines as DuckDB sees them.
COLORS_SQL = r"""
SELECT batch_id, CAST(split_part(value, ',', 1) AS BIGINT) AS event_ms,
       substr(value, strpos(value, ',') + 1) AS color
FROM color_lines
WHERE strpos(value, ',') > 0 AND regexp_full_match(split_part(value, ',', 1), '[0-9]+')
"""


def colors(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Valid color events: batch_id, event_ms, event_time, color."""
    src = stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)
    return good(decode_timed_colors(src))


def _kept_and_dropped(spark: SparkSession, root: str, window: str, delay: str) -> tuple[DataFrame, DataFrame]:
    """Every valid event with its batch watermark and whether its tumbling window was
    open, plus the per-batch watermark table."""
    size_us, delay_us = duration_us(window), duration_us(delay)
    ev = colors(spark, root).withColumn("event_us", F.col("event_ms") * MS)
    marks = batch_watermarks(ev, "batch_id", "event_us", delay_us)
    marked = attach_watermark(ev, marks, "batch_id")
    win_start = F.col("event_us") - F.pmod(F.col("event_us"), F.lit(size_us))
    rows = marked.select("*", win_start.alias("win_us")).withColumn(
        "kept", F.col("watermark_us").isNull() | (F.col("win_us") + size_us > F.col("watermark_us")))
    return rows, marks


def open_window_counts(spark: SparkSession, root: str, size: str, slide: str, delay: str, keys: list[str],
                       name: str) -> DataFrame:
    """Counts per window and ``keys`` of an append-mode stream under a watermark: each window comes out once, closed.

    The arrival batches decide which events are late, so an event is left out
    of windows that had ended by the watermark of its batch.  The stream may
    read many batches at once; its own watermark is then never ahead of theirs,
    closes windows and releases their state.
    """
    ev = colors(spark, root).select("batch_id", (F.col("event_ms") * MS).alias("event_us"))
    marks = batch_watermarks(ev, "batch_id", "event_us", duration_us(delay))
    live = attach_watermark(colors(spark, root, stream=True).withWatermark("event_time", delay), marks, "batch_id")
    windows = live.select(F.window("event_time", size, slide).alias("w"), "watermark_us", *keys)
    kept = windows.where(F.col("watermark_us").isNull() | (F.unix_micros("w.end") > F.col("watermark_us")))
    counts = kept.groupBy("w", *keys).count()
    return stream_result(spark, counts.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), *keys, "count"), name)


def color_window_counts_watermark(spark: SparkSession, root: str, window: str = "2 seconds",
                                  delay: str = "2 seconds") -> DataFrame:
    """Counts per color and window, each emitted once when the watermark closes the window."""
    return open_window_counts(spark, root, window, window, delay, ["color"], "color-counts")


def color_late_rows(spark: SparkSession, root: str, window: str = "2 seconds",
                    delay: str = "2 seconds") -> DataFrame:
    """Valid events dropped as too late, with the watermark that dropped each."""
    rows = _kept_and_dropped(spark, root, window, delay)[0].where(~F.col("kept"))
    return rows.select("batch_id", "event_time", "color",
                       F.timestamp_micros("watermark_us").alias("watermark"))


def event_time_audit(spark: SparkSession, root: str, delay: str = "2 seconds") -> DataFrame:
    """Per batch: valid rows, least/greatest/mean event time, and the watermark reached."""
    delay_us = duration_us(delay)
    ev = colors(spark, root)
    per_batch = ev.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_ms").alias("min_ms"), F.max("event_ms").alias("max_ms"),
        F.sum(F.col("event_ms").cast("decimal(38,0)")).alias("sum_ms"))
    reached = running_max(per_batch, "batch_id", "max_ms", inclusive=True, out="reach_ms")
    avg_ms = F.floor(F.col("sum_ms") / F.col("rows")).cast("bigint")
    return per_batch.join(reached, "batch_id").select(
        "batch_id", "rows", F.timestamp_millis("min_ms").alias("min_time"),
        F.timestamp_millis("max_ms").alias("max_time"), F.timestamp_millis(avg_ms).alias("avg_time"),
        F.timestamp_micros(F.col("reach_ms") * MS - delay_us).alias("watermark"))


EVENT_TIME_AUDIT_SQL = f"""
WITH c AS ({COLORS_SQL}),
b AS (SELECT batch_id, count(*) AS rows, min(event_ms) AS mn, max(event_ms) AS mx,
             sum(CAST(event_ms AS HUGEINT)) AS s FROM c GROUP BY batch_id)
SELECT batch_id, rows, make_timestamp(mn * 1000) AS min_time, make_timestamp(mx * 1000) AS max_time,
       make_timestamp(CAST(floor(s / rows) AS BIGINT) * 1000) AS avg_time,
       make_timestamp((max(mx) OVER (ORDER BY batch_id) - 2000) * 1000) AS watermark
FROM b
"""


def win_output_modes(spark: SparkSession, root: str, size: str = "20 minutes", slide: str = "10 minutes",
                     delay: str = "10 minutes") -> DataFrame:
    """Sliding-window counts as complete, update and append output modes finally hold them.

    Complete and update run without a watermark.  Append leaves a row out of
    any window that had closed before its batch, and emits only windows that
    the final watermark closes.
    """
    ones = {"count": F.lit(1).cast("bigint")}
    stream_counts = direct_window_sum(colors(spark, root, stream=True), "event_time", size, slide, [], ones)
    complete = stream_result(spark, stream_counts, "color-modes-complete", "complete")
    update_rows = stream_result(spark, stream_counts, "color-modes-update", "update")
    update = _last_per_key(update_rows, ["window_start"], "batch").drop("batch")

    append = open_window_counts(spark, root, size, slide, delay, [], "color-modes-append").withColumnsRenamed(
        {"start": "window_start", "end": "window_end"})
    cols = ["window_start", "window_end", "count"]
    return (complete.select(F.lit("complete").alias("mode"), *cols)
            .unionByName(update.select(F.lit("update").alias("mode"), *cols))
            .unionByName(append.select(F.lit("append").alias("mode"), *cols)))


WIN_OUTPUT_MODES_SQL = f"""
WITH c AS ({COLORS_SQL}),
b AS (SELECT batch_id, max(event_ms) AS mx FROM c GROUP BY batch_id),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm FROM b),
x AS (SELECT event_ms - event_ms % 600000 - k * 600000 AS ws, wm FROM c JOIN w USING (batch_id), range(0, 2) t(k)),
m AS (SELECT unnest(['complete', 'update']) AS mode, ws, count(*) AS count FROM x GROUP BY ws
      UNION ALL SELECT 'append', ws, count(*) FROM x WHERE (wm IS NULL OR ws + 1200000 > wm)
                AND ws + 1200000 <= (SELECT max(event_ms) - 600000 FROM c) GROUP BY ws)
SELECT mode, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 1200000) * 1000) AS window_end, count FROM m
"""


def _last_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key (the final state of an update-mode sink)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def watermarked_counts_stream(color_stream: DataFrame, window: str = "2 seconds",
                              delay: str = "2 seconds") -> DataFrame:
    """Live form: counts per color and window under a watermark, for append output mode."""
    return (color_stream.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", window).alias("w"), "color").count()
            .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "color", "count"))


# Per-row watermark of the row's batch, as DuckDB computes it (delay in ms as {delay}).
_MARKED_SQL = """
WITH c AS ({colors}),
b AS (SELECT batch_id, max(event_ms) AS mx FROM c GROUP BY batch_id),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
      FROM b),
m AS (SELECT c.*, w.wm, event_ms - event_ms % {size} AS ws FROM c JOIN w USING (batch_id))
"""

COLOR_WINDOW_COUNTS_WATERMARK_SQL = _MARKED_SQL.format(colors=COLORS_SQL, delay=2000, size=2000) + """
SELECT make_timestamp(ws * 1000) AS start, make_timestamp((ws + 2000) * 1000) AS "end", color, count(*) AS count
FROM m WHERE (wm IS NULL OR ws + 2000 > wm) AND ws + 2000 <= (SELECT max(event_ms) - 2000 FROM c)
GROUP BY ws, color
"""

COLOR_LATE_ROWS_SQL = _MARKED_SQL.format(colors=COLORS_SQL, delay=2000, size=2000) + """
SELECT batch_id, make_timestamp(event_ms * 1000) AS event_time, color, make_timestamp(wm * 1000) AS watermark
FROM m WHERE wm IS NOT NULL AND ws + 2000 <= wm
"""
