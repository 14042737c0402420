"""Jobs over purchase JSON lines (``purchase_records``: file_name, arrival, value).

Purchases arrive out of event-time order (some by hours or days), so the
daily totals come in three flavours: complete mode where every late row
counts, sliding day windows, and append mode under a watermark where rows
arriving after their day has closed are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runnel.operators.decode import decode_purchases, good
from runnel.operators.watermark import attach_watermark, batch_watermarks
from runnel.operators.windows import direct_window_sum, duration_us, sliding_sum
from runnel.session import checkpointed
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import ingest, stream_result

TABLE = "purchase_records"
PURCHASE_COLUMNS = ["file_name", "arrival", "id", "time", "item", "quantity"]

# Good purchases as DuckDB sees them.
PURCHASES_SQL = r"""
WITH j AS (SELECT file_name, arrival, value, TRY_CAST(value AS JSON) AS js FROM purchase_records),
k AS (
  SELECT file_name, arrival, js, js->>'$.time' AS t, json_type(js, '$.quantity') AS tq,
         json_type(js, '$.id') AS tid, json_type(js, '$.item') AS titem, json_type(js, '$.time') AS tt
  FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT')
SELECT file_name, arrival, js->>'$.id' AS id,
       CAST(CAST(t AS TIMESTAMPTZ) AS TIMESTAMP) AS time, js->>'$.item' AS item,
       CAST(js->>'$.quantity' AS INTEGER) AS quantity
FROM k
WHERE tt = 'VARCHAR'
  AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
  AND TRY_CAST(t AS TIMESTAMPTZ) IS NOT NULL
  AND coalesce(tq, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND (tq IS DISTINCT FROM 'BIGINT' OR TRY_CAST(js->>'$.quantity' AS INTEGER) IS NOT NULL)
  AND coalesce(tid, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(titem, 'NULL') IN ('VARCHAR', 'NULL')
"""


def decoded_purchases(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    src = stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)
    return decode_purchases(src.select("file_name", "arrival", "value"))


def purchases(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Good purchase rows: file_name, arrival, id, time, item, quantity."""
    return good(decoded_purchases(spark, root, stream)).select(*PURCHASE_COLUMNS)


def purchase_json_ingest(spark: SparkSession, root: str, output: str | None = None,
                         rejects: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Read purchase JSON with the declared schema; store typed rows, quarantine bad lines."""
    return ingest(spark, decoded_purchases(spark, root, stream=True), "purchases", PURCHASE_COLUMNS, ["file_name"],
                  output, rejects, checkpoint)


PURCHASE_JSON_INGEST_SQL = PURCHASES_SQL


def purchase_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchase id: the earliest delivery (then the smallest text, then file name).

    ``min`` over a struct ordered (arrival, value, ...) picks the winner with a
    partially aggregated hash aggregation: no sort, one shuffle of partials.
    """
    rows = good(decoded_purchases(spark, root)).where(F.col("id").isNotNull())
    order = F.struct(F.col("arrival").alias("_arrival"), F.col("value").alias("_text"), *PURCHASE_COLUMNS)
    best = rows.groupBy("id").agg(F.min(order).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in PURCHASE_COLUMNS])


def purchases_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per UTC day of purchase time, complete mode: late rows always count."""
    rows = purchases(spark, root, stream=True)
    agg = (rows.groupBy(F.window("time", "1 day").alias("w"))
               .agg(F.sum("quantity").alias("totalQuantity"))
               .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "totalQuantity"))
    return stream_result(spark, agg, "purchases-daily", "complete")


PURCHASES_DAILY_TOTALS_SQL = f"""
SELECT date_trunc('day', time) AS start, date_trunc('day', time) + INTERVAL 1 DAY AS "end",
       CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM ({PURCHASES_SQL}) GROUP BY 1
"""


def purchases_sliding_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity over 1-day windows sliding by 1 hour (each purchase in 24 windows)."""
    rows = purchases(spark, root, stream=True).select("time", "quantity")
    agg = direct_window_sum(rows, "time", "1 day", "1 hour", [], {"totalQuantity": F.col("quantity").cast("bigint")},
                            start="start", end="end")
    return stream_result(spark, agg, "purchases-sliding", "complete")


def purchases_sliding_day_totals_panes(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-input form of the sliding totals: hourly panes fanned out to 24 windows."""
    rows = purchases(spark, root).select("time", "quantity")
    return sliding_sum(rows, "time", "1 day", "1 hour", [], {"totalQuantity": F.col("quantity").cast("bigint")},
                       start="start", end="end")


PURCHASES_SLIDING_DAY_TOTALS_SQL = f"""
WITH p AS ({PURCHASES_SQL}),
f AS (SELECT quantity, date_trunc('hour', time) - k * INTERVAL 1 HOUR AS start FROM p, range(0, 24) t(k))
SELECT start, start + INTERVAL 1 DAY AS "end", CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM f GROUP BY start
"""


def purchases_daily_watermarked(spark: SparkSession, root: str, delay: str = "1 hour",
                                slot: str = "10 minutes") -> DataFrame:
    """Daily totals of an append-mode stream with a watermark: each day comes out once, closed.

    Batches are the ``slot`` periods of arrival, each finished before the
    next.  A row is dropped when its day ended at or before the watermark of
    its batch (greatest purchase time in earlier batches minus ``delay``);
    a day is emitted once it ends at or before the final watermark.
    """
    batch = F.floor(F.unix_micros("arrival") / duration_us(slot)).cast("bigint").alias("batch")
    marks = batch_watermarks(purchases(spark, root).select(batch, F.unix_micros("time").alias("event_us")),
                             "batch", "event_us", duration_us(delay))
    live = purchases(spark, root, stream=True).withWatermark("time", delay).select(batch, "time", "quantity")
    days = attach_watermark(live, marks, "batch").select(F.window("time", "1 day").alias("w"), "quantity", "watermark_us")
    kept = days.where(F.col("watermark_us").isNull() | (F.unix_micros("w.end") > F.col("watermark_us")))
    totals = kept.groupBy("w").agg(F.sum("quantity").alias("totalQuantity"))
    return stream_result(spark, totals.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "totalQuantity"),
                         "purchases-watermarked")


def watermarked_daily_totals_stream(purchase_stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """The live form: daily totals under a watermark, for append output mode."""
    return (purchase_stream.withWatermark("time", delay)
            .groupBy(F.window("time", "1 day").alias("w"))
            .agg(F.sum("quantity").alias("totalQuantity"))
            .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "totalQuantity"))


PURCHASES_DAILY_WATERMARKED_SQL = f"""
WITH p AS (SELECT epoch_us(time) AS ev, quantity, epoch_us(arrival) // 600000000 AS batch FROM ({PURCHASES_SQL})),
b AS (SELECT batch, max(ev) AS mx FROM p GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS wm
      FROM b),
m AS (SELECT p.*, w.wm, ev - ev % 86400000000 AS d FROM p JOIN w USING (batch))
SELECT make_timestamp(d) AS start, make_timestamp(d + 86400000000) AS "end", CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM m WHERE (wm IS NULL OR d + 86400000000 > wm) AND d + 86400000000 <= (SELECT max(ev) - 3600000000 FROM p)
GROUP BY d
"""

PURCHASE_DEDUPE_SQL = """
WITH j AS (SELECT file_name, arrival, value, TRY_CAST(value AS JSON) AS js FROM purchase_records),
k AS (
  SELECT file_name, arrival, value, js, js->>'$.time' AS t, json_type(js, '$.quantity') AS tq,
         json_type(js, '$.id') AS tid, json_type(js, '$.item') AS titem, json_type(js, '$.time') AS tt
  FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
g AS (
  SELECT file_name, arrival, value, js->>'$.id' AS id, CAST(CAST(t AS TIMESTAMPTZ) AS TIMESTAMP) AS time,
         js->>'$.item' AS item, CAST(js->>'$.quantity' AS INTEGER) AS quantity
  FROM k
  WHERE tt = 'VARCHAR'
    AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND TRY_CAST(t AS TIMESTAMPTZ) IS NOT NULL
    AND coalesce(tq, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND (tq IS DISTINCT FROM 'BIGINT' OR TRY_CAST(js->>'$.quantity' AS INTEGER) IS NOT NULL)
    AND coalesce(tid, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(titem, 'NULL') IN ('VARCHAR', 'NULL'))
SELECT file_name, arrival, id, time, item, quantity FROM g WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival, value, file_name) = 1
"""


def demand_alerts(bought: DataFrame, days: int = 7, factor: int = 2) -> DataFrame:
    """Items and days on which more than ``factor`` times the usual quantity was bought.

    ``bought`` has ``item``, ``time`` and ``quantity``.  The usual quantity is
    the mean over the ``days`` before, on which days without a purchase count
    as 0.  The first ``days`` days of the input raise no alert, as what came
    before them is unknown.  Each item is summed by day before its days are put
    in order, so a popular item is no burden on one task.
    """
    daily = checkpointed(bought.where("item IS NOT NULL AND quantity IS NOT NULL")
                         .groupBy("item", F.to_date("time").alias("day")).agg(F.sum("quantity").alias("quantity")))
    first = daily.agg(F.min("day")).first()[0]
    past = Window.partitionBy("item").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rows = daily.withColumn("past", F.coalesce(F.sum("quantity").over(past), F.lit(0)))
    return rows.where((F.col("day") >= F.date_add(F.lit(first), days)) & (days * F.col("quantity") > factor * F.col("past"))) \
               .select("day", "item", "quantity", (F.col("past") / days).alias("usual"))


def item_demand_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over all purchases, each counted once and on the day it was made."""
    return demand_alerts(purchase_dedupe(spark, root))


ITEM_DEMAND_ALERTS_SQL = f"""
WITH d AS (SELECT item, CAST(time AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({PURCHASE_DEDUPE_SQL})
           WHERE item IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
u AS (SELECT day, item, quantity, coalesce(sum(quantity) OVER (
             PARTITION BY item ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7 AS usual
      FROM d)
SELECT * FROM u WHERE day >= (SELECT min(day) FROM d) + INTERVAL 7 DAY AND quantity > 2 * usual
"""


WATERMARK_DELAYS = [0, 10, 60, 360, 1440, 4320]  # minutes


def purchase_watermark_choice(spark: SparkSession, root: str, delays: list[int] = WATERMARK_DELAYS,
                              slot: str = "10 minutes") -> DataFrame:
    """What the daily totals would lose under each of ``delays`` (in minutes) of the watermark.

    The greatest purchase time before each batch is found once.  Only purchases
    that would be lost without any delay are compared with the delays at all.
    """
    batch = F.floor(F.unix_micros("arrival") / duration_us(slot)).cast("bigint").alias("batch")
    rows = purchases(spark, root).select(batch, F.unix_micros("time").alias("event_us"), "quantity")
    marked = attach_watermark(rows, batch_watermarks(rows, "batch", "event_us", 0), "batch")
    day = F.floor(F.col("event_us") / duration_us("1 day")).alias("day")
    behind = marked.select(day, "quantity", "watermark_us").withColumn(
        "behind_us", F.col("watermark_us") - (F.col("day") + 1) * duration_us("1 day")).where("behind_us >= 0")
    lost = behind.withColumn("delay_minutes", F.explode(F.array(*map(F.lit, delays)))).where(
        F.col("behind_us") >= F.col("delay_minutes").cast("long") * duration_us("1 minute"))
    per_day = lost.groupBy("delay_minutes", "day").agg(F.count("*").alias("rows"), F.sum("quantity").alias("quantity"))
    per_delay = per_day.groupBy("delay_minutes").agg(
        F.sum("rows").alias("dropped_rows"), F.sum("quantity").alias("dropped_quantity"), F.count("*").alias("days_short"))
    every = spark.createDataFrame([(d,) for d in delays], "delay_minutes int")
    return every.join(per_delay, "delay_minutes", "left").na.fill(0)


PURCHASE_WATERMARK_CHOICE_SQL = f"""
WITH p AS (SELECT epoch_us(time) AS ev, quantity, epoch_us(arrival) // 600000000 AS batch FROM ({PURCHASES_SQL})),
b AS (SELECT batch, max(ev) AS mx FROM p GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM b),
m AS (SELECT quantity, wm, ev - ev % 86400000000 AS d FROM p JOIN w USING (batch)),
t AS (SELECT unnest([0, 10, 60, 360, 1440, 4320]) AS delay_minutes)
SELECT delay_minutes, count(d) AS dropped_rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS dropped_quantity,
       count(DISTINCT d) AS days_short
FROM t LEFT JOIN m ON d + 86400000000 <= wm - delay_minutes * 60000000::BIGINT GROUP BY 1
"""
