"""Jobs over stock CSV lines (``stock_lines``: file_name, line_no, file_time, value).

Each row is one line of a headerless CSV file ``TICKER,Mmm d yyyy,price``;
``file_time`` is when its file landed.  ``runnel.sources.files`` reads real
folders of such files; these jobs decode the lines the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from runnel.operators.decode import decode_stock_lines, good, quarantine
from runnel.session import scratch_path
from runnel.sources.tables import stream_table
from runnel.streaming.runner import ingest, run_batches
from runnel.streaming.upserts import UpsertTable

TABLE = "stock_lines"
NEW_FILES_SINCE = "2024-03-16 00:00:00"
KEYS = ["file_name", "line_no"]
COLUMNS = [*KEYS, "company", "date", "value"]

# Good stock lines as DuckDB sees them.
STOCKS_SQL = r"""
WITH t AS (SELECT file_name, line_no, file_time, string_split(value, ',') AS tk FROM stock_lines)
SELECT file_name, line_no, file_time, tk[1] AS company, TRY_STRPTIME(tk[2], '%b %-d %Y')::DATE AS date,
       TRY_CAST(tk[3] AS DOUBLE) AS value
FROM t
WHERE len(tk) >= 3 AND regexp_full_match(tk[2], '[A-Z][a-z]{2} [1-9][0-9]? [0-9]{4}')
  AND TRY_STRPTIME(tk[2], '%b %-d %Y') IS NOT NULL AND regexp_full_match(tk[3], '-?[0-9]+(\.[0-9]+)?')
"""


def _decoded(src: DataFrame) -> DataFrame:
    return decode_stock_lines(src).withColumnRenamed("value", "line").withColumnRenamed("price", "value")


def stock_csv_ingest(spark: SparkSession, root: str, output: str | None = None,
                     rejects: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Type every stock line as (company, date, price); quarantine the rest."""
    return ingest(spark, _decoded(stream_table(spark, root, TABLE)), "stocks", COLUMNS, KEYS,
                  output, rejects, checkpoint, text="line")


STOCK_CSV_INGEST_SQL = f"SELECT file_name, line_no, company, date, value FROM ({STOCKS_SQL})"


def stock_new_files_only(spark: SparkSession, root: str, since: str = NEW_FILES_SINCE,
                         output: str | None = None, rejects: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Ingest only lines of files that landed at or after ``since`` (the first start).

    ``since`` is a fixed instant, not the restart time, so a restarted job
    keeps skipping the same old files; a file is wholly in or out.
    """
    src = stream_table(spark, root, TABLE).where(F.col("file_time") >= F.lit(since).cast("timestamp"))
    return ingest(spark, _decoded(src), "new-stocks", COLUMNS, KEYS, output, rejects, checkpoint, text="line")


STOCK_NEW_FILES_ONLY_SQL = f"""
SELECT file_name, line_no, company, date, value FROM ({STOCKS_SQL})
WHERE file_time >= TIMESTAMPTZ '{NEW_FILES_SINCE}+00'
"""

DAILY_PRICES = T.StructType([
    T.StructField("company", T.StringType()), T.StructField("date", T.DateType()), T.StructField("price", T.DoubleType()),
    T.StructField("file_time", T.TimestampType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType())])


def merge_daily_prices(spark: SparkSession, root: str, table: str | None = None, rejects: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream stock files into a table with one price per company and date.

    The line of the latest file counts (then the greatest file name and line),
    so files may be read in any order.  Bad lines go to ``rejects``.  With the
    same three folders, a later call reads only new files.
    """
    prices = UpsertTable(table or scratch_path(spark, "daily-prices"), DAILY_PRICES, ["company", "date"],
                         ["file_time", "file_name", "line_no"])
    rejects = rejects or scratch_path(spark, "daily-prices-rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        prices.write(good(batch), batch_id)
        quarantine(batch, KEYS).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        batch.unpersist()

    lines = decode_stock_lines(stream_table(spark, root, TABLE), keep=(*KEYS, "file_time"))
    run_batches(lines, write, checkpoint or scratch_path(spark, "daily-prices-checkpoint"))
    return prices.read(spark).select("company", "date", "price")


def monthly_prices(daily: DataFrame) -> DataFrame:
    """Prices of each company and month with any, and growth since the close of its latest earlier month.

    Growth looks back over months without prices; it is null for the first
    month and after a close of 0.
    """
    month = F.trunc("date", "month").alias("month")
    months = daily.groupBy("company", month).agg(
        F.count("*").alias("days"), F.min_by("price", "date").alias("open"), F.max_by("price", "date").alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"))
    before = F.lag("close").over(Window.partitionBy("company").orderBy("month"))
    return months.withColumn("growth", F.when(before != 0, F.col("close") / before))


def stock_monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly prices and growth of every company, from the merged daily prices."""
    return monthly_prices(merge_daily_prices(spark, root))


STOCK_MONTHLY_PRICES_SQL = f"""
WITH d AS (SELECT company, date, value FROM ({STOCKS_SQL})
           QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1),
m AS (SELECT company, date_trunc('month', date)::DATE AS month, count(*) AS days, arg_min(value, date) AS open,
             arg_max(value, date) AS close, max(value) AS high, min(value) AS low FROM d GROUP BY 1, 2)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY company ORDER BY month), 0) AS growth FROM m
"""
