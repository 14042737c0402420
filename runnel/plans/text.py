"""Jobs over socket text lines (``text_lines``: line_id, channel, arrival, value).

Arrival-time windows stand in for the one-second batches of a line stream:
a line belongs to the batch or window that covers its arrival instant, so
results are repeatable however the lines were cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runnel.functions.parse import truncated_int
from runnel.functions.text import char_length, lower_full, split_words
from runnel.operators.windows import assign_windows, sliding_sum, window_start_col
from runnel.session import checkpointed
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import stream_result

TABLE = "text_lines"


def chat_words(lines: DataFrame) -> DataFrame:
    """One row per word of each line: line_id, arrival, position (1-based), word."""
    return lines.select("line_id", "arrival",
                        F.posexplode(split_words("value")).alias("_pos", "word")) \
                .select("line_id", "arrival", (F.col("_pos") + 1).alias("position"), "word")


def _channel(spark: SparkSession, root: str, channel: str, stream: bool = False) -> DataFrame:
    src = stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)
    return src.where(F.col("channel") == channel)


# ---- running aggregates over the whole stream (complete output mode) ----

def running_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Count of every line received since the query started."""
    agg = stream_table(spark, root, TABLE).agg(F.count(F.lit(1)).alias("lineCount"))
    return stream_result(spark, agg, "running-line-count", "complete")


RUNNING_LINE_COUNT_SQL = "SELECT count(*) AS lineCount FROM text_lines"


def running_counts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Lines per distinct name (exact text), draining what is available and stopping."""
    agg = _channel(spark, root, "names", stream=True).groupBy("value").count()
    return stream_result(spark, agg, "running-counts-by-name", "complete")


RUNNING_COUNTS_BY_NAME_SQL = """
SELECT value, count(*) AS count FROM text_lines WHERE channel = 'names' GROUP BY value
"""


def running_number_mean(spark: SparkSession, root: str) -> DataFrame:
    """Number lines cast to integers (decimals truncated), running mean."""
    numbers = _channel(spark, root, "numbers", stream=True).select(truncated_int("value").alias("number"))
    agg = numbers.agg(F.avg("number").alias("agg_so_far"))
    return stream_result(spark, agg, "running-number-mean", "complete")


RUNNING_NUMBER_MEAN_SQL = r"""
SELECT avg(TRY_CAST(regexp_extract(value, '^\s*(-?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER)) AS agg_so_far
FROM text_lines WHERE channel = 'numbers'
"""


#: Aggregates over number lines, by name.
NUMBER_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "stddev": F.stddev_samp,
}


def running_number_aggregate(spark: SparkSession, root: str, name: str, aggregate: Callable[[Column], Column]) -> DataFrame:
    """Keep the caller's ``aggregate`` of the integers among the number lines, over the whole stream.

    ``aggregate`` turns the column of integers (null for other lines) into one
    aggregated value; ``name`` tells its row.
    """
    numbers = _channel(spark, root, "numbers", stream=True).select(truncated_int("value").alias("number"))
    agg = numbers.agg(aggregate(F.col("number")).cast("double").alias("agg_so_far"))
    return stream_result(spark, agg.select(F.lit(name).alias("aggregate"), "agg_so_far"), f"running-{name}", "complete")


def running_number_aggregates(spark: SparkSession, root: str,
                              aggregates: dict[str, Callable[[Column], Column]] = NUMBER_AGGREGATES) -> DataFrame:
    """One row for each of ``aggregates`` with its value after the last batch."""
    return reduce(DataFrame.unionByName, (running_number_aggregate(spark, root, *a) for a in aggregates.items()))


RUNNING_NUMBER_AGGREGATES_SQL = r"""
WITH n AS (SELECT TRY_CAST(regexp_extract(value, '^\s*(-?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS number
           FROM text_lines WHERE channel = 'numbers')
SELECT 'count' AS aggregate, CAST(count(number) AS DOUBLE) AS agg_so_far FROM n
UNION ALL SELECT 'sum', CAST(sum(number) AS DOUBLE) FROM n UNION ALL SELECT 'min', CAST(min(number) AS DOUBLE) FROM n
UNION ALL SELECT 'max', CAST(max(number) AS DOUBLE) FROM n UNION ALL SELECT 'stddev', stddev_samp(number) FROM n
"""


def short_lines_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lines of at most five characters (code points), appended batch by batch."""
    kept = stream_table(spark, root, TABLE).where(char_length("value") <= 5).select("line_id", "value")
    return stream_result(spark, kept, "short-lines", "append")


SHORT_LINES_SQL = "SELECT line_id, value FROM text_lines WHERE length(value) <= 5"


# ---- arrival windows ----

def _rows_by_window(spark: SparkSession, root: str, size: str, slide: str | None) -> DataFrame:
    lines = read_table(spark, root, TABLE, ["line_id", "arrival", "value"])
    return assign_windows(lines, "arrival", size, slide).select(
        "window_start", "window_end", "line_id", "value")


def win_trailing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every second, all lines of the last 10 seconds: each line in 10 windows."""
    return _rows_by_window(spark, root, "10 seconds", "1 second")


def win_sliding_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every 5 seconds, all lines of the last 10 seconds: each line in 2 windows."""
    return _rows_by_window(spark, root, "10 seconds", "5 seconds")


def win_tumbling_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines regrouped into disjoint 10-second arrival windows."""
    return _rows_by_window(spark, root, "10 seconds", None)


def _windows_sql(size_s: int, slide_s: int, select: str, source: str, group_extra: str = "") -> str:
    """DuckDB SQL fanning each row out to the epoch-aligned windows covering it."""
    k = -(-size_s // slide_s)
    return f"""
WITH src AS ({source}),
fan AS (
  SELECT *, (floor(epoch_us(arrival) / {slide_s * 1_000_000})::BIGINT - k) * {slide_s * 1_000_000} AS ws
  FROM src, range(0, {k}) t(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {size_s * 1_000_000}) AS window_end{select}
FROM fan WHERE epoch_us(arrival) < ws + {size_s * 1_000_000}
{group_extra}
"""


WIN_TRAILING_ROWS_SQL = _windows_sql(10, 1, ", line_id, value", "SELECT line_id, arrival, value FROM text_lines")
WIN_SLIDING_ROWS_SQL = _windows_sql(10, 5, ", line_id, value", "SELECT line_id, arrival, value FROM text_lines")
WIN_TUMBLING_ROWS_SQL = _windows_sql(10, 10, ", line_id, value", "SELECT line_id, arrival, value FROM text_lines")


def win_line_count_hour(spark: SparkSession, root: str) -> DataFrame:
    """Every 30 seconds, the lines of the last 60 minutes (120 windows per line), via panes."""
    lines = read_table(spark, root, TABLE, ["arrival"])
    out = sliding_sum(lines, "arrival", "60 minutes", "30 seconds", [], {"count": F.lit(1).cast("bigint")})
    return out.select("window_start", "window_end", "count")


WIN_LINE_COUNT_HOUR_SQL = _windows_sql(3600, 30, ", count(*) AS count", "SELECT arrival FROM text_lines",
                                       "GROUP BY ws")


def win_char_sum(spark: SparkSession, root: str) -> DataFrame:
    """Every 5 seconds, the summed code-point lengths of the last 10 seconds of lines."""
    lines = read_table(spark, root, TABLE, ["arrival", "value"])
    out = sliding_sum(lines, "arrival", "10 seconds", "5 seconds", [],
                      {"total_chars": char_length("value").cast("bigint")})
    return out.select("window_start", "window_end", "total_chars")


def win_char_sum_reduce(spark: SparkSession, root: str) -> DataFrame:
    """The same sums through one fused reduction: line lengths are reduced per
    5-second pane first, then each pane's partial is added into the two windows
    covering it (equal to ``win_char_sum``)."""
    lines = read_table(spark, root, TABLE, ["arrival", "value"])
    pane = lines.groupBy(window_start_col("arrival", "5 seconds").alias("pane")) \
                .agg(F.sum(char_length("value")).alias("chars"))
    fanned = pane.select(F.explode(F.array(F.col("pane"), F.col("pane") - F.expr("INTERVAL 5 SECONDS")))
                         .alias("window_start"), "chars")
    return (fanned.groupBy("window_start").agg(F.sum("chars").cast("bigint").alias("total_chars"))
                  .select("window_start", (F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))
                          .alias("window_end"), "total_chars"))


WIN_CHAR_SUM_SQL = _windows_sql(10, 5, ", sum(length(value))::BIGINT AS total_chars",
                                "SELECT arrival, value FROM text_lines", "GROUP BY ws")


def win_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every 30 seconds, each chat word's count over the last 60 seconds (panes)."""
    words = chat_words(_channel(spark, root, "chat"))
    out = sliding_sum(words, "arrival", "60 seconds", "30 seconds", ["word"], {"count": F.lit(1).cast("bigint")})
    return out.select("window_start", "window_end", "word", "count")


def win_word_revenue(spark: SparkSession, root: str) -> DataFrame:
    """$2 per word longer than 10 characters, totalled over 30 s windows every 10 s."""
    lines = _channel(spark, root, "chat")
    earned = lines.select("arrival", F.aggregate(
        split_words("value"), F.lit(0).cast("bigint"),
        lambda acc, w: acc + F.when(F.char_length(w) > 10, 2).otherwise(0)).alias("revenue"))
    out = sliding_sum(earned, "arrival", "30 seconds", "10 seconds", [], {"revenue": F.col("revenue")})
    return out.select("window_start", "window_end", "revenue")


def chars_per_processing_window(spark: SparkSession, root: str) -> DataFrame:
    """Characters per 10 seconds of processing time, stamped as the stream reads each batch."""
    lines = stream_table(spark, root, TABLE).select(
        F.current_timestamp().alias("processed_at"), char_length("value").alias("chars"))
    agg = lines.groupBy(F.window("processed_at", "10 seconds").alias("w")) \
               .agg(F.sum("chars").cast("bigint").alias("charCount")) \
               .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "charCount")
    return stream_result(spark, agg, "chars-per-processing-window", "complete")


# ---- words per one-second arrival batch ----

def word_batches(spark: SparkSession, root: str) -> DataFrame:
    """Words of chat lines with their one-second arrival batch."""
    words = chat_words(_channel(spark, root, "chat"))
    return words.select(F.date_trunc("second", "arrival").alias("batch_start"),
                        "line_id", "position", "word")


WORD_BATCHES_SQL = r"""
WITH l AS (SELECT line_id, arrival, value,
                  regexp_replace(value, ' +$', '') AS t FROM text_lines WHERE channel = 'chat'),
a AS (SELECT line_id, arrival,
             CASE WHEN value = '' THEN [''] WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END AS ws
      FROM l)
SELECT date_trunc('second', arrival) AS batch_start, line_id, CAST(p AS INTEGER) AS position, ws[p] AS word
FROM a, generate_series(1, len(ws)) g(p) WHERE len(ws) > 0
"""


def word_batches_to_text(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each one-second batch of chat words as its own text folder.

    The words are first stored as a table under the shared folder; the text
    folders (one word per line, one folder per non-empty batch) are written
    from it with dynamic partition overwrite, so rewriting a batch replaces
    its folder.  Returns the stored word table.
    """
    from runnel.streaming.sinks import write_batches_as_text
    from runnel.session import scratch_path
    words = word_batches(spark, root)
    table = scratch_path(spark, "word-batches")
    words.write.parquet(table)
    stored = spark.read.parquet(table)
    write_batches_as_text(stored, "batch_start", "word", output or scratch_path(spark, "word-batch-text"))
    return stored


# ---- hourly word statistics ----

def _hourly_words(spark: SparkSession, root: str) -> DataFrame:
    words = chat_words(_channel(spark, root, "chat")).where(F.col("word") != "")
    return words.select(F.date_trunc("hour", "arrival").alias("window_start"), "word")


def top_words_per_hour(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent chat words per arrival hour (count desc, then word)."""
    counts = _hourly_words(spark, root).groupBy("window_start", "word").count()
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.col("count").desc(), F.col("word").asc()))
    return (counts.select("window_start", rank.alias("rank"), "word", "count")
                  .where(F.col("rank") <= k))


TOP_WORDS_PER_HOUR_SQL = WORD_BATCHES_SQL.replace(
    "SELECT date_trunc('second', arrival) AS batch_start, line_id, CAST(p AS INTEGER) AS position, ws[p] AS word",
    "SELECT date_trunc('hour', arrival) AS h, ws[p] AS word") 
TOP_WORDS_PER_HOUR_SQL = f"""
WITH w AS ({TOP_WORDS_PER_HOUR_SQL}),
c AS (SELECT h, word, count(*) AS count FROM w WHERE word <> '' GROUP BY h, word),
r AS (SELECT h AS window_start,
             CAST(row_number() OVER (PARTITION BY h ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def distinct_words_per_hour_approx(spark: SparkSession, root: str, bits: int = 12) -> DataFrame:
    """Distinct chat words per arrival hour, estimated with sketches of ``2 ** bits`` registers."""
    return (_hourly_words(spark, root).groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", bits)).alias("distinct_words")))


# ---- sentiment ----

def text_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per chat line: summed lexicon score of its lower-cased words and the match count."""
    lines = _channel(spark, root, "chat").select("line_id", "value")
    terms = read_table(spark, root, "sentiment_terms", ["term", "score"])
    return score_lines(lines, terms)


def score_lines(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum lexicon scores over each line's words; lines without a match score 0."""
    words = lines.select("line_id", F.explode_outer(split_words("value")).alias("word")) \
                 .select("line_id", lower_full("word").alias("term"))
    lexicon = terms.select("term", F.col("score").cast("bigint").alias("score"))
    scored = words.join(lexicon, "term", "left")
    return scored.groupBy("line_id").agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("score"),
        F.count("score").cast("int").alias("matched"))


_CHAT_WORDS_SQL = WORD_BATCHES_SQL.replace(
    "SELECT date_trunc('second', arrival) AS batch_start, line_id, CAST(p AS INTEGER) AS position, ws[p] AS word",
    "SELECT line_id, arrival, ws[p] AS word")

WIN_WORD_COUNTS_SQL = _windows_sql(60, 30, ", word, count(*) AS count", _CHAT_WORDS_SQL, "GROUP BY ws, word")

_LINE_REVENUE_SQL = f"""
SELECT l.line_id, l.arrival, coalesce(sum(CASE WHEN length(w.word) > 10 THEN 2 ELSE 0 END), 0) AS rev
FROM (SELECT line_id, arrival FROM text_lines WHERE channel = 'chat') l
LEFT JOIN ({_CHAT_WORDS_SQL}) w ON w.line_id = l.line_id
GROUP BY l.line_id, l.arrival
"""

WIN_WORD_REVENUE_SQL = _windows_sql(30, 10, ", CAST(sum(rev) AS BIGINT) AS revenue", _LINE_REVENUE_SQL, "GROUP BY ws")

TEXT_SENTIMENT_SQL = f"""
WITH w AS ({_CHAT_WORDS_SQL})
SELECT l.line_id, CAST(coalesce(sum(t.score), 0) AS BIGINT) AS score, CAST(count(t.score) AS INTEGER) AS matched
FROM (SELECT line_id FROM text_lines WHERE channel = 'chat') l
LEFT JOIN w ON w.line_id = l.line_id
LEFT JOIN sentiment_terms t ON t.term = lower(w.word)
GROUP BY l.line_id
"""


def sentiment_over_time(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Mood of the chat per hour of arrival, and of the ``hours`` up to its end.

    Lines are summed by hour first; each hour then adds its sums to the hours
    that look back on it, so busy hours weigh more and no task sees all hours.
    """
    chat = _channel(spark, root, "chat").select("line_id", "arrival")
    score = F.col("score")
    hourly = chat.join(text_sentiment(spark, root), "line_id").groupBy(F.date_trunc("hour", "arrival").alias("window_start")).agg(
        F.count("*").alias("lines"), F.count_if(score > 0).alias("positive"), F.count_if(score < 0).alias("negative"),
        F.sum("score").alias("total"))
    hourly = checkpointed(hourly)
    later = F.explode(F.sequence(F.col("window_start"), F.col("window_start") + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR")))
    day = hourly.select(later.alias("window_start"), "lines", "total").groupBy("window_start").agg(
        (F.sum("total") / F.sum("lines")).alias("day_score"))
    return hourly.join(day, "window_start").select(
        "window_start", "lines", "positive", "negative", (F.col("total") / F.col("lines")).alias("mean_score"), "day_score")


SENTIMENT_OVER_TIME_SQL = f"""
WITH h AS (SELECT date_trunc('hour', l.arrival) AS window_start, count(*) AS lines, count(*) FILTER (WHERE s.score > 0) AS positive,
                  count(*) FILTER (WHERE s.score < 0) AS negative, sum(s.score) AS total
           FROM text_lines l JOIN ({TEXT_SENTIMENT_SQL}) s USING (line_id) GROUP BY 1)
SELECT window_start, lines, positive, negative, total / lines AS mean_score, sum(total) OVER d / sum(lines) OVER d AS day_score FROM h
WINDOW d AS (ORDER BY window_start RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""
