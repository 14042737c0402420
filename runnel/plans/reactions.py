"""Jobs over broker records (``kafka_messages``), mainly the reaction-time study.

The ``reactions`` topic carries one click per message as JSON
``{"subject", "session", "seq", "deltaTime", "sentAt"}``.  Producer retries
repeat a message at a later offset; a click is identified by (subject,
session, seq) and taken from its smallest (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from runnel.functions.text import upper_full
from runnel.operators.decode import decode_envelopes, decode_reactions, good, quarantine
from runnel.operators.live_average import AVERAGES, live_averages
from runnel.operators.sessions import gap_sessions
from runnel.session import ROCKSDB, scratch_path, settings
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import ingest, run_batches, stream_result
from runnel.streaming.upserts import UpsertTable

TABLE = "kafka_messages"
CLICK_COLUMNS = ["partition", "offset", "subject", "session", "seq", "deltaTime", "sentAt"]
ROLLING_ROWS = 10
SESSION_GAP = "5 minutes"

# Good reaction records as DuckDB sees them.
REACTIONS_SQL = r"""
WITH m AS (SELECT partition, "offset", TRY_CAST(decode(value) AS JSON) AS js FROM kafka_messages
           WHERE topic = 'reactions' AND value IS NOT NULL),
o AS (SELECT * FROM m WHERE js IS NOT NULL AND json_type(js) = 'OBJECT')
SELECT partition, "offset", CAST(js->>'$.subject' AS BIGINT) AS subject, js->>'$.session' AS session,
       CAST(js->>'$.seq' AS INTEGER) AS seq, CAST(js->>'$.deltaTime' AS INTEGER) AS deltaTime,
       make_timestamp(CAST(js->>'$.sentAt' AS BIGINT) * 1000) AS sentAt
FROM o
WHERE json_type(js, '$.subject') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.seq') IN ('BIGINT', 'UBIGINT')
  AND json_type(js, '$.deltaTime') IN ('BIGINT', 'UBIGINT') AND json_type(js, '$.sentAt') IN ('BIGINT', 'UBIGINT')
  AND json_type(js, '$.session') = 'VARCHAR'
  AND TRY_CAST(js->>'$.seq' AS INTEGER) IS NOT NULL AND TRY_CAST(js->>'$.deltaTime' AS INTEGER) IS NOT NULL
"""

CLICKS_SQL = f"""
SELECT * FROM ({REACTIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY subject, session, seq ORDER BY partition, "offset") = 1
"""


def _messages(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    return stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)


def kafka_topic_read(spark: SparkSession, root: str, output: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Every record of every topic with key and value decoded as UTF-8 text.

    With the ``output`` and ``checkpoint`` of an earlier run, it reads on from there.
    """
    records = decode_envelopes(_messages(spark, root, stream=True))
    return stream_result(spark, records, "topic-read", "append", output, checkpoint)


KAFKA_TOPIC_READ_SQL = """
SELECT topic, partition, "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM kafka_messages
"""


def kafka_upper_publish(spark: SparkSession, root: str, topic: str = "lines") -> DataFrame:
    """Messages of a topic upper-cased, with no key (null values give no message)."""
    lines = decode_envelopes(_messages(spark, root, stream=True)).where(
        (F.col("topic") == topic) & F.col("value").isNotNull())
    out = lines.select(F.lit(None).cast("string").alias("key"), upper_full("value").alias("value"))
    return stream_result(spark, out, "upper-publish", "append")


KAFKA_UPPER_PUBLISH_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key, upper(decode(value)) AS value FROM kafka_messages
WHERE topic = 'lines' AND value IS NOT NULL
"""


def continuous_passthrough(spark: SparkSession, root: str, topic: str = "lines") -> DataFrame:
    """Text records of a topic passed through unchanged: partition, offset, value.

    Against a broker, ``passthrough_continuous`` runs this projection with a
    continuous trigger (2-second checkpoint interval).  File sources cannot
    run continuously, so over stored records it runs as one micro-batch.
    """
    rows = decode_envelopes(_messages(spark, root, stream=True)).where(F.col("topic") == topic)
    return stream_result(spark, rows.select("partition", "offset", "value"), "passthrough", "append")


def passthrough_continuous(records: DataFrame, sink_format: str, options: dict[str, str],
                           checkpoint: str, interval: str = "2 seconds"):
    """Start a continuous-processing pass-through of decoded values (broker sources only)."""
    out = records.select("partition", "offset", F.col("value").cast("string").alias("value"))
    return (out.writeStream.format(sink_format).options(**options)
            .option("checkpointLocation", checkpoint).trigger(continuous=interval).start())


CONTINUOUS_PASSTHROUGH_SQL = """
SELECT partition, "offset", decode(value) AS value FROM kafka_messages WHERE topic = 'lines'
"""


def kafka_pairs_latest(spark: SparkSession, root: str, since: str = "2024-03-16 00:00:00") -> DataFrame:
    """Key and value strings of records that reached the broker after the consumer started.

    Starting from the latest offsets means only records written after the
    start instant ``since`` are read; ``runnel.sources.kafka.latest_pairs``
    does this against a broker with a consumer group and no auto-commit.
    """
    rows = decode_envelopes(_messages(spark, root)).where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    return rows.select("topic", "partition", "offset", "key", "value")


def reaction_records(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    msgs = _messages(spark, root, stream).where(F.col("topic") == "reactions")
    return decode_reactions(msgs)


def kafka_reactions_decode(spark: SparkSession, root: str, output: str | None = None,
                           rejects: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the reactions topic from the earliest offset into typed clicks; quarantine bad records."""
    return ingest(spark, reaction_records(spark, root, stream=True), "reactions", CLICK_COLUMNS, ["partition", "offset"],
                  output, rejects, checkpoint)


KAFKA_REACTIONS_DECODE_SQL = REACTIONS_SQL


def dedupe_clicks(records: DataFrame) -> DataFrame:
    """One row per (subject, session, seq): the record with the smallest (partition, offset).

    A partially aggregated ``min`` over a struct: retries collapse map-side.
    """
    first = records.groupBy("subject", "session", "seq").agg(
        F.min(F.struct("partition", "offset", "deltaTime", "sentAt")).alias("r"))
    return first.select("subject", "session", "seq", "r.partition", "r.offset", "r.deltaTime", "r.sentAt")


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_clicks(good(reaction_records(spark, root)))


def reaction_subject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: sessions, clicks, mean/min/max reaction time (outliers included)."""
    c = clicks(spark, root)
    return c.groupBy("subject").agg(
        F.countDistinct("session").alias("sessions"), F.count(F.lit(1)).alias("clicks"),
        (F.sum(F.col("deltaTime").cast("bigint")) / F.count(F.lit(1))).alias("mean_ms"),
        F.min("deltaTime").alias("min_ms"), F.max("deltaTime").alias("max_ms"))


REACTION_SUBJECT_SUMMARY_SQL = f"""
SELECT subject, count(DISTINCT session) AS sessions, count(*) AS clicks,
       sum(deltaTime::BIGINT)::DOUBLE / count(*) AS mean_ms, min(deltaTime) AS min_ms, max(deltaTime) AS max_ms
FROM ({CLICKS_SQL}) GROUP BY subject
"""


def reaction_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per subject: exact click count and median / 95th-percentile reaction time.

    ``percentile_approx`` is a mergeable sketch (partial aggregation), so a
    subject holding a large share of all clicks does not land in one task;
    its rank error is at most n / ``accuracy``.
    """
    c = clicks(spark, root)
    q = F.percentile_approx("deltaTime", [0.5, 0.95], accuracy)
    return c.groupBy("subject").agg(F.count(F.lit(1)).alias("clicks"), q.alias("q")).select(
        "subject", "clicks", F.col("q")[0].cast("int").alias("median_ms"), F.col("q")[1].cast("int").alias("p95_ms"))


def distinct_subjects_per_hour_approx(spark: SparkSession, root: str, bits: int = 12) -> DataFrame:
    """Distinct clicking subjects per UTC hour of ``sentAt``, estimated with sketches of ``2 ** bits`` registers."""
    c = clicks(spark, root)
    return c.groupBy(F.date_trunc("hour", "sentAt").alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subject", bits)).alias("subjects"))


def reaction_sessions_gap(spark: SparkSession, root: str, gap: str = SESSION_GAP) -> DataFrame:
    """Activity windows per subject: runs of clicks less than ``gap`` apart."""
    c = clicks(spark, root)
    return gap_sessions(c, "subject", "sentAt", gap, "deltaTime").select(
        "subject", "start", "end", "clicks", "mean_ms")


REACTION_SESSIONS_GAP_SQL = f"""
WITH c AS ({CLICKS_SQL}),
f AS (SELECT subject, sentAt, deltaTime,
             CASE WHEN lag(sentAt) OVER (PARTITION BY subject ORDER BY sentAt) IS NULL
                    OR sentAt - lag(sentAt) OVER (PARTITION BY subject ORDER BY sentAt) >= INTERVAL 5 MINUTE
                  THEN 1 ELSE 0 END AS brk FROM c),
g AS (SELECT *, sum(brk) OVER (PARTITION BY subject ORDER BY sentAt ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT subject, min(sentAt) AS start, max(sentAt) + INTERVAL 5 MINUTE AS "end", count(*) AS clicks,
       sum(deltaTime::BIGINT)::DOUBLE / count(*) AS mean_ms
FROM g GROUP BY subject, sid
"""


def rolling_average(clicks_df: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    """Mean reaction time of each click and up to ``n - 1`` clicks before it, by seq, per session."""
    w = Window.partitionBy("subject", "session").orderBy("seq").rowsBetween(-(n - 1), 0)
    return clicks_df.select(
        "subject", "session", "seq", "deltaTime",
        F.count(F.lit(1)).over(w).cast("int").alias("n_values"),
        (F.sum(F.col("deltaTime").cast("bigint")).over(w) / F.count(F.lit(1)).over(w)).alias("rolling_avg"))


def reactions_rolling_average(spark: SparkSession, root: str, table: str | None = None, landing: str | None = None,
                              rejects: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Study job: stream clicks in (with quarantine), then keep rolling averages in a table.

    The stream lands decoded clicks in a replay-safe clicks table; the
    averages are computed over that table with retries dropped and written to
    ``table``.  With the ``landing``, ``rejects`` and ``checkpoint`` folders of
    an earlier run, the stream goes on from where that run stopped.
    """
    landed = kafka_reactions_decode(spark, root, landing, rejects, checkpoint)
    table = table or scratch_path(spark, "rolling-averages")
    rolling_average(dedupe_clicks(landed)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


REACTIONS_ROLLING_AVERAGE_SQL = f"""
SELECT subject, session, seq, deltaTime,
       CAST(count(*) OVER w AS INTEGER) AS n_values,
       sum(deltaTime::BIGINT) OVER w / count(*) OVER w AS rolling_avg
FROM ({CLICKS_SQL})
WINDOW w AS (PARTITION BY subject, session ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def reaction_live_corrections(spark: SparkSession, root: str, table: str | None = None, rejects: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Rolling averages as they were first shown, as they are now, and how often late clicks changed them.

    Records take effect in batches of one minute of broker time, in time order.
    After each micro-batch, new and corrected averages go to ``table``, and
    unreadable records to ``rejects``.  With the ``table``, ``rejects`` and
    ``checkpoint`` folders of an earlier run, it goes on from there.
    """
    averages = UpsertTable(table or scratch_path(spark, "live-averages"), T.StructType.fromDDL(AVERAGES),
                           ["subject", "session", "seq"], ["corrections"])
    checkpoint = checkpoint or scratch_path(spark, "live-averages-checkpoint")
    messages = _messages(spark, root, stream=True).where(F.col("topic") == "reactions")
    records = decode_reactions(messages, keep=("partition", "offset", "timestamp"))
    stream_result(spark, quarantine(records, ["partition", "offset"]), "live-averages-rejects", "append", rejects,
                  f"{checkpoint}/rejects")
    live = live_averages(good(records).withColumn("batch", F.date_trunc("minute", "timestamp")), ROLLING_ROWS)
    with settings(spark, ROCKSDB):
        run_batches(live, averages.write, f"{checkpoint}/averages", "update")
    return averages.read(spark)


def session_report(clicks_df: DataFrame, full: int = 100, ends: int = 10) -> DataFrame:
    """Per session: start, clicks, how many of the numbers 1 to ``full`` are missing, and reaction times at both ends.

    ``first_ms`` and ``last_ms`` are means over the ``ends`` clicks with the
    smallest and the greatest ``seq``, or over all if there are fewer.
    """
    by_seq = Window.partitionBy("subject", "session").orderBy("seq")
    whole = by_seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = clicks_df.withColumns({"rank": F.row_number().over(by_seq), "clicks": F.count("*").over(whole)})
    delta = F.col("deltaTime").cast("bigint")
    return ranked.groupBy("subject", "session").agg(
        F.min("sentAt").alias("started"), F.count("*").alias("clicks"),
        (full - F.count_if(F.col("seq").between(1, full))).cast("int").alias("missing"),
        F.avg(F.when(F.col("rank") <= ends, delta)).alias("first_ms"),
        F.avg(F.when(F.col("rank") > F.col("clicks") - ends, delta)).alias("last_ms"))


def reaction_session_report(spark: SparkSession, root: str, landing: str | None = None, rejects: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream clicks in, with unreadable records in quarantine, and report on every session; resumes like the decoding job."""
    return session_report(dedupe_clicks(kafka_reactions_decode(spark, root, landing, rejects, checkpoint)))


REACTION_SESSION_REPORT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY subject, session ORDER BY seq) AS up,
                  row_number() OVER (PARTITION BY subject, session ORDER BY seq DESC) AS down FROM ({CLICKS_SQL}))
SELECT subject, session, min(sentAt) AS started, count(*) AS clicks,
       CAST(100 - count(*) FILTER (WHERE seq BETWEEN 1 AND 100) AS INTEGER) AS missing,
       avg(deltaTime) FILTER (WHERE up <= 10) AS first_ms, avg(deltaTime) FILTER (WHERE down <= 10) AS last_ms
FROM r GROUP BY subject, session
"""
