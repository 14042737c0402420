"""Jobs over all topics of the message broker (``kafka_messages``).

One subscription carries records of several kinds.  Each lands in the typed
table of its topic, or in quarantine with its position and raw bytes, so that
every record can be accounted for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.operators.decode import CAR_FIELDS, CAR_SCHEMA, OK, decode_cars, decode_reactions, good
from runnel.session import scratch_path
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import run_batches
from runnel.streaming.upserts import UpsertTable

TABLE = "kafka_messages"
POSITION = ["topic", "partition", "offset"]
POSITION_SCHEMA = "topic string, partition int, offset long"


def decode_text_messages(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Messages whose value is text: the columns ``keep`` and ``line``; good if the value is valid UTF-8, also when empty."""
    text = F.col("value").cast("string")
    return messages.select(*keep, text.alias("line"), F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias(OK))


def decode_car_messages(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Messages whose value is a car as JSON, in valid UTF-8: the columns ``keep`` and the car's fields."""
    text = F.col("value").cast("string")
    valid = messages.withColumn("value", F.when(F.is_valid_utf8(text), text))
    return decode_cars(valid, keep=keep).drop("value")


def decode_click_messages(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Messages of the reaction study: the columns ``keep`` and a typed click."""
    return decode_reactions(messages, keep=keep).drop("value")


#: Reads messages into the columns it is told to keep, typed columns, and the flag for readable ones.
MessageDecoder = Callable[[DataFrame, tuple[str, ...]], DataFrame]
#: The table that each topic lands in, and how its messages are read.
TOPIC_TABLES: dict[str, tuple[str, MessageDecoder]] = {
    "reactions": ("clicks", decode_click_messages),
    "cars": ("cars", decode_car_messages),
    "lines": ("lines", decode_text_messages),
}


def read_topics(messages: DataFrame, tables: dict[str, tuple[str, MessageDecoder]]) -> DataFrame:
    """Every message once, with its position, the table it ``lands_in``, and a struct of typed columns for each table.

    A message that cannot be read, or whose topic has no table, lands in none
    and keeps its bytes as ``raw_key`` and ``raw_value``.  Each decoder sees the
    values of its own topic only, so all of them work in one pass over the messages.
    """
    message, lands_in = F.col("message"), F.col("lands_in")
    read = messages.select(F.struct(*messages.columns).alias("message"), F.lit(None).cast("string").alias("lands_in"))
    for topic, (table, decode) in tables.items():
        own, kept = message["topic"] == topic, read.columns
        decoded = decode(read.select("*", *[F.when(own, message[c]).alias(c) for c in messages.columns]), tuple(kept))
        typed = F.struct(*[c for c in decoded.columns if c not in (*kept, OK)])
        read = decoded.select("message", F.when(own & F.col(OK), table).otherwise(lands_in).alias("lands_in"),
                              *kept[2:], typed.alias(table))
    raw = [F.when(lands_in.isNull(), message[c]).alias(f"raw_{c}") for c in ("key", "value")]
    return read.select(*[message[c].alias(c) for c in POSITION], *raw, "lands_in", *[table for table, _ in tables.values()])


def land_topics(messages: DataFrame, folder: str, checkpoint: str,
                tables: dict[str, tuple[str, MessageDecoder]] | None = None) -> None:
    """Stream ``messages`` into one table per topic under ``folder``, and the others into ``quarantine``.

    Each micro-batch replaces its own folder in every table, so a replay adds
    nothing; with the same folders, a later call goes on where this one ended.
    """
    tables = tables or TOPIC_TABLES

    def write(batch: DataFrame, batch_id: int) -> None:
        read = read_topics(batch, tables).persist()
        for table, _ in tables.values():
            landed = read.where(F.col("lands_in") == table).select(*POSITION, f"{table}.*")
            landed.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")
        bad = read.where(F.col("lands_in").isNull()).select(*POSITION, "raw_key", "raw_value")
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        read.unpersist()

    run_batches(messages, write, checkpoint)


def account_for(messages: DataFrame, folder: str, tables: list[str]) -> DataFrame:
    """Per topic and partition: the records of ``messages``, and how many of them landed and were quarantined."""
    spark = messages.sparkSession

    def stored(table: str, name: str) -> DataFrame:
        rows = spark.read.schema(POSITION_SCHEMA).parquet(f"{folder}/{table}")
        return rows.select(*POSITION, F.lit(name).alias("went"))

    went = stored("quarantine", "quarantined")
    for table in tables:
        went = went.unionByName(stored(table, "landed"))
    seen = messages.select(*POSITION, F.lit("came").alias("went")).unionByName(went)
    count = lambda name: F.count_if(F.col("went") == name)
    came = F.when(F.col("went") == "came", F.col("offset"))
    return seen.groupBy("topic", "partition").agg(
        count("came").alias("records"), count("landed").alias("landed"), count("quarantined").alias("quarantined"),
        F.min(came).alias("first_offset"), F.max(came).alias("last_offset"))


def kafka_topics_to_tables(spark: SparkSession, root: str, folder: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Land every topic in its typed table, and account for every record.

    With the ``folder`` and ``checkpoint`` of an earlier run, it goes on from there.
    """
    folder = folder or scratch_path(spark, "topics")
    land_topics(stream_table(spark, root, TABLE), folder, checkpoint or scratch_path(spark, "topics-checkpoint"))
    return account_for(read_table(spark, root, TABLE, POSITION), folder, [table for table, _ in TOPIC_TABLES.values()])


CURRENT_CARS = T.StructType([
    T.StructField("key", T.StringType()), *CAR_SCHEMA.fields, T.StructField("updated", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("deleted", T.BooleanType())])


def car_changes(messages: DataFrame) -> DataFrame:
    """What each message of the cars topic does to the car of its key, with the flag for messages that cannot be read.

    An empty message deletes the car, a readable one replaces all its fields.
    """
    key = F.col("key").cast("string")
    keyed = messages.select(F.when(F.is_valid_utf8(key), key).alias("key"), "value", F.col("timestamp").alias("updated"),
                            "partition", "offset", F.col("value").isNull().alias("deleted"))
    read = decode_car_messages(keyed, ("key", "updated", "partition", "offset", "deleted"))
    return read.withColumn(OK, (F.col(OK) | F.col("deleted")) & F.col("key").isNotNull())


def kafka_cars_current(spark: SparkSession, root: str, table: str | None = None, rejects: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """The current car of each message key: the latest message counts, and an empty one deletes.

    Messages are ordered by time, partition and offset, in whatever order they
    are read.  With the ``table``, ``rejects`` and ``checkpoint`` of an earlier
    run, it goes on from there.
    """
    cars = UpsertTable(table or scratch_path(spark, "current-cars"), CURRENT_CARS, ["key"],
                       ["updated", "partition", "offset"], "deleted")
    rejects = rejects or scratch_path(spark, "current-cars-rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        cars.write(good(batch), batch_id)
        batch.where(~F.col(OK)).select("partition", "offset").write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        batch.unpersist()

    messages = stream_table(spark, root, TABLE).where(F.col("topic") == "cars")
    run_batches(car_changes(messages), write, checkpoint or scratch_path(spark, "current-cars-checkpoint"))
    return cars.read(spark).select("key", *CAR_FIELDS, "updated")
