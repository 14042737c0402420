"""Message-broker (Kafka) sources.

``subscribe`` builds the streaming reader with Spark's Kafka connector; the
decoding jobs in ``runnel.plans.reactions`` work on any frame with the
connector's row layout (key, value, topic, partition, offset, timestamp,
timestampType), so they run the same over a live topic or a stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
              starting_offsets: str = "earliest", group_id_prefix: str | None = None,
              extra_options: dict[str, str] | None = None) -> DataFrame:
    """Stream records of ``topics``; offsets are tracked in the query checkpoint.

    Spark's Kafka source never commits offsets to the broker, so a restart
    resumes exactly from the checkpoint, neither losing nor repeating records.
    """
    if isinstance(topics, list):
        topics = ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def latest_pairs(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                 group_id: str) -> DataFrame:
    """Key and value strings from the latest offsets, in a consumer group; Spark never commits offsets."""
    df = subscribe(spark, bootstrap_servers, topics, "latest", extra_options={"kafka.group.id": group_id})
    return df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
