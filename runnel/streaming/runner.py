"""Run a streaming query over what is available, then read its output back.

Jobs that must show a streaming output mode run a real query with the
``availableNow`` trigger: Spark reads every file present at start (in
micro-batches bounded by the source's rate options), runs any no-data batch
a watermark needs, and stops.  Output goes to a folder so the result can be
read back as a bounded frame:

* append  -> the Parquet file sink, exactly-once through its commit log;
* complete -> ``foreachBatch`` overwriting the folder with the full result;
* update  -> ``foreachBatch`` writing each batch to its own ``batch=N``
  folder, overwritten when a batch is replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runnel.operators.decode import good, quarantine
from runnel.session import path_exists, scratch_path


@dataclass
class StreamRun:
    """Where a run wrote its output and state."""
    output: str
    checkpoint: str
    query: StreamingQuery | None = None


def _complete_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _update_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start(df: DataFrame, output: str, checkpoint: str, output_mode: str = "append",
          trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` writing to ``output`` in the given output mode."""
    trigger = trigger or {"availableNow": True}
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if output_mode == "append":
        writer = writer.format("parquet").option("path", output)
    elif output_mode == "complete":
        writer = writer.foreachBatch(_complete_writer(output))
    elif output_mode == "update":
        writer = writer.foreachBatch(_update_writer(output))
    else:
        raise ValueError(f"unknown output mode {output_mode!r}")
    return writer.trigger(**trigger).start()


def await_done(query: StreamingQuery) -> None:
    """Wait until the query has finished its input; raises what made it fail."""
    query.awaitTermination()


def run_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Hand everything available to ``write``, one micro-batch after the other, and stop."""
    await_done(df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def run_available(spark: SparkSession, df: DataFrame, name: str, output_mode: str = "append",
                  output: str | None = None, checkpoint: str | None = None) -> StreamRun:
    """Process everything available with ``availableNow`` and stop.

    Given the ``output`` and ``checkpoint`` of an earlier run, it goes on from
    where that run stopped.
    """
    output = output or scratch_path(spark, f"{name}-out")
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")
    query = start(df, output, checkpoint, output_mode)
    await_done(query)
    return StreamRun(output, checkpoint, query)


def read_output(spark: SparkSession, run: StreamRun, output_mode: str,
                schema: T.StructType) -> DataFrame:
    """Read what a run wrote as a bounded frame.

    For update mode this is every emitted row with its micro-batch number in
    ``batch``; callers keep the last row per key for the final state.
    """
    if output_mode == "update":
        schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        if not path_exists(spark, run.output):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", run.output).parquet(run.output)
    if output_mode == "complete" and not path_exists(spark, run.output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run.output)


def stream_result(spark: SparkSession, df: DataFrame, name: str, output_mode: str = "append",
                  output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run ``df`` to completion and return what the sink holds afterwards."""
    run = run_available(spark, df, name, output_mode, output, checkpoint)
    return read_output(spark, run, output_mode, df.schema)


def ingest(spark: SparkSession, decoded: DataFrame, name: str, columns: list[str], keys: list[str],
           output: str | None = None, rejects: str | None = None, checkpoint: str | None = None,
           text: str = "value") -> DataFrame:
    """Store the good rows of a decoded stream in ``output`` and quarantine the others in ``rejects``.

    Each micro-batch has a folder of its own in both, so a replay overwrites
    instead of duplicating.  Run again with the same three folders, it takes up
    only what arrived since.  Returns the good rows stored so far.
    """
    output = output or scratch_path(spark, name)
    rejects = rejects or scratch_path(spark, f"{name}-rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good(batch).select(*columns).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        quarantine(batch, keys, text).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        batch.unpersist()

    run_batches(decoded, write, checkpoint or scratch_path(spark, f"{name}-checkpoint"))
    schema = decoded.select(*columns).schema
    if not path_exists(spark, output):  # there was no input yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*columns)
