"""Read the raw input tables, either as a bounded frame or as a stream.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder: a single file, or a folder of part files.  A streaming read picks up
part files that land later as new micro-batches; a fixed schema is taken from
the data once, as a static read would before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.session import is_folder


#: Most files in one micro-batch, so that a first run over a long history works in steps.
FILES_PER_BATCH = 1000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Bounded read of one table; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of one table.

    A folder of part files is streamed as it is.  A single file cannot be
    streamed by its path, so the stream then watches the root folder and keeps
    only files called ``<name>.parquet``.  ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_or_stream(spark: SparkSession, root: str, name: str, stream: bool) -> DataFrame:
    return stream_table(spark, root, name) if stream else read_table(spark, root, name)
