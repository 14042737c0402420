"""A custom partitioned streaming source for feeds without a built-in connector.

The feed is a folder of immutable segment files (Parquet) that an outside
producer adds over time, named so that lexical order is arrival order.  The
stream's offset is the number of segments consumed; each micro-batch reads
the new segments, one input partition per segment, on the executors.
Segments are read in Arrow record batches, so rows never pass through the
driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "runnel_segment_feed"


class SegmentPartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


def _segments(folder: str) -> list[str]:
    if not os.path.isdir(folder):
        return []
    return sorted(os.path.join(folder, f) for f in os.listdir(folder)
                  if f.endswith(".parquet") and not f.startswith((".", "_")))


class SegmentFeedReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.folder = options["path"]
        self.schema = schema

    def initialOffset(self) -> dict:
        return {"segments": 0}

    def latestOffset(self) -> dict:
        return {"segments": len(_segments(self.folder))}

    def partitions(self, start: dict, end: dict):
        segs = _segments(self.folder)
        return [SegmentPartition(p) for p in segs[start["segments"]:end["segments"]]]

    def read(self, partition: SegmentPartition):
        import pyarrow as pa
        import pyarrow.parquet as pq
        names = self.schema.fieldNames()
        for batch in pq.ParquetFile(partition.path).iter_batches(columns=names, batch_size=8192):
            # Spark takes microsecond instants; segments may carry nanosecond ones.
            cols = [c.cast(pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(c.type) else c
                    for c in batch.columns]
            yield pa.RecordBatch.from_arrays(cols, names=batch.schema.names)

    def commit(self, end: dict) -> None:
        pass


class SegmentFeed(DataSource):
    """``spark.readStream.format("runnel_segment_feed").schema(s).option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("a segment feed needs a declared schema")

    def streamReader(self, schema: StructType) -> SegmentFeedReader:
        return SegmentFeedReader(schema, self.options)


def read_feed(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Stream a segment feed with a declared schema.

    The source classes are pickled by value, since Spark plans Python data
    sources in a separate Python process that may not see this package.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SegmentFeed)
    return spark.readStream.format(FORMAT).schema(schema).option("path", folder).load()


def ingest_feed(spark: SparkSession, folder: str, schema: StructType | str, output: str,
                checkpoint: str) -> DataFrame:
    """Append every segment present now to ``output`` (Parquet, exactly-once) and stop.

    Python stream readers run with a processing-time trigger here; the query
    is stopped once everything available has been processed.
    """
    from runnel.session import ship_package
    ship_package(spark)
    df = read_feed(spark, folder, schema)
    query = (df.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(df.schema).parquet(output)
