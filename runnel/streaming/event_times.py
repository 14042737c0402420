"""Keep the event times and the watermark that each micro-batch of a running query reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

SCHEMA = "name string, batch_id long, rows long, min string, max string, watermark string"


class EventTimeLog(StreamingQueryListener):
    """Stores one row per query and micro-batch with new rows in ``folder``.

    Add it with ``spark.streams.addListener``.  Only queries with a name and a
    watermark are logged.  ``watermark`` is the one that the batch ran under;
    what the batch saw moves it for the next one.  A batch that is run again
    replaces its row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name and progress.numInputRows and "watermark" in progress.eventTime:
            times = progress.eventTime
            row = (progress.name, progress.batchId, progress.numInputRows, times.get("min"), times.get("max"), times["watermark"])
            self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("overwrite").json(
                f"{self.folder}/query={progress.name}/batch={progress.batchId}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def read(self) -> DataFrame:
        """The rows stored so far, with times as instants."""
        rows = self.spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").json(self.folder)
        return rows.withColumns({c: F.to_timestamp(c) for c in ("min", "max", "watermark")})
