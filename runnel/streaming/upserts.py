"""A stored table with one row per key, kept up to date by a stream.

Rewriting the table in every micro-batch would cost as much as the table is
large.  Instead each batch stores its own changes, at most one per key, in a
folder of its own; a reader takes the latest change of each key.  Every few
batches the changes so far are merged into a new base, so that a reader has
few of them to merge.  A change says by its ``order`` columns how late it is,
so batches may come in any order, and a batch or message that is stored twice
changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.session import folder_names


@dataclass(frozen=True)
class UpsertTable:
    """Rows of ``schema`` under ``path``; of each key the row with the greatest ``order`` counts.

    ``deleted`` names a boolean column that is true in changes which delete
    their key.  They stay stored, since an older change may still arrive.
    """
    path: str
    schema: T.StructType
    keys: list[str]
    order: list[str]
    deleted: str | None = None
    merge_every: int = 20

    def _latest(self, changes: DataFrame) -> DataFrame:
        """One row per key: a partially aggregated maximum, so a frequent key is no burden on one task."""
        rest = [c for c in self.schema.names if c not in (*self.keys, *self.order)]
        best = changes.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *rest)).alias("_last"))
        return best.select(*[c if c in self.keys else F.col("_last")[c].alias(c) for c in self.schema.names])

    def _stored(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest base before batch ``upto`` and all later changes, up to that batch."""
        def complete(kind: str) -> list[int]:
            numbers = [int(n.split("=")[1]) for n in folder_names(spark, f"{self.path}/{kind}") if "=" in n]
            return sorted(n for n in numbers if "_SUCCESS" in folder_names(spark, f"{self.path}/{kind}/batch={n}"))

        bases = [n for n in complete("bases") if upto is None or n < upto]
        since = bases[-1] if bases else -1
        folders = [f"{self.path}/bases/batch={since}"] if bases else []
        folders += [f"{self.path}/changes/batch={n}" for n in complete("changes") if n > since and (upto is None or n <= upto)]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changes of one micro-batch; a ``foreachBatch`` callback."""
        self._latest(batch.select(*self.schema.names)).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if batch_id % self.merge_every == self.merge_every - 1:
            merged = self._latest(self._stored(batch.sparkSession, batch_id))
            merged.write.mode("overwrite").parquet(f"{self.path}/bases/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now: the latest row of each key that is not deleted."""
        rows = self._latest(self._stored(spark))
        return rows.where(~F.col(self.deleted)).drop(self.deleted) if self.deleted else rows
