"""Helpers that several of the training-data operators use."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.session import scratch_path, settings, ship_package
from runnel.sources.tables import read_table

T = TypeVar("T")

#: White space that separates words: the space and the control characters from tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read(spark, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One input table; Python code of this package may run over it."""
    ship_package(spark)
    return read_table(spark, root, name, columns)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def kept_by_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` returns, made once per Python worker process and key.

    Spark runs many tasks in one worker, but sends this package anew with each
    task, so its own variables start empty every time.
    """
    store = vars(sys.modules.setdefault("runnel_worker_store", ModuleType("runnel_worker_store")))
    if key not in store.setdefault("kept", {}):
        store["kept"][key] = make()
    return store["kept"][key]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table in the cluster's shared folder and read it from there.

    What Spark shuffled for it is removed as soon as the table is there.
    """
    path = scratch_path(df.sparkSession, name)
    with settings(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled ids, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the labels.
    Only the chosen labels are broadcast, and ``rows`` bounds their number.
    """
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
