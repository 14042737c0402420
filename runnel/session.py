"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

#: State store of the streams that keep lists or maps by key; Spark's default store cannot hold these.
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **ROCKSDB,
}


def build_session(master: str | None = None, app_name: str = "runnel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    All jobs read and write instants in UTC; the session time zone is pinned.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Let ``values`` hold in the session while the block runs; what was set before holds again after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a fresh temporary folder;
    a cluster session must name a shared folder, since executors on other
    machines cannot see this machine's temporary space.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="runnel-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runnel/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the driver can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, on any file system that Spark reads; none if it is missing."""
    files, where = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Let Python code of this package run on every executor.

    Functions that Spark sends to its Python workers are pickled with this
    package's code in them, so executors need no copy of the package and no
    folder that they share with the driver program.
    """
    import runnel

    cloudpickle.register_pickle_by_value(runnel)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and read it from there.

    Later plans start from the stored rows, also after executors were lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
