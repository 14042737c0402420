"""Jobs over post lines (``post_lines``: batch_id, value ``postType,count,storageUsed``).

The running average storage per post type is kept as two 64-bit totals
per type; for every arrival batch, each type present in it gets one row
with the average over this and all earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runnel.operators.decode import decode_posts, good
from runnel.operators.state import fold_by_key
from runnel.session import scratch_path
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import await_done, read_output, StreamRun, start

TABLE = "post_lines"
OUTPUT_SCHEMA = "batch_id int, postType string, averageStorage double"
STATE_SCHEMA = "count_total long, storage_total long"
MILESTONE = 1_000_000_000

# Valid post lines as DuckDB sees them.
POSTS_SQL = r"""
WITH t AS (SELECT batch_id, string_split(value, ',') AS tk FROM post_lines)
SELECT batch_id, tk[1] AS postType, TRY_CAST(tk[2] AS INTEGER) AS count, TRY_CAST(tk[3] AS INTEGER) AS storageUsed
FROM t WHERE len(tk) >= 3 AND regexp_full_match(tk[2], '-?[0-9]+') AND regexp_full_match(tk[3], '-?[0-9]+')
  AND TRY_CAST(tk[2] AS INTEGER) IS NOT NULL AND TRY_CAST(tk[3] AS INTEGER) IS NOT NULL
"""


def posts(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    src = stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)
    return good(decode_posts(src))


def post_average_storage(spark: SparkSession, root: str) -> DataFrame:
    """Total storage over total count per post type (null when the count total is 0)."""
    p = posts(spark, root)
    return p.groupBy("postType").agg(
        F.try_divide(F.sum(F.col("storageUsed").cast("bigint")).cast("double"),
                     F.sum(F.col("count").cast("bigint"))).alias("avgStorage"))


POST_AVERAGE_STORAGE_SQL = f"""
SELECT postType, sum(storageUsed::BIGINT)::DOUBLE / nullif(sum(count::BIGINT), 0) AS avgStorage
FROM ({POSTS_SQL}) GROUP BY postType
"""


def running_average_history(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-input form of ``post_running_average`` from running sums (for checking).

    Rows are summed per (type, batch) first, so the ordered running sum
    touches one row per type and batch, however many posts a batch holds.
    """
    p = posts(spark, root)
    per_batch = p.groupBy("postType", "batch_id").agg(
        F.sum(F.col("count").cast("bigint")).alias("c"), F.sum(F.col("storageUsed").cast("bigint")).alias("s"))
    running = Window.partitionBy("postType").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_id", "postType",
        F.try_divide(F.sum("s").over(running).cast("double"), F.sum("c").over(running)).alias("averageStorage"))


POST_RUNNING_AVERAGE_SQL = f"""
WITH b AS (SELECT postType, batch_id, sum(count::BIGINT) AS c, sum(storageUsed::BIGINT) AS s
           FROM ({POSTS_SQL}) GROUP BY 1, 2)
SELECT batch_id, postType,
       (sum(s) OVER w)::DOUBLE / nullif(sum(c) OVER w, 0) AS averageStorage
FROM b WINDOW w AS (PARTITION BY postType ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_average_fold(key: tuple, batches: list[tuple], state: tuple | None) -> tuple[list[tuple], tuple]:
    """Fold a type's per-batch (batch_id, count, storage) sums into its running totals."""
    count_total, storage_total = state if state is not None else (0, 0)
    rows = []
    for batch_id, count, storage in batches:
        count_total += int(count)
        storage_total += int(storage)
        avg = storage_total / count_total if count_total != 0 else None
        rows.append((int(batch_id), key[0], avg))
    return rows, (count_total, storage_total)


def running_average_stream(post_stream: DataFrame, fold=running_average_fold) -> DataFrame:
    """Running average per type through a per-key state function (update mode, no timeout)."""
    rows = post_stream.select("postType", "batch_id", "count", "storageUsed")
    return fold_by_key(rows, ["postType"], "batch_id", ["count", "storageUsed"], fold,
                       OUTPUT_SCHEMA, STATE_SCHEMA, "update")


def post_running_average(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and type present in it: running average storage, from totals that the stream keeps per type."""
    return post_average_user_state(spark, root, running_average_fold)


def post_average_user_state(spark: SparkSession, root: str, fold=running_average_fold) -> DataFrame:
    """What the caller's ``fold`` over keyed state returns for each batch and type, in update mode."""
    run = _run_state_stream(spark, running_average_stream(posts(spark, root, stream=True), fold), "post-user-state")
    return read_output(spark, run, "update", _output_struct(spark)).drop("batch")


def _output_struct(spark: SparkSession):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(OUTPUT_SCHEMA)


def _run_state_stream(spark: SparkSession, df: DataFrame, name: str, source_checkpoint: str | None = None,
                      output: str | None = None) -> StreamRun:
    output = output or scratch_path(spark, f"{name}-out")
    checkpoint = source_checkpoint or scratch_path(spark, f"{name}-checkpoint")
    query = start(df, output, checkpoint, "update")
    await_done(query)
    return StreamRun(output, checkpoint, query)


def running_average_from_folder(spark: SparkSession, landing: str, output: str, checkpoint: str) -> StreamRun:
    """Run the running average over a folder of post-line Parquet files that grows over time.

    Call it again with the same ``output`` and ``checkpoint`` after more files
    land: the query resumes from its checkpoint with the saved totals, so the
    union of both runs' rows equals one uninterrupted run.
    """
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("batch_id", IntegerType()), StructField("value", StringType())])
    src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    return _run_state_stream(spark, running_average_stream(good(decode_posts(src))), "post-restart",
                             checkpoint, output)


def milestone_fold(key: tuple, batches: list[tuple], state: tuple | None) -> tuple[list[tuple], tuple]:
    """Emit one row per storage milestone (every 10^9 units) a type's running total passes.

    A batch may pass none, one or several milestones, so a key emits zero or
    more rows per batch.
    """
    count_total, storage_total = state if state is not None else (0, 0)
    rows = []
    for batch_id, count, storage in batches:
        before = storage_total
        count_total += int(count)
        storage_total += int(storage)
        for m in range(before // MILESTONE + 1, storage_total // MILESTONE + 1):
            if m > 0:
                rows.append((int(batch_id), key[0], m, storage_total))
    return rows, (count_total, storage_total)


def state_multi_output(spark: SparkSession, root: str) -> DataFrame:
    """Per post type, a row for every billion storage units its running total crosses."""
    schema = "batch_id int, postType string, milestone long, storage_total long"
    rows = posts(spark, root, stream=True).select("postType", "batch_id", "count", "storageUsed")
    stateful = fold_by_key(rows, ["postType"], "batch_id", ["count", "storageUsed"], milestone_fold,
                           schema, STATE_SCHEMA, "append")
    from runnel.streaming.runner import stream_result
    return stream_result(spark, stateful, "post-milestones", "append")


def storage_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-input form of ``state_multi_output`` from running sums (for checking)."""
    p = posts(spark, root)
    per_batch = p.groupBy("postType", "batch_id").agg(F.sum(F.col("storageUsed").cast("bigint")).alias("s"))
    w = Window.partitionBy("postType").orderBy("batch_id")
    total = F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_total = per_batch.select("batch_id", "postType", total.alias("storage_total"), "s")
    before = F.col("storage_total") - F.col("s")
    lo = F.floor(before / MILESTONE) + 1
    hi = F.floor(F.col("storage_total") / MILESTONE)
    return (with_total.where(hi >= lo)
            .select("batch_id", "postType", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("milestone"),
                    "storage_total")
            .where(F.col("milestone") > 0))
