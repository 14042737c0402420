"""Jobs over car JSON records (``car_records``: record_id, arrival, value).

All jobs read the records as a stream with the declared car schema, bind
them to the car record type, and act on the good records only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.text import upper_full
from runnel.operators.decode import CAR_FIELDS, CAR_SCHEMA, conform, decode_cars, good, json_object
from runnel.session import local_path, path_exists, scratch_path, ship_package
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import await_done, ingest, run_batches, stream_result
from runnel.streaming.sinks import (
    FolderReceiver, FolderRowStore, RowWriter, batch_folder_writer, partition_push_writer,
)

TABLE = "car_records"
POWERFUL_HORSEPOWER = 140
RECORD_SCHEMA = T.StructType([T.StructField("record_id", T.LongType())] + CAR_SCHEMA.fields)

# Good car records as DuckDB sees them: JSON objects whose nine fields have the declared kinds.
CARS_SQL = r"""
WITH j AS (
  SELECT record_id, value, TRY_CAST(value AS JSON) AS js FROM car_records),
k AS (
  SELECT record_id, js,
         json_type(js, '$.Name') AS t_name, json_type(js, '$.Year') AS t_year, json_type(js, '$.Origin') AS t_origin,
         json_type(js, '$.Cylinders') AS t_cyl, json_type(js, '$.Horsepower') AS t_hp, json_type(js, '$.Weight_in_lbs') AS t_w,
         json_type(js, '$.Miles_per_Gallon') AS t_mpg, json_type(js, '$.Displacement') AS t_disp,
         json_type(js, '$.Acceleration') AS t_acc
  FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT')
SELECT record_id,
       js->>'$.Name' AS Name, CAST(js->>'$.Miles_per_Gallon' AS DOUBLE) AS Miles_per_Gallon,
       CAST(js->>'$.Cylinders' AS BIGINT) AS Cylinders, CAST(js->>'$.Displacement' AS DOUBLE) AS Displacement,
       CAST(js->>'$.Horsepower' AS BIGINT) AS Horsepower, CAST(js->>'$.Weight_in_lbs' AS BIGINT) AS Weight_in_lbs,
       CAST(js->>'$.Acceleration' AS DOUBLE) AS Acceleration, js->>'$.Year' AS Year, js->>'$.Origin' AS Origin
FROM k
WHERE coalesce(t_name, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(t_year, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(t_origin, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(t_cyl, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') AND coalesce(t_hp, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND coalesce(t_w, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND coalesce(t_mpg, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND coalesce(t_disp, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND coalesce(t_acc, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
"""


def decoded_cars(spark: SparkSession, root: str, stream: bool = True) -> DataFrame:
    src = stream_table(spark, root, TABLE) if stream else read_table(spark, root, TABLE)
    return decode_cars(src.select("record_id", "value"))


def typed_cars(spark: SparkSession, root: str, stream: bool = True) -> DataFrame:
    """Good car records bound to the car record type, with record_id."""
    return conform(good(decoded_cars(spark, root, stream)), CAR_SCHEMA, keep=("record_id",))


def car_json_ingest(spark: SparkSession, root: str, output: str | None = None,
                    rejects: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream car JSON, write typed cars to a checkpointed folder, quarantine bad records."""
    return ingest(spark, decoded_cars(spark, root), "cars", ["record_id", *CAR_FIELDS], ["record_id"],
                  output, rejects, checkpoint)


CAR_JSON_INGEST_SQL = CARS_SQL


def car_names(spark: SparkSession, root: str) -> DataFrame:
    """The name of every good car record, appended as the stream runs."""
    names = typed_cars(spark, root).select("record_id", "Name")
    return stream_result(spark, names, "car-names", "append")


CAR_NAMES_SQL = f"SELECT record_id, Name FROM ({CARS_SQL})"


def car_names_to_text(spark: SparkSession, root: str, folder: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Append the name of every good car to text files in ``folder``, one line each (a null name: an empty line).

    Spark's text sink lists the files of each finished micro-batch in a log in
    the folder, and readers go by that log: files of a batch that was cut off
    do not count.  With the ``folder`` and ``checkpoint`` of an earlier run, it
    goes on from there.  Returns the lines that the folder holds.
    """
    folder = folder or scratch_path(spark, "car-names-text")
    names = typed_cars(spark, root).select(F.coalesce("Name", F.lit("")).alias("value"))
    await_done(names.writeStream.format("text").outputMode("append").option("path", folder)
               .option("checkpointLocation", checkpoint or scratch_path(spark, "car-names-text-checkpoint"))
               .trigger(availableNow=True).start())
    return spark.read.text(folder) if path_exists(spark, folder) else spark.createDataFrame([], "value string")


# A line break within a name ends the line.
CAR_NAMES_TO_TEXT_SQL = rf"""
SELECT unnest(regexp_split_to_array(coalesce(Name, ''), '\r\n|\r|\n')) AS value FROM ({CARS_SQL})
"""


def cars_powerful_count(spark: SparkSession, root: str, threshold: int = POWERFUL_HORSEPOWER) -> DataFrame:
    """Running count of cars with horsepower above the threshold."""
    agg = typed_cars(spark, root).agg(
        F.count(F.when(F.col("Horsepower") > threshold, 1)).alias("powerful_count"))
    return stream_result(spark, agg, "cars-powerful-count", "complete")


CARS_POWERFUL_COUNT_SQL = f"SELECT count(*) FILTER (WHERE Horsepower > 140) AS powerful_count FROM ({CARS_SQL})"


def cars_avg_horsepower(spark: SparkSession, root: str) -> DataFrame:
    """Running mean horsepower over all good records (nulls ignored)."""
    agg = typed_cars(spark, root).agg(F.avg("Horsepower").alias("avg_horsepower"))
    return stream_result(spark, agg, "cars-avg-horsepower", "complete")


CARS_AVG_HORSEPOWER_SQL = f"SELECT avg(Horsepower) AS avg_horsepower FROM ({CARS_SQL})"


def cars_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Running count of cars per origin (exact text; null is its own group)."""
    agg = typed_cars(spark, root).groupBy("Origin").count()
    return stream_result(spark, agg, "cars-by-origin", "complete")


CARS_BY_ORIGIN_SQL = f"SELECT Origin, count(*) AS count FROM ({CARS_SQL}) GROUP BY Origin"


def car_json_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Infer each top-level field's type over all car texts, as a static JSON read would.

    Runs distributed: every object's fields are typed per value
    (``schema_of_json`` would sample on the driver), then the narrowest type
    holding all non-null values is chosen per field: bigint < double < string.
    """
    values = read_table(spark, root, TABLE, ["value"])
    # Text that is not one JSON object gives a null map and drops out of the explode.
    whole = F.when(json_object(F.col("value")).isNotNull(), F.col("value"))
    fields = values.select(F.explode(F.from_json(whole, "map<string,variant>")).alias("field", "v"))
    kind = F.schema_of_variant(F.col("v"))
    rank = (F.when(F.col("v").isNull() | (kind == "VOID"), 0)
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), 1)
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), 2)
            .otherwise(3))
    typed = fields.select("field", rank.alias("rank"))
    return (typed.groupBy("field").agg(F.max("rank").alias("rank"))
                 .select("field", F.when(F.col("rank") == 1, "bigint").when(F.col("rank") == 2, "double")
                         .otherwise("string").alias("type")))


def car_messages(cars: DataFrame) -> DataFrame:
    """Message per car: key = upper-cased name, value = name."""
    return cars.select(upper_full("Name").alias("key"), F.col("Name").alias("value"))


def car_json_messages(cars: DataFrame) -> DataFrame:
    """Message per car: key = upper-cased name, value = the nine fields as JSON (nulls left out)."""
    return cars.select(upper_full("Name").alias("key"),
                       F.to_json(F.struct(*CAR_FIELDS)).alias("value"))


def cars_to_kafka(spark: SparkSession, root: str, topic_log: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Publish car messages; here the topic is a checkpointed folder log of the messages.

    With the ``topic_log`` and ``checkpoint`` of an earlier run, it goes on from there.
    ``runnel.streaming.sinks.kafka_writer`` publishes the same frame to a broker.
    """
    return stream_result(spark, car_messages(typed_cars(spark, root)), "cars-to-kafka", "append", topic_log, checkpoint)


CARS_TO_KAFKA_SQL = f"SELECT upper(Name) AS key, Name AS value FROM ({CARS_SQL})"


def cars_to_kafka_json(spark: SparkSession, root: str, topic_log: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Publish whole car records as JSON values keyed by upper-cased name; resumes like ``cars_to_kafka``."""
    return stream_result(spark, car_json_messages(typed_cars(spark, root)), "cars-to-kafka-json", "append", topic_log, checkpoint)


def _run_foreach_batch(spark: SparkSession, df: DataFrame, callback, name: str, checkpoint: str | None = None) -> None:
    ship_package(spark)
    run_batches(df, callback, checkpoint or scratch_path(spark, f"{name}-checkpoint"))


def cars_to_relational_table(spark: SparkSession, root: str, table: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Append each micro-batch of typed cars to a table so a replayed batch is stored once.

    The table here is a folder table keyed by batch id (a replay overwrites
    its batch); ``runnel.streaming.sinks.jdbc_batch_writer`` does the same
    against a relational database by deleting the batch's rows before appending.
    With the ``table`` and ``checkpoint`` of an earlier run, it goes on from there.
    """
    table = table or scratch_path(spark, "cars-table")
    _run_foreach_batch(spark, typed_cars(spark, root), batch_folder_writer(table), "cars-table", checkpoint)
    return spark.read.schema(RECORD_SCHEMA).parquet(table).select(*RECORD_SCHEMA.fieldNames())


CARS_TO_RELATIONAL_TABLE_SQL = CARS_SQL


def cars_to_wide_column_store(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append Name and Horsepower of each micro-batch to a store table, once per batch."""
    table = table or scratch_path(spark, "cars-wide")
    cars = typed_cars(spark, root).select("Name", "Horsepower")
    _run_foreach_batch(spark, cars, batch_folder_writer(table), "cars-wide")
    return spark.read.schema(cars.schema).parquet(table).select("Name", "Horsepower")


CARS_NAME_HORSEPOWER_SQL = f"SELECT Name, Horsepower FROM ({CARS_SQL})"


class _FolderStoreFactory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self) -> FolderRowStore:
        return FolderRowStore(self.folder)


class _ReceiverFactory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self) -> FolderReceiver:
        return FolderReceiver(self.folder)


def cars_row_writer(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Insert Name and Horsepower one row at a time through a ``foreach`` writer."""
    store = store or scratch_path(spark, "cars-rows")
    cars = typed_cars(spark, root).select("Name", "Horsepower")
    ship_package(spark)
    writer = RowWriter(_FolderStoreFactory(local_path(store)), ["Name", "Horsepower"])
    query = (cars.writeStream.foreach(writer)
             .option("checkpointLocation", scratch_path(spark, "cars-rows-checkpoint"))
             .trigger(availableNow=True).start())
    await_done(query)
    return _read_json_lists(spark, store, cars.schema)


def _read_json_lists(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines files whose lines are arrays of values in ``schema`` order."""
    arr_type = T.ArrayType(T.StringType())
    raw = spark.read.option("pathGlobFilter", "*.jsonl").text(folder)
    arr = F.from_json("value", arr_type)
    return raw.select(*[F.get(arr, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def cars_remote_push(spark: SparkSession, root: str, receiver: str | None = None) -> DataFrame:
    """Push every car from the executors, one client per partition, to a receiver."""
    receiver = receiver or scratch_path(spark, "cars-receiver")
    cars = typed_cars(spark, root)
    _run_foreach_batch(spark, cars, partition_push_writer(_ReceiverFactory(local_path(receiver))), "cars-push")
    return spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", "*.jsonl").json(receiver) \
                .select(*RECORD_SCHEMA.fieldNames())
