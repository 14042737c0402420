"""Streaming readers for folders of text, CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files as a ``value`` column."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def csv_stream(spark: SparkSession, folder: str, schema: T.StructType, date_format: str = "MMM d yyyy",
               corrupt_column: str | None = "_corrupt") -> DataFrame:
    """Headerless CSV files read with a declared schema and date format.

    With ``corrupt_column`` the raw text of a line that does not fit the
    schema lands in that column instead of failing the query.
    """
    reader = spark.readStream.option("header", "false").option("dateFormat", date_format)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(folder)


def json_stream(spark: SparkSession, folder: str, schema: T.StructType,
                corrupt_column: str | None = "_corrupt") -> DataFrame:
    """JSON-lines files read with a declared schema."""
    reader = spark.readStream
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(folder)


def new_files_stream(spark: SparkSession, folder: str, since: str) -> DataFrame:
    """Text lines of files modified at or after ``since`` only.

    ``since`` must be a fixed instant (the job's first start) so that a
    restart does not pick up files that were already there before it.
    """
    return (spark.readStream.text(folder)
            .where(F.col("_metadata.file_modification_time") >= F.lit(since).cast("timestamp")))


def json_schema_of(spark: SparkSession, folder: str) -> T.StructType:
    """Infer a schema from a static read of JSON files, to reuse for a stream of the same files."""
    return spark.read.json(folder).schema
