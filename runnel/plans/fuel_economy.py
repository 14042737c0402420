"""Fuel economy of cars, learned from their other measures."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.plans.cars import typed_cars

MEASURES = ["Cylinders", "Displacement", "Horsepower", "Weight_in_lbs", "Acceleration"]


def estimate_mpg(cars: DataFrame) -> DataFrame:
    """Estimate ``Miles_per_Gallon`` where it is missing, by least squares over the cars that have it.

    Cars that lack one of ``MEASURES`` neither teach nor get an estimate.
    Without any car to learn from, there are no estimates.
    """
    measured = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(cars.dropna(subset=MEASURES))
    known = measured.where("Miles_per_Gallon IS NOT NULL")
    unknown = measured.where("Miles_per_Gallon IS NULL")
    if known.isEmpty():
        return unknown.select("record_id", "Name", F.lit(None).cast("double").alias("estimated_mpg")).limit(0)
    model = LinearRegression(labelCol="Miles_per_Gallon", predictionCol="estimated_mpg", regParam=0.0, solver="auto", tol=1e-12).fit(known)
    return model.transform(unknown).select("record_id", "Name", "estimated_mpg")


def cars_missing_mpg(spark: SparkSession, root: str) -> DataFrame:
    """Estimated fuel economy of every good car record without one."""
    return estimate_mpg(typed_cars(spark, root, stream=False))
