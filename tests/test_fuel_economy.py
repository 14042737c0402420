import numpy as np
import pytest

from runnel.plans.cars import typed_cars
from runnel.plans.fuel_economy import MEASURES, cars_missing_mpg, estimate_mpg


def test_equals_least_squares(spark, small_root):
    cars = typed_cars(spark, small_root, stream=False).toPandas().dropna(subset=MEASURES)
    known = cars[cars["Miles_per_Gallon"].notna()]
    rows = lambda frame: np.column_stack([np.ones(len(frame)), frame[MEASURES].to_numpy(float)])
    weights = np.linalg.lstsq(rows(known), known["Miles_per_Gallon"].to_numpy(float), rcond=None)[0]
    missing = cars[cars["Miles_per_Gallon"].isna()]
    found = {r["record_id"]: r["estimated_mpg"] for r in cars_missing_mpg(spark, small_root).collect()}
    assert len(found) > 2 and found == pytest.approx(dict(zip(missing["record_id"], rows(missing) @ weights)), rel=1e-5)


def test_nothing_to_learn_from(spark, small_root):
    cars = typed_cars(spark, small_root, stream=False).where("Miles_per_Gallon IS NULL")
    assert estimate_mpg(cars).count() == 0
