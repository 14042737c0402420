from pyspark.sql import functions as F

from runnel.functions.parse import (
    month_day_year_date, strict_int, strict_iso_date, truncated_int, iso_instant,
)


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def test_truncated_int(spark):
    df = spark.createDataFrame([("2",), ("x",), ("4",), ("1.5",)], "v string")
    assert abs(df.select(F.avg(truncated_int("v"))).first()[0] - 7 / 3) < 1e-12
    for text, expected in [(" 42 ", 42), ("-3.7", -3), ("1e3", None), ("n/a", None), ("", None),
                           ("99999999999", None), ("1.", None)]:
        assert _one(spark, truncated_int("v"), text) == expected, text


def test_strict_int(spark):
    for text, expected in [("12", 12), ("-7", -7), (" 1", None), ("1.0", None), ("2147483648", None), ("", None)]:
        assert _one(spark, strict_int("v"), text) == expected, text


def test_dates(spark):
    import datetime as dt
    assert _one(spark, strict_iso_date("v"), "2000-02-29") == dt.date(2000, 2, 29)
    assert _one(spark, strict_iso_date("v"), "1958-04-31") is None
    assert _one(spark, strict_iso_date("v"), "1985/02/14") is None
    assert _one(spark, month_day_year_date("v"), "Jan 1 2000") == dt.date(2000, 1, 1)
    assert _one(spark, month_day_year_date("v"), "Jan 01 2000") is None
    assert _one(spark, month_day_year_date("v"), "Feb 30 2001") is None


def test_iso_instant_honours_offsets(spark):
    import datetime as dt
    got = _one(spark, iso_instant("v"), "2024-03-05T13:00:00+01:00")
    assert got == dt.datetime(2024, 3, 5, 12, 0, 0)
    assert _one(spark, iso_instant("v"), "yesterday") is None
    assert _one(spark, iso_instant("v"), "2024-03-05T13:00:00") is None
