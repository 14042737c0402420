"""Aggregates passed in by the caller, merged price files and demand alerts, with results worked out by hand."""

import datetime as dt
import os
import random
from itertools import permutations

from pyspark.sql import functions as F

from runnel.plans.purchases import demand_alerts
from runnel.plans.stocks import merge_daily_prices, monthly_prices
from runnel.plans.text import running_number_aggregates


def _numbers(spark, scratch, name, lines):
    rows = [(i, "numbers", x) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, channel string, value string").write.parquet(f"{scratch}/{name}/text_lines.parquet")
    return f"{scratch}/{name}"


def test_any_aggregate_can_be_passed_in(spark, scratch):
    values = lambda root, **own: {r["aggregate"]: r["agg_so_far"] for r in running_number_aggregates(spark, root, **own).collect()}
    root = _numbers(spark, scratch, "some", ["2", "x", "4", "1.5"])
    assert values(root, aggregates={"odd": lambda c: F.count_if(c % 2 == 1), "sum": F.sum}) == {"odd": 1.0, "sum": 7.0}
    found = values(root)
    assert round(found.pop("stddev"), 6) == 1.527525 and found == {"count": 3.0, "sum": 7.0, "min": 1.0, "max": 4.0}
    assert values(_numbers(spark, scratch, "none", ["x", ""])) == {"count": 0.0, "sum": None, "min": None, "max": None, "stddev": None}
    assert values(_numbers(spark, scratch, "one", ["5"])) == {"count": 1.0, "sum": 5.0, "min": 5.0, "max": 5.0, "stddev": None}


FILES = {
    ("b.csv", 2): ["QA,Jan 2 2020,10", "QA,Jan 31 2020,20", "QB,Jan 2 2020,0"],
    ("a.csv", 3): ["QA,Jan 31 2020,30", "QA,Jan 31 2020,40", "oops"],
    ("c.csv", 3): ["QA,Apr 1 2020,60", "QB,Feb 3 2020,5", "QA,Jan 2 2020,n/a"],
}


def test_file_order_does_not_change_prices(spark, scratch):
    day = dt.date
    want = {("QA", day(2020, 1, 1), 2, 10.0, 40.0, 40.0, 10.0, None), ("QA", day(2020, 4, 1), 1, 60.0, 60.0, 60.0, 60.0, 1.5),
            ("QB", day(2020, 1, 1), 1, 0.0, 0.0, 0.0, 0.0, None), ("QB", day(2020, 2, 1), 1, 5.0, 5.0, 5.0, 5.0, None)}
    for number, order in enumerate(list(permutations(FILES))[::2]):
        root = f"{scratch}/{number}"
        where = {"table": f"{root}/prices", "rejects": f"{root}/rejects", "checkpoint": f"{root}/checkpoint"}
        for name, hour in order:  # each file lands, and the job runs again
            rows = [(name, i, dt.datetime(2024, 3, 1, hour), x) for i, x in enumerate(FILES[name, hour], 1)]
            spark.createDataFrame(rows, "file_name string, line_no int, file_time timestamp, value string").coalesce(1) \
                 .write.mode("append").parquet(f"{root}/stock_lines.parquet")
            daily = merge_daily_prices(spark, root, **where)
        assert {tuple(r) for r in monthly_prices(daily).collect()} == want
        assert sorted(r["value"] for r in spark.read.parquet(where["rejects"]).collect()) == ["QA,Jan 2 2020,n/a", "oops"]
    assert len(os.listdir(scratch)) == 3


def test_demand_alerts_equal_a_plain_count(spark):
    rng, start = random.Random(6), dt.datetime(2024, 3, 1)
    bought = [(item, start + dt.timedelta(days=day, hours=rng.randrange(24)), rng.randrange(1, 5))
              for item in "ab" for day in range(40) if rng.random() < 0.5 for _ in range(rng.randrange(1, 4))]
    # Exactly twice the usual quantity, just above it, and a first purchase after the first week.
    bought += [("tie", start, 7), ("tie", start + dt.timedelta(7), 2), ("above", start, 7), ("above", start + dt.timedelta(7), 3),
               ("new", start + dt.timedelta(6), 9), ("new", start + dt.timedelta(20), 1), (None, start - dt.timedelta(9), 1)]
    total = {}
    for item, time, quantity in bought:
        if item:
            key = item, (time - start).days
            total[key] = total.get(key, 0) + quantity
    want = set()
    for (item, day), quantity in total.items():
        usual = sum(total.get((item, day - back), 0) for back in range(1, 8)) / 7
        if day >= 7 and quantity > 2 * usual:
            want.add(((start + dt.timedelta(day)).date(), item, quantity, usual))
    found = {tuple(r) for r in demand_alerts(spark.createDataFrame(bought, "item string, time timestamp, quantity int")).collect()}
    assert found == want and {r[1] for r in found} >= {"above", "new"} and "tie" not in {r[1] for r in found}
