import datetime as dt
import random

from pyspark.sql import functions as F

from runnel.operators.sessions import gap_sessions
from runnel.operators.windows import direct_window_sum, duration_us, sliding_sum


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = [(base + dt.timedelta(seconds=rnd.randint(0, 7200), milliseconds=rnd.randint(0, 999)),
             rnd.choice(["a", "b", "c"]), rnd.choice([None, 1, 2, 5])) for _ in range(n)]
    rows.append((base, "a", 3))  # exactly on a window boundary
    return spark.createDataFrame(rows, "t timestamp, k string, v int")


def test_duration_parsing():
    assert duration_us("10 seconds") == 10_000_000
    assert duration_us("60 minutes") == 3_600_000_000
    assert duration_us("1 day") == 86_400_000_000


def test_panes_equal_direct_windows(spark):
    df = _events(spark)
    for size, slide in [("10 minutes", "30 seconds"), ("10 seconds", "5 seconds"), ("1 hour", "20 minutes"),
                        ("7 minutes", "3 minutes")]:
        measures = {"n": F.lit(1).cast("bigint"), "s": F.col("v").cast("bigint")}
        a = sliding_sum(df, "t", size, slide, ["k"], measures)
        b = direct_window_sum(df, "t", size, slide, ["k"], measures)
        assert sorted(a.collect()) == sorted(b.collect()), (size, slide)


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows, t = [], 0
    for _ in range(300):
        t += rnd.choice([1, 10, 120, 299, 300, 301, 900])
        rows.append((rnd.choice([1, 2]), base + dt.timedelta(seconds=t), rnd.randint(-5, 6000)))
    df = spark.createDataFrame(rows, "subject long, sentAt timestamp, deltaTime int")
    got = sorted((r["subject"], r["start"], r["end"], r["clicks"], round(r["mean_ms"], 9))
                 for r in gap_sessions(df, "subject", "sentAt", "5 minutes", "deltaTime").collect())
    expected = []
    for subject in (1, 2):
        ev = sorted((r[1], r[2]) for r in rows if r[0] == subject)
        cur = [ev[0]]
        for e in ev[1:]:
            if e[0] - cur[-1][0] >= dt.timedelta(minutes=5):
                expected.append(cur)
                cur = [e]
            else:
                cur.append(e)
        expected.append(cur)
        expected[:] = expected
    want = []
    for s in expected:
        subject = [r[0] for r in rows if r[1] == s[0][0]][0]
        want.append((subject, s[0][0], s[-1][0] + dt.timedelta(minutes=5), len(s),
                     round(sum(x[1] for x in s) / len(s), 9)))
    assert got == sorted(want)
