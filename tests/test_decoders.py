import datetime as dt

from runnel.operators.decode import (
    decode_cars, decode_people, decode_posts, decode_purchases, decode_stock_lines, decode_timed_colors,
    good, quarantine,
)


def test_people_lines(spark):
    rows = [(1, "1:Ann::Lee:F:2000-02-29:900-00-0001:80001"),
            (2, "2:Bob:J:Ray:M:1958-04-31:900-00-0002:5"),      # impossible date
            (3, "3:Cy:K:Oh:X:1990-01-01:900-00-0003:unknown"),   # bad salary
            (4, "4:Di:L:Po:F:1990-01-01"),                       # too few tokens
            (5, "5:Ed:M:Qu:M:1990-01-01:900-00-0005:7:extra"),   # extra token ignored
            (6, "")]
    df = decode_people(spark.createDataFrame(rows, "line_id long, value string"))
    got = {r["line_id"]: r for r in good(df).collect()}
    assert sorted(got) == [1, 5]
    assert got[1]["middleName"] == "" and got[1]["birthDate"] == dt.date(2000, 2, 29) and got[1]["salary"] == 80001
    assert sorted(r["line_id"] for r in quarantine(df, ["line_id"]).collect()) == [2, 3, 4, 6]


def test_stock_lines(spark):
    rows = [("f", 1, "AAPL,Jan 1 2000,25.94"), ("f", 2, "AAPL,Jan 1 2000,25.94,USD"), ("f", 3, "AAPL,2000-01-01,1.0"),
            ("f", 4, "AAPL,Jan 3 2000,n/a"), ("f", 5, "AAPL,Jan 3 2000"), ("f", 6, "")]
    df = decode_stock_lines(spark.createDataFrame(rows, "file_name string, line_no int, value string"))
    got = sorted((r["line_no"], r["company"], r["date"], r["price"]) for r in good(df).collect())
    assert got == [(1, "AAPL", dt.date(2000, 1, 1), 25.94), (2, "AAPL", dt.date(2000, 1, 1), 25.94)]


def test_timed_colors(spark):
    rows = [(1, "7000,blue"), (1, "7000, blue"), (1, "7000.5,red"), (1, "abc,red"), (1, "7000"), (1, "")]
    df = good(decode_timed_colors(spark.createDataFrame(rows, "batch_id int, value string")))
    assert sorted(r["color"] for r in df.collect()) == [" blue", "blue"]


def test_posts(spark):
    rows = [(0, "text,3,3000"), (0, "Text,1,1"), (0, "text,2"), (0, "story;1;5"), (0, "text,x,1"),
            (0, "video,1,3000000000"), (0, "poll,0,0,extra")]
    df = good(decode_posts(spark.createDataFrame(rows, "batch_id int, value string")))
    assert sorted(r["postType"] for r in df.collect()) == ["Text", "poll", "text"]


def test_cars(spark):
    rows = [(1, '{"Name":"o\'dell","Horsepower":141,"Origin":"usa"}'),
            (2, '{"Name":"x","Horsepower":"n/a"}'),
            (3, '{"Name":"y","Miles_per_Gallon":41'),
            (4, '{"Name":"z","horsepower":3,"extra":true}'),
            (5, '{"Name":"w","Cylinders":4.5}')]
    df = decode_cars(spark.createDataFrame(rows, "record_id long, value string"))
    got = {r["record_id"]: r for r in good(df).collect()}
    assert sorted(got) == [1, 4]
    assert got[1]["Name"] == "o'dell" and got[1]["Horsepower"] == 141
    assert got[4]["Horsepower"] is None


def test_purchases(spark):
    rows = [("f", dt.datetime(2024, 3, 5), '{"id":"a","time":"2024-03-05T13:00:00+01:00","item":"i","quantity":2}'),
            ("f", dt.datetime(2024, 3, 5), '{"id":"b","time":"yesterday","item":"i","quantity":2}'),
            ("f", dt.datetime(2024, 3, 5), '{"id":"c","time":"2024-03-05T00:00:00Z","item":"i"}'),
            ("f", dt.datetime(2024, 3, 5), '{"id":"d","time":"2024-03-05T00:00:00.5Z","ite')]
    df = good(decode_purchases(spark.createDataFrame(rows, "file_name string, arrival timestamp, value string")))
    got = {r["id"]: r for r in df.collect()}
    assert sorted(got) == ["a", "c"]
    assert got["a"]["time"] == dt.datetime(2024, 3, 5, 12, 0, 0)
    assert got["c"]["quantity"] is None


def test_only_whole_strict_json_objects_with_the_right_kinds_pass(spark):
    from runnel.operators.decode import decode_cars
    bad = ['{"Name":"a"} garbage }', '{"Name":"a"}{"Name":"b"}', '{"Name":"a"},{"Name":"b"}', "{'Name':'a'}",
           '{"Horsepower":NaN}', '{"Miles_per_Gallon":"NaN"}', '{"Name":5}', '{"Name":["a"]}', '{"Name":{"a":1}}',
           '{"Name":"a","Name":"b"}', '[{"Name":"a"}]', '{"Name":"a"', "", "5", None]
    fine = ['{"Name":"a"}', ' {"Name":null,"Horsepower":5,"Miles_per_Gallon":3} ', '{"Miles_per_Gallon":3.5,"More":[1]}', "{}"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(fine + bad)], "record_id long, value string")
    passed = {r["record_id"] for r in decode_cars(rows).where("_ok").collect()}
    assert passed == set(range(len(fine)))


def test_a_filter_on_the_record_does_not_parse_the_text_again(spark):
    from runnel.operators.decode import decode_cars
    rows = spark.createDataFrame([(1, '{"Name":"a"}')], "record_id long, value string")
    plan = good(decode_cars(rows).where("Name > ''"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_dates_after_9999_are_kept(spark):
    from runnel.operators.decode import decode_reactions, decode_timed_colors
    late = 300_000_000_000_000
    colors = spark.createDataFrame([(1, f"{late},red"), (1, f"{2**63 - 1},red")], "batch_id int, value string")
    assert [tuple(r) for r in decode_timed_colors(colors).selectExpr("_ok", "unix_millis(event_time)").collect()] == [
        (True, late), (False, None)]
    click = '{"subject":1,"session":"s","seq":1,"deltaTime":5,"sentAt":%d}' % late
    clicks = spark.createDataFrame([(0, 0, click.encode()), (0, 1, click.encode().replace(b'"s"', b'"\xff"'))],
                                   "partition int, offset long, value binary")
    assert [tuple(r) for r in decode_reactions(clicks).selectExpr("_ok", "unix_millis(sentAt)").collect()] == [
        (True, late), (False, None)]


def test_trailing_line_break_is_no_number(spark):
    from runnel.functions.parse import strict_decimal, strict_int
    rows = spark.createDataFrame([("5\n",), ("5\r",), ("5",)], "v string")
    assert [tuple(r) for r in rows.select(strict_int("v"), strict_decimal("v")).collect()] == [
        (None, None), (None, None), (5, 5.0)]
