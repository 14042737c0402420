"""Decode raw text records into typed rows, flagging the ones that do not parse.

Every decoder adds the typed columns plus a boolean ``_ok``.  ``good`` keeps
the parsed rows, ``quarantine`` keeps the raw text of the others, so a job
never fails on one malformed line and never silently loses one either.
All parsing is done with JVM-side column expressions; the decoders work the
same on a bounded frame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.parse import (
    epoch_millis, iso_instant, month_day_year_date, once, strict_decimal, strict_int,
    strict_iso_date, strict_long, token,
)

OK = "_ok"
RECORD = "_record"

PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("middleName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthDate", T.DateType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

STOCK_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

CAR_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Miles_per_Gallon", T.DoubleType()),
    T.StructField("Cylinders", T.LongType()),
    T.StructField("Displacement", T.DoubleType()),
    T.StructField("Horsepower", T.LongType()),
    T.StructField("Weight_in_lbs", T.LongType()),
    T.StructField("Acceleration", T.DoubleType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Origin", T.StringType()),
])
CAR_FIELDS = [f.name for f in CAR_SCHEMA.fields]

PURCHASE_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

REACTION_JSON_SCHEMA = T.StructType([
    T.StructField("subject", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("deltaTime", T.IntegerType()),
    T.StructField("sentAt", T.LongType()),
])

# Largest epoch millisecond that a timestamp, a 64-bit count of microseconds, can hold.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

# The kinds of JSON values that a field of each type takes; null is always possible.
JSON_KINDS = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT", "double": "BIGINT|DOUBLE|FLOAT|DECIMAL.*"}


def good(df: DataFrame) -> DataFrame:
    """Rows that parsed, without the flag."""
    return df.where(F.col(OK)).drop(OK)


def quarantine(df: DataFrame, keys: list[str], text: str = "value") -> DataFrame:
    """Rows that did not parse: their identifying columns and raw text."""
    return df.where(~F.col(OK)).select(*keys, text)


def json_object(text: Column) -> Column:
    """``text`` as a variant if it is one complete, strictly valid JSON object; else null.

    Text around the object, a second object, single quotes, ``NaN`` and a
    field name that occurs twice all make it null.
    """
    def sole(listed: Column) -> Column:
        single = F.try_variant_get(listed, "$[1]", "variant").isNull()
        return F.when(single & text.rlike(r"^\s*\{"), F.try_variant_get(listed, "$[0]", "variant"))

    return once(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), sole)


def parse_json_object(df: DataFrame, text: Column, schema: T.StructType) -> DataFrame:
    """``df`` with ``RECORD``: ``text`` read once as one JSON object, and its flag ``OK``.

    A value of another kind than its field's, such as a number for a text, or
    one out of its type's range makes the record bad; all its fields are null then.

    Steps that others refer to are columns of their own, which Spark computes
    once per row. Filters on the record would repeat them all if they were
    moved before them; ``explode``, which gives each row its one record, keeps
    filters behind it.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    whole, kinds, values = F.col("_object"), F.col("_kinds"), F.col("_values")
    fits = whole.isNotNull()
    for name in types:
        fits = fits & (values[name].isNotNull() | F.coalesce(kinds[name] == "VOID", F.lit(True)))
    steps = {
        "_object": json_object(text),
        "_kinds": F.struct(*[F.schema_of_variant(F.try_variant_get(whole, f"$.{name}", "variant")).alias(name) for name in types]),
        "_values": F.struct(*[F.when(kinds[name].rlike(f"^({JSON_KINDS[kind]})$"), F.try_variant_get(whole, f"$.{name}", kind)).alias(name)
                              for name, kind in types.items()]),
        "_fits": fits,
    }
    read = df
    for name, step in steps.items():
        read = read.withColumn(name, step)
    record = F.struct(*[F.when(F.col("_fits"), values[name]).alias(name) for name in types], F.col("_fits").alias(OK))
    return read.select("*", F.explode(F.array(record)).alias(RECORD)).drop(*steps)


def decode_people(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``id:firstName:middleName:lastName:gender:birthDate:ssn:salary`` lines.

    Empty tokens are kept, tokens after the eighth ignored.  A line is good
    with at least eight tokens, 32-bit integer id and salary, and a real
    ``yyyy-mm-dd`` birth date.
    """
    t = F.split(F.col(value), ":", -1)
    pid, salary, birth = strict_int(token(t, 0)), strict_int(token(t, 7)), strict_iso_date(token(t, 5))
    ok = (F.size(t) >= 8) & pid.isNotNull() & salary.isNotNull() & birth.isNotNull()
    return df.select(
        *keep, value,
        pid.alias("id"), token(t, 1).alias("firstName"), token(t, 2).alias("middleName"),
        token(t, 3).alias("lastName"), token(t, 4).alias("gender"), birth.alias("birthDate"),
        token(t, 6).alias("ssn"), salary.alias("salary"),
        F.coalesce(ok, F.lit(False)).alias(OK))


PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]


def decode_stock_lines(df: DataFrame, value: str = "value",
                       keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``TICKER,Mmm d yyyy,price`` lines; tokens after the third are ignored."""
    t = F.split(F.col(value), ",", -1)
    date, price = month_day_year_date(token(t, 1)), strict_decimal(token(t, 2))
    ok = (F.size(t) >= 3) & date.isNotNull() & price.isNotNull()
    return df.select(*keep, value, token(t, 0).alias("company"), date.alias("date"),
                     price.alias("price"), F.coalesce(ok, F.lit(False)).alias(OK))


def decode_timed_colors(df: DataFrame, value: str = "value",
                        keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """``epochMillis,color`` lines: digits before the first comma, color after it as written."""
    v = F.col(value)
    millis_text = F.substring_index(v, ",", 1)
    millis = strict_long(millis_text)
    ok = (F.instr(v, ",") > 0) & millis.isNotNull() & (millis <= MAX_EPOCH_MILLIS) & ~millis_text.startswith("-")
    ok = F.coalesce(ok, F.lit(False))
    return df.select(
        *keep,
        F.when(ok, millis).alias("event_ms"),
        F.when(ok, epoch_millis(millis)).alias("event_time"),
        F.expr(f"substr(`{value}`, instr(`{value}`, ',') + 1)").alias("color"),
        ok.alias(OK))


def decode_posts(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """``postType,count,storageUsed`` lines with 32-bit integer count and storage."""
    t = F.split(F.col(value), ",", -1)
    count, storage = strict_int(token(t, 1)), strict_int(token(t, 2))
    ok = (F.size(t) >= 3) & count.isNotNull() & storage.isNotNull()
    return df.select(*keep, token(t, 0).alias("postType"), count.alias("count"),
                     storage.alias("storageUsed"), F.coalesce(ok, F.lit(False)).alias(OK))


def decode_cars(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Car JSON objects read with the declared car schema.

    Field names match exactly; unknown fields are ignored; a value of the
    wrong kind (``"Horsepower":"n/a"``) or a cut-off object makes the record bad.
    """
    return parse_json_object(df, F.col(value), CAR_SCHEMA).select(*keep, value, f"{RECORD}.*")


def decode_purchases(df: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("file_name", "arrival")) -> DataFrame:
    """Purchase JSON objects; ``time`` must be an ISO-8601 instant with a zone."""
    df, parsed = parse_json_object(df, F.col(value), PURCHASE_JSON_SCHEMA), F.col(RECORD)
    time = iso_instant(parsed.getField("time"))
    ok = parsed.getField(OK) & time.isNotNull()
    return df.select(*keep, value, parsed.getField("id").alias("id"), time.alias("time"),
                     parsed.getField("item").alias("item"), parsed.getField("quantity").alias("quantity"),
                     F.coalesce(ok, F.lit(False)).alias(OK))


def decode_envelopes(df: DataFrame) -> DataFrame:
    """Broker records with key and value bytes decoded as UTF-8 text."""
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def decode_reactions(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Reaction-time clicks from broker records of the reactions topic.

    Good when the value is valid UTF-8 and one JSON object with non-null integer
    ``subject``, ``seq``, ``deltaTime`` and ``sentAt`` and text ``session``.
    """
    text = F.col("value").cast("string")
    df, parsed = parse_json_object(df, text, REACTION_JSON_SCHEMA), F.col(RECORD)
    ok = parsed.getField(OK) & F.is_valid_utf8(text)
    fields = ["subject", "session", "seq", "deltaTime", "sentAt"]
    for f in fields:
        ok = ok & parsed.getField(f).isNotNull()
    sent = parsed.getField("sentAt")
    ok = ok & (sent.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS))
    ok = F.coalesce(ok, F.lit(False))
    return df.select(*keep, text.alias("value"),
                     parsed.getField("subject").alias("subject"),
                     parsed.getField("session").alias("session"),
                     parsed.getField("seq").alias("seq"),
                     parsed.getField("deltaTime").alias("deltaTime"),
                     F.when(ok, epoch_millis(sent)).alias("sentAt"),
                     ok.alias(OK))


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind rows to a record type by field name; a missing field is an error.

    Unlike ``DataFrame.to``, which would add a missing column as nulls, this
    rejects a frame that lacks any field of the record type.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows miss fields of the record type: {missing}")
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
