"""Joins of bands and their players (``bands``: id, name, hometown, year, arrival;
``players``: id, name, band, guitars, arrival), static and streaming.

Players point at bands by ``players.band = bands.id``.  One band may hold
many players (band 1 alone holds a large share), so static joins leave the
hot key to adaptive execution's skew-join splitting rather than a fixed
broadcast; stream-static joins let the planner broadcast the static side
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import read_table, stream_table
from runnel.streaming.runner import stream_result

BAND_OUT = ["band_id", "band_name", "hometown", "year"]
PLAYER_OUT = ["player_id", "player_name", "guitars"]
WATERMARK = "1 day"
MATCH_WITHIN = "3 days"


def _bands(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("band_id"), F.col("name").alias("band_name"), "hometown", "year",
                     F.col("arrival").alias("band_arrival"))


def _players(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"), "band", "guitars",
                     F.col("arrival").alias("player_arrival"))


def join_players(bands: DataFrame, players: DataFrame, how: str = "inner") -> DataFrame:
    """Bands joined to players on ``players.band = bands.id`` (works on batch and streams)."""
    joined = _bands(bands).join(_players(players), F.col("band") == F.col("band_id"), how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*BAND_OUT)
    return joined.select(*BAND_OUT, *PLAYER_OUT)


def join_bands_players_static(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of the static tables."""
    return join_players(read_table(spark, root, "bands"), read_table(spark, root, "players"))


JOIN_BANDS_PLAYERS_STATIC_SQL = """
SELECT b.id AS band_id, b.name AS band_name, b.hometown, b.year, p.id AS player_id, p.name AS player_name, p.guitars
FROM bands b JOIN players p ON p.band = b.id
"""


def join_bands_stream_players(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch of the band stream enriched from the static players table."""
    joined = join_players(stream_table(spark, root, "bands"), read_table(spark, root, "players"))
    return stream_result(spark, joined, "bands-stream-static", "append")


def join_bands_players_left(spark: SparkSession, root: str) -> DataFrame:
    """Band stream left-joined to static players: bands without players kept once."""
    joined = join_players(stream_table(spark, root, "bands"), read_table(spark, root, "players"), "left")
    return stream_result(spark, joined, "bands-stream-left", "append")


JOIN_BANDS_PLAYERS_LEFT_SQL = JOIN_BANDS_PLAYERS_STATIC_SQL.replace("JOIN players", "LEFT JOIN players")


def bands_with_players(spark: SparkSession, root: str) -> DataFrame:
    """Bands of the band stream with at least one player (a semi join)."""
    joined = join_players(stream_table(spark, root, "bands"), read_table(spark, root, "players"), "left_semi")
    return stream_result(spark, joined, "bands-with-players", "append")


BANDS_WITH_PLAYERS_SQL = """
SELECT b.id AS band_id, b.name AS band_name, b.hometown, b.year FROM bands b
WHERE EXISTS (SELECT 1 FROM players p WHERE p.band = b.id)
"""


def join_bands_players_streams(spark: SparkSession, root: str) -> DataFrame:
    """Two streams matched across batches with no watermark: state keeps every row."""
    joined = join_players(stream_table(spark, root, "bands"), stream_table(spark, root, "players"))
    return stream_result(spark, joined, "bands-players-streams", "append")


def interval_join(bands: DataFrame, players: DataFrame, how: str = "inner", watermark: str = WATERMARK,
                  within: str = MATCH_WITHIN) -> DataFrame:
    """Stream-stream join under watermarks: a player matches its band when they
    arrive within ``within`` of each other, so join state older than the
    watermarks allow is dropped (and unmatched bands are emitted then for ``left``)."""
    b = _bands(bands).withWatermark("band_arrival", watermark)
    p = _players(players).withWatermark("player_arrival", watermark)
    cond = ((F.col("band") == F.col("band_id"))
            & (F.col("player_arrival") >= F.col("band_arrival") - F.expr(f"INTERVAL {within}"))
            & (F.col("player_arrival") <= F.col("band_arrival") + F.expr(f"INTERVAL {within}")))
    return b.join(p, cond, how).select(*BAND_OUT, "band_arrival", *PLAYER_OUT, "player_arrival")


def join_bands_players_interval(spark: SparkSession, root: str) -> DataFrame:
    joined = interval_join(stream_table(spark, root, "bands"), stream_table(spark, root, "players"))
    return stream_result(spark, joined, "bands-players-interval", "append")


JOIN_BANDS_PLAYERS_INTERVAL_SQL = """
SELECT b.id AS band_id, b.name AS band_name, b.hometown, b.year, b.arrival AS band_arrival,
       p.id AS player_id, p.name AS player_name, p.guitars, p.arrival AS player_arrival
FROM bands b JOIN players p ON p.band = b.id
 AND p.arrival BETWEEN b.arrival - INTERVAL 3 DAY AND b.arrival + INTERVAL 3 DAY
"""


def join_bands_players_interval_outer(spark: SparkSession, root: str) -> DataFrame:
    joined = interval_join(stream_table(spark, root, "bands"), stream_table(spark, root, "players"), "left")
    return stream_result(spark, joined, "bands-players-interval-outer", "append")


JOIN_BANDS_PLAYERS_INTERVAL_OUTER_SQL = f"""
WITH m AS ({JOIN_BANDS_PLAYERS_INTERVAL_SQL}),
wm AS (SELECT least((SELECT max(arrival) FROM bands), (SELECT max(arrival) FROM players)) - INTERVAL 1 DAY AS w)
SELECT * FROM m
UNION ALL
SELECT b.id, b.name, b.hometown, b.year, b.arrival, NULL, NULL, NULL, NULL
FROM bands b, wm
WHERE b.arrival + INTERVAL 3 DAY < wm.w
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.band_id = b.id AND m.band_arrival = b.arrival)
"""


def band_guitar_types(spark: SparkSession, root: str) -> DataFrame:
    """Per band and guitar type: how many of its players' guitars are of that type.

    Players' guitar lists may be empty, null or hold null ids; those add
    nothing.  Guitars is a fixed catalogue, joined after the explode; players
    whose band is unknown are left out by the inner join to bands.
    """
    players = read_table(spark, root, "players", ["band", "guitars"])
    owned = players.select("band", F.explode("guitars").alias("guitar_id")).where(F.col("guitar_id").isNotNull())
    guitars = read_table(spark, root, "guitars", ["id", "guitarType"])
    bands = read_table(spark, root, "bands", ["id"]).withColumnRenamed("id", "band")
    typed = owned.join(guitars, F.col("guitar_id") == F.col("id")).join(bands, "band")
    return typed.groupBy(F.col("band").alias("band_id"), "guitarType").agg(F.count(F.lit(1)).alias("guitars"))


BAND_GUITAR_TYPES_SQL = """
SELECT p.band AS band_id, g.guitarType, count(*) AS guitars
FROM (SELECT band, unnest(guitars) AS guitar_id FROM players) p
JOIN guitars g ON g.id = p.guitar_id
JOIN bands b ON b.id = p.band
GROUP BY p.band, g.guitarType
"""
