"""Sittings in which members rate films, followed while ratings arrive.

A sitting ends after 30 silent minutes. Ratings of one sitting can arrive in
different batches and in any order, and no watermark may drop a late one. Each
micro-batch therefore stores the pieces of sittings it saw. Pieces less than 30
minutes apart belong together, whatever batches they come from: a late rating
lengthens a sitting published before, or joins two into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.ratings import rated_at
from marquee.streaming.arrivals import arrived
from marquee.streaming.ratings import ratings_stream, run_to_end
from marquee.streaming.sink import BatchTable

SILENCE = 30 * 60
PIECES = "userId BIGINT, started BIGINT, ended BIGINT, ratings BIGINT, films ARRAY<BIGINT>"


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of sittings put together where less than the silence lies between them."""
    by_start = Window.partitionBy("userId").orderBy("started")
    reached = F.max("ended").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started") - reached >= SILENCE, F.lit(True)).cast("int")
    numbered = pieces.withColumn("begins", begins).withColumn("sitting", F.sum("begins").over(by_start))
    return numbered.groupBy("userId", "sitting").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("ratings").cast("bigint").alias("ratings"),
        F.array_distinct(F.flatten(F.collect_set("films"))).alias("films")).drop("sitting")


def pieces_of(ratings: DataFrame) -> DataFrame:
    """The pieces of sittings that a batch of ratings shows; rows without a user belong to none."""
    seconds = ratings.where(F.col("userId").isNotNull()).groupBy("userId", F.col("timestamp").alias("started")).agg(
        F.count(F.lit(1)).alias("ratings"), F.collect_set("movieId").alias("films"))
    return joined_pieces(seconds.withColumn("ended", F.col("started")))


def run_rating_sittings(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in new rating files under ``source``; return the sittings known so far.

    After every micro-batch the sittings under ``state`` are complete for the
    ratings received until then. A run that was stopped continues where it was.
    """
    table = BatchTable(f"{state}/pieces", PIECES, joined_pieces)
    run_to_end(ratings_stream(spark, source, files_per_batch).writeStream.foreachBatch(table.writer(pieces_of)), state)
    return current_sittings(spark, state)


def current_sittings(spark: SparkSession, state: str) -> DataFrame:
    """The sittings published under ``state``, also while a run is still taking in ratings."""
    return BatchTable(f"{state}/pieces", PIECES, joined_pieces).read(spark).select(
        "userId", rated_at(F.col("started")).alias("started"), rated_at(F.col("ended")).alias("ended"), "ratings",
        F.size("films").cast("bigint").alias("films"))


def stream_rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings in which club members rate films, maintained from their ratings read as a stream."""
    source = f"{base_dir.rstrip('/')}/club_ratings.parquet"
    return run_rating_sittings(spark, source, arrived(spark, "rating_sessions", [source])[0])


#: DuckDB: sittings of all club ratings at once.
RATING_SESSIONS_SQL = """
WITH steps AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) >= 1800, true) AS begins
  FROM club_ratings WHERE userId IS NOT NULL),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS sitting FROM steps)
SELECT userId, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(timestamp)) AS started,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(timestamp)) AS ended, count(*) AS ratings, count(DISTINCT movieId) AS films
FROM numbered GROUP BY userId, sitting
"""
