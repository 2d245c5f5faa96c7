"""Continuously updated rating results.

The rating log is read as a file stream (new files are new arrivals). Each
job keeps its progress in a checkpoint under the shared checkpoint folder and
writes through an exactly-once batch sink, so a stop and restart neither
loses nor double-counts rows. Every row counts however late it arrives: no
watermark drops late data, because the results are per film or per day and
late rows must update them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import STAR_COLUMNS, STAR_VALUES
from marquee.operators.relational import dealt
from marquee.plans.ratings import utc_day
from marquee.sources.raw import RATINGS_SCHEMA
from marquee.streaming.arrivals import arrived
from marquee.streaming.sink import BatchTable, file_stream, latest_per_key


def ratings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating log at ``path`` (a Parquet file, folder or glob) as a stream."""
    return file_stream(spark, path, RATINGS_SCHEMA, files_per_batch)


def run_to_end(query_builder, state: str) -> None:
    """Run a stream over all input there is, keeping its progress under ``state``."""
    query = (query_builder
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


HISTOGRAM_SCHEMA = "movieId BIGINT, " + ", ".join(f"{c} BIGINT" for c in STAR_COLUMNS)


def run_rating_histogram(spark: SparkSession, source: str, state: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every new rating file under ``source`` into the per-film star
    histogram kept under ``state``; return the current table.

    A streaming aggregation (state kept by Spark per film) emits the films
    whose counts changed in each micro-batch; the sink keeps the latest row
    per film, so the counts of a film only ever grow.
    """
    stream = ratings_stream(spark, source, files_per_batch)
    rated = stream.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    user = F.col("userId").isNotNull()
    counts = rated.groupBy("movieId").agg(
        *[F.count_if((F.col("rating") == F.lit(v)) & user).alias(c)
          for v, c in zip(STAR_VALUES, STAR_COLUMNS)])
    table = BatchTable(f"{state}/table", HISTOGRAM_SCHEMA, latest_per_key(["movieId"]))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(table.writer()), state)
    return table.read(spark)


def stream_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-film vote counts for every star value, maintained from the rating
    log read as a stream."""
    source = f"{base_dir.rstrip('/')}/film_ratings.parquet"
    return run_rating_histogram(spark, source, arrived(spark, "rating_histogram", [source])[0])


DAILY_SCHEMA = "day DATE, userId BIGINT, rows BIGINT, votes BIGINT, stars DOUBLE"


def _daily_parts(batch: DataFrame) -> DataFrame:
    rows = batch.select(utc_day(F.col("timestamp")).alias("day"), "userId", "rating")
    return dealt(rows, "day", "userId").groupBy("day", "userId").agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("votes"),
        F.sum("rating").alias("stars"))


def _sum_parts(rows: DataFrame) -> DataFrame:
    return dealt(rows, "day", "userId").groupBy("day", "userId").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("votes").cast("bigint").alias("votes"),
        F.sum("stars").alias("stars"))


def run_daily_rating_counts(spark: SparkSession, source: str, state: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process new rating files into per-day counts kept under ``state``.

    Each micro-batch stores one row per day and user; the table adds them up,
    so a row arriving weeks late updates its own day.
    """
    parts = BatchTable(f"{state}/parts", DAILY_SCHEMA, _sum_parts)
    stream = ratings_stream(spark, source, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(parts.writer(_daily_parts)), state)
    per_user = parts.read(spark)  # one row per day and user
    days = per_user.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("votes").cast("bigint").alias("votes"),
        F.count("userId").alias("users"), F.sum("stars").alias("stars"))
    return days.select("day", "rows", "votes", "users",
                       F.when(F.col("votes") > 0, F.col("stars") / F.col("votes")).alias("mean_rating"))


def stream_daily_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per UTC day of event time, maintained from the rating log read
    as a stream, late rows included."""
    source = f"{base_dir.rstrip('/')}/film_ratings.parquet"
    return run_daily_rating_counts(spark, source, arrived(spark, "daily_rating_counts", [source])[0])
