"""Readers for the three raw film sources.

The raw tables are stored as Parquet in a base folder, one file or folder per
table (``film_records``, ``film_catalog``, ``film_ratings``). Readers for the
original file formats (JSON Lines or a JSON array of records, headed CSV) give
the same shapes, so every job can start from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import CATALOG_COLUMNS

RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
RECORDS_SCHEMA = "rec_ord BIGINT, payload STRING"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped film records: ``rec_ord`` (file order) and the raw JSON ``payload``."""
    return load_table(spark, base_dir, "film_records").select(
        F.col("rec_ord").cast("bigint"), F.col("payload").cast("string"))


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film catalog with every column as text, exactly as stored."""
    df = load_table(spark, base_dir, "film_catalog")
    return df.select(*[F.col(c).cast("string").alias(c) for c in CATALOG_COLUMNS])


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """User star ratings with their fixed schema."""
    df = load_table(spark, base_dir, "film_ratings")
    return df.select(
        F.col("userId").cast("bigint"), F.col("movieId").cast("bigint"),
        F.col("rating").cast("double"), F.col("timestamp").cast("bigint"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rec_ord, payload`` with numbers that rise in the given order."""
    return rows.orderBy(*order).select(F.monotonically_increasing_id().alias("rec_ord"), "payload")


def read_records_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records from JSON Lines files, one object per line.

    ``rec_ord`` rises with the file's path, then with the line.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("payload"))
    return _numbered(rows, "file", "block", "line")


def read_records_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Records from files each holding one JSON array of objects.

    Such a file cannot be split, so each file is one task; the sort spreads
    the records out again. ``rec_ord`` rises with the file's path, then with
    the position in the array.
    """
    rows = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(F.from_json("value", "array<string>")).alias("pos", "payload"))
    return _numbered(rows, "file", "pos")


def _headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, every column as text; quoted cells may hold line
    breaks and doubled quotes, and an empty cell is null."""
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').csv(path))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog from a headed CSV, columns matched by name, every cell as text."""
    return _headed_csv(spark, path).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in CATALOG_COLUMNS])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from a headed CSV, columns matched by name; splittable at any size."""
    rows = spark.read.option("header", True).csv(path)
    return rows.select(*[F.col(c).try_cast(t).alias(c) for c, t in (x.split() for x in RATINGS_SCHEMA.split(", "))])
