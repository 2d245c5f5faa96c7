"""Ratings over time and across kinds of films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import literal_names
from marquee.operators.history import totals_before
from marquee.plans import films
from marquee.plans.ratings import RATERS_SKETCH_LG_K, rated, rated_at
from marquee.sources.raw import read_catalog, read_ratings


def rating_vs_film_mean_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rating beside the film's votes and mean stars just before it, to see
    whether users follow earlier votes."""
    log = totals_before(rated(read_ratings(spark, base_dir)), "movieId", "timestamp", "rating")
    mean = F.when(F.col("count_before") > 0, F.col("sum_before") / F.col("count_before"))
    return log.select("userId", "movieId", "rating", rated_at(F.col("timestamp")).alias("rated_at"),
                      F.col("count_before").alias("votes_before"), mean.alias("mean_before"))


def film_kinds(catalog: DataFrame) -> DataFrame:
    """Genres, release decades and languages of every film, over all its clean catalog rows."""
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return catalog.where(F.col("kaggle_id").isNotNull()).groupBy("kaggle_id").agg(
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(literal_names(F.col("genres"))))))).alias("genre"),
        F.array_sort(F.collect_set(decade)).alias("decade"),
        F.array_sort(F.collect_set("original_language")).alias("language"))


def _split(values: str) -> Column:
    """A film's places along one column: once among all films, and once under each of its values."""
    def place(by: bool, value: Column) -> Column:
        return F.struct(F.lit(by).alias("by"), value.alias("value"))

    none = F.get(F.col(values), F.lit(-1))
    own = F.when(F.size(values) > 0, F.transform(values, lambda v: place(True, v))).otherwise(F.array(place(True, none)))
    return F.concat(F.array(place(False, none)), own)


def rating_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes, mean stars and raters by genre, decade and language, with all subtotals.

    A film can have several genres, so totals are not sums over genres: every
    film counts once in each row it belongs to. The ratings are read once, into
    votes, stars and a sketch of the raters per film; films of the same kinds
    are merged, and only these few rows are spread over the levels. Sketches
    merge like sums, within about 1% of the number of raters.
    """
    per_film = rated(read_ratings(spark, base_dir)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("stars"),
        F.hll_sketch_agg("userId", RATERS_SKETCH_LG_K).alias("raters"))
    totals = [F.sum("votes").cast("bigint").alias("votes"), F.sum("stars").alias("stars"), F.hll_union_agg("raters").alias("raters")]
    kinds = film_kinds(films.clean_catalog_rows(read_catalog(spark, base_dir)))
    rows = per_film.join(kinds, per_film["movieId"] == kinds["kaggle_id"]).groupBy("genre", "decade", "language").agg(*totals)
    names = ["genre", "decade", "language"]
    for name in names:
        rows = rows.withColumn(name, F.explode(_split(name)))
    keys = [F.col(f"{n}.by").alias(f"by_{n}") for n in names] + [F.col(f"{n}.value").alias(n) for n in names]
    return rows.groupBy(*keys).agg(*totals).select(
        *[f"by_{n}" for n in names], *names, "votes", (F.col("stars") / F.col("votes")).alias("mean_rating"),
        F.hll_sketch_estimate("raters").alias("raters"))


# --- reference SQL ------------------------------------------------------------

#: DuckDB: each rating beside the film's mean just before it.
RATING_VS_FILM_MEAN_BEFORE_SQL = """
SELECT userId, movieId, rating, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(timestamp) AS rated_at,
       count(*) OVER earlier AS votes_before, avg(rating) OVER earlier AS mean_before
FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
WINDOW earlier AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
