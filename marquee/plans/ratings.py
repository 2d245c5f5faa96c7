"""Rating log jobs: typing, validation, summaries, histograms and sketches.

The rating log is by far the largest input, so every job here aggregates it
with hash aggregates that combine partially on the map side before any
shuffle (one film holds about a tenth of all rows, one account about 1%).
Distinct counts are planned by Spark with a first shuffle on the (group,
value) pair, which spreads a hot group over many reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.fields import STAR_COLUMNS, STAR_VALUES
from marquee.functions.clock import utc_wall_clock
from marquee.operators import relational
from marquee.operators.relational import dealt, join_null_safe, tasks_for
from marquee.operators.table import count_by, pivot_counts
from marquee.plans import films
from marquee.sources.raw import load_table, read_catalog, read_ratings
from marquee.sources.sinks import publish_table
from marquee.sources.storage import materialize, output_root


def rated_at(seconds: Column) -> Column:
    """Unix seconds -> TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return utc_wall_clock(seconds)


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of Unix seconds."""
    return F.to_date(rated_at(seconds))


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a film and a rating."""
    return ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())


# --- counts and histograms --------------------------------------------------


def rating_counts_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes (rows with a user) per film and star value."""
    return count_by(read_ratings(spark, base_dir), ["movieId", "rating"], "userId", "votes")


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rated film, one vote-count column per star value (NULL
    for a star value the film never received)."""
    long = rating_counts_long(spark, base_dir)
    return pivot_counts(long, "movieId", "rating", STAR_VALUES, "votes", STAR_COLUMNS)


# --- summaries --------------------------------------------------------------


def film_rating_summary_of(ratings: DataFrame) -> DataFrame:
    r = rated(ratings)
    return r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        rated_at(F.min("timestamp")).alias("first_rated"),
        rated_at(F.max("timestamp")).alias("last_rated"))


def film_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film: votes, distinct raters, mean stars, first and last rating."""
    return film_rating_summary_of(read_ratings(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: votes, distinct films, mean stars and active period."""
    r = read_ratings(spark, base_dir).where(
        F.col("userId").isNotNull() & F.col("rating").isNotNull())
    return r.groupBy("userId").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("movieId").alias("films"),
        F.avg("rating").alias("mean_rating"),
        rated_at(F.min("timestamp")).alias("first_at"),
        rated_at(F.max("timestamp")).alias("last_at"))


def rating_counts_by_user_and_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: votes at every star value and the share at either end of the
    scale, to spot bulk accounts that rate only 5.0 or 0.5."""
    rated = read_ratings(spark, base_dir).where(F.col("userId").isNotNull() & F.col("rating").isNotNull())
    names = {v: f"rating_{v}".replace(".", "_") for v in STAR_VALUES}
    counts = rated.groupBy("userId").agg(
        *[F.count_if(F.col("rating") == v).alias(name) for v, name in names.items()], F.count("rating").alias("votes"))
    return counts.withColumn("extreme_share", (F.col(names[0.5]) + F.col(names[5.0])) / F.col("votes"))


def monthly_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC calendar month: votes, active users, films rated, mean stars."""
    r = read_ratings(spark, base_dir).withColumn("month", F.trunc(utc_day(F.col("timestamp")), "month"))
    # Distinct users and films are counted apart: two distinct counts in one
    # aggregate would copy every row of the log.
    users = r.groupBy("month", "userId").agg(F.count("rating").alias("votes"), F.sum("rating").alias("stars"))
    users = users.groupBy("month").agg(F.sum("votes").cast("bigint").alias("votes"), F.count("userId").alias("users"),
                                       F.sum("stars").alias("stars"))
    films = r.groupBy("month", "movieId").agg(F.lit(1)).groupBy("month").agg(F.count("movieId").alias("films"))
    return join_null_safe(users, films, "month").select(
        "month", "votes", "users", "films",
        F.when(F.col("votes") > 0, F.col("stars") / F.col("votes")).alias("mean_rating"))


def dealt_by_time(votes: DataFrame) -> DataFrame:
    """``votes`` dealt by user, film and ``slice``, a share of the seconds, so
    that many votes of one user on one film are spread as well."""
    tasks = tasks_for(votes)
    return votes.withColumn("slice", F.pmod("timestamp", F.lit(tasks))).repartition(tasks, "userId", "movieId", "slice")


def latest_votes(votes: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the highest rating of the latest second, that second and the number of votes.

    Both are hash aggregates over plain numbers: the highest rating of each
    second, then that of the latest second (``max_by`` over unique seconds, so
    no tie is left to chance).
    """
    per_second = votes.groupBy(*keys, "timestamp").agg(F.max("rating").alias("rating"), F.count(F.lit(1)).alias("votes"))
    return latest_second(per_second, *keys)


def latest_second(seconds: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the row of the latest of unique seconds, with all their ``votes``."""
    return seconds.groupBy(*keys).agg(F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp"),
                                      F.sum("votes").cast("bigint").alias("votes"))


def latest_rating_per_user_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current rating of each film: the latest vote wins, the
    higher rating among votes at the same second.

    The log is hash-partitioned once by (user, film), into partitions of a bounded
    size. Only accounts with more votes than one task should group, of which there
    can't be many, may fill a partition with one film. Their votes are first
    reduced in slices of the seconds.
    """
    r = read_ratings(spark, base_dir).where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull()
        & F.col("rating").isNotNull())
    busy = [u["userId"] for u in r.groupBy("userId").count().where(F.col("count") > relational.ROWS_AT_ONCE).collect()]
    latest = latest_votes(dealt(r.where(~F.col("userId").isin(busy)), "userId", "movieId"), "userId", "movieId")
    if busy:
        slices = latest_votes(dealt_by_time(r.where(F.col("userId").isin(busy))), "userId", "movieId", "slice")
        latest = latest.unionByName(latest_second(dealt(slices, "userId", "movieId"), "userId", "movieId"))
    return latest.select("userId", "movieId", "rating",
                         rated_at(F.col("timestamp")).alias("rated_at"), "votes")


def rating_arrival_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many ratings came in after a rating given later, and by how
    much: how long a stream must wait for them.

    The latest rating time so far is a running maximum over all arrivals. It is
    taken over the seconds of each day of arrival, and once over the days.
    """
    log = load_table(spark, base_dir, "rating_arrivals").select("received_at", "timestamp")
    seconds = materialize(log.groupBy("received_at").agg(F.max("timestamp").alias("newest"))
                          .withColumn("received_on", F.floor(F.col("received_at") / 86400)), "arrival-seconds")

    def newest_before(window) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    days = seconds.groupBy("received_on").agg(F.max("newest").alias("newest")).select(
        "received_on", newest_before(Window.orderBy("received_on")).alias("day_before"))
    reached = seconds.withColumn("same_day", newest_before(Window.partitionBy("received_on").orderBy("received_at"))).join(
        days, "received_on").select("received_at", F.greatest("same_day", "day_before").alias("reached"))
    late_by = F.when(F.col("reached") > F.col("timestamp"), F.col("reached") - F.col("timestamp"))
    return (log.join(materialize(reached, "arrival-progress"), "received_at")
            .select(utc_day(F.col("timestamp")).alias("day"), late_by.alias("late_by"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("ratings"), F.count("late_by").alias("late"),
                                F.avg("late_by").alias("mean_late_seconds"), F.max("late_by").alias("max_late_seconds")))


def duplicate_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating lines received more than once, with their number of copies."""
    r = read_ratings(spark, base_dir)
    return (r.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films that receive ratings but have no film id in the non-adult catalog."""
    per_film = (read_ratings(spark, base_dir).where(F.col("movieId").isNotNull())
                .groupBy("movieId").agg(F.count(F.lit(1)).alias("rows")))
    ids = (films.clean_catalog_rows(read_catalog(spark, base_dir))
           .where(F.col("kaggle_id").isNotNull())
           .select(F.col("kaggle_id").alias("movieId")))
    return per_film.join(ids, "movieId", "left_anti")


# --- validation -------------------------------------------------------------


def invalid_reason() -> Column:
    """Name of the first column that makes a rating row invalid, or NULL."""
    stars = F.col("rating").isin(*STAR_VALUES)
    return (F.when(F.col("userId").isNull(), "userId")
            .when(F.col("movieId").isNull(), "movieId")
            .when(F.col("rating").isNull() | ~stars, "rating")
            .when(F.col("timestamp").isNull(), "timestamp"))


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined rows with ``reason``); together they
    are exactly the input."""
    tagged = ratings.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).select(
        "userId", "movieId", "rating", rated_at(F.col("timestamp")).alias("rated_at"))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def ratings_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid typed rating rows; damaged lines are published with their reason
    as table ``ratings_quarantine``."""
    valid, quarantine = split_valid(read_ratings(spark, base_dir))
    publish_table(quarantine, output_root(spark), "ratings_quarantine")
    return valid


# --- sketches ---------------------------------------------------------------


# Size of the distinct-rater sketch: 2^14 buckets, relative standard error
# about 0.8%, so the 5% bound is about six standard errors away.
RATERS_SKETCH_LG_K = 14


def approx_distinct_raters_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per film with the exact vote count.

    A HyperLogLog sketch per film (``hll_sketch_agg``) merged across tasks:
    a film with few raters keeps a small exact list of hashed users, and only
    films with many raters grow to the full sketch, so memory follows the
    data rather than a fixed size per film.
    """
    r = read_ratings(spark, base_dir).where(
        F.col("movieId").isNotNull() & F.col("userId").isNotNull()
        & F.col("rating").isNotNull())
    counts = r.groupBy("movieId").agg(
        F.hll_sketch_agg("userId", RATERS_SKETCH_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("votes"))
    return counts.select("movieId", F.hll_sketch_estimate("sketch").cast("double").alias("raters"),
                         "votes")


def approx_rating_median_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median star value per film.

    ``percentile_approx`` keeps a bounded quantile sketch per film; accuracy
    1000 bounds the rank error by 0.1% of the film's votes, a tenth of the 1%
    allowed, with a sketch ten times smaller than at 10000.
    """
    r = rated(read_ratings(spark, base_dir))
    return r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("votes"),
        F.percentile_approx("rating", 0.5, 1000).alias("median_rating"))


# Films above this share of all rating rows are reported as most rated; it
# lies between the share that must be reported (0.1%) and the share that must
# not (0.05%).
MOST_RATED_SHARE = 0.00075


def approx_most_rated_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films taking the largest share of all ratings.

    One pass over the log: a partial-aggregated count per film; the total is a
    scalar sub-query over those per-film counts (the same shuffle is reused),
    so no second scan of the log and no single-task window.
    """
    per_film = (read_ratings(spark, base_dir).where(F.col("movieId").isNotNull())
                .groupBy("movieId").agg(F.count(F.lit(1)).cast("double").alias("est_votes")))
    total = per_film.select(F.sum("est_votes")).scalar()
    return (per_film.where(F.col("est_votes") > total * F.lit(MOST_RATED_SHARE))
            .select("movieId", "est_votes", (F.col("est_votes") / total).alias("share")))


# --- reference SQL ------------------------------------------------------------
# DuckDB statements over the raw ``film_ratings`` / ``film_catalog`` tables
# that state what the jobs above return; the tests compare both.

_NTZ = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({}))"

RATING_COUNTS_LONG_SQL = """
SELECT movieId, rating, count(userId) AS votes
FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

RATING_HISTOGRAM_SQL = (
    "SELECT movieId, "
    + ", ".join(
        f"CASE WHEN count_if(rating = {v}) > 0 THEN CAST(count_if(rating = {v} AND userId IS NOT NULL)"
        f" AS BIGINT) END AS {c}" for v, c in zip(STAR_VALUES, STAR_COLUMNS))
    + " FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId")

FILM_RATING_SUMMARY_SQL = f"""
SELECT movieId, count(*) AS votes, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating,
       {_NTZ.format('min(timestamp)')} AS first_rated, {_NTZ.format('max(timestamp)')} AS last_rated
FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userId, count(*) AS votes, count(DISTINCT movieId) AS films, avg(rating) AS mean_rating,
       {_NTZ.format('min(timestamp)')} AS first_at, {_NTZ.format('max(timestamp)')} AS last_at
FROM film_ratings WHERE userId IS NOT NULL AND rating IS NOT NULL GROUP BY userId
"""

MONTHLY_RATING_ACTIVITY_SQL = f"""
SELECT CAST(date_trunc('month', {_NTZ.format('timestamp')}) AS DATE) AS month,
       count(rating) AS votes, count(DISTINCT userId) AS users,
       count(DISTINCT movieId) AS films, avg(rating) AS mean_rating
FROM film_ratings GROUP BY 1
"""

LATEST_RATING_PER_USER_FILM_SQL = f"""
SELECT userId, movieId, rating, {_NTZ.format('timestamp')} AS rated_at, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS votes
  FROM film_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL) t
WHERE rn = 1
"""

DUPLICATE_RATING_LINES_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS copies
FROM film_ratings GROUP BY userId, movieId, rating, timestamp HAVING count(*) >= 2
"""

VALID_RATINGS_SQL = f"""
SELECT userId, movieId, rating, {_NTZ.format('timestamp')} AS rated_at FROM film_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
  AND rating IN ({", ".join(str(v) for v in STAR_VALUES)})
"""

INGEST_RATINGS_SQL = f"""
SELECT userId, movieId, rating, {_NTZ.format('timestamp')} AS rated_at FROM film_ratings
"""

ORPHAN_RATINGS_SQL = """
SELECT r.movieId, count(*) AS rows FROM film_ratings r
WHERE r.movieId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM film_catalog c
  WHERE c.adult = 'False' AND regexp_full_match(c.id, '[+-]?[0-9]+')
    AND try_cast(c.id AS BIGINT) = r.movieId)
GROUP BY r.movieId
"""
