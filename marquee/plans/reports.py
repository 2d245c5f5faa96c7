"""Reports over the reconciled films and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.fields import CREDIT_ROLES, STAR_COLUMNS, ZERO_FILL_PAIRS
from marquee.functions.literals import literal_names
from marquee.operators.relational import value_counts
from marquee.plans import films
from marquee.plans.ratings import rated
from marquee.sources.raw import read_catalog, read_ratings, read_records


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    records = films.clean_records(read_records(spark, base_dir))
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    return records, catalog


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return films.reconcile(*_inputs(spark, base_dir))


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return films.reconcile_pairs(*_inputs(spark, base_dir))


def _clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return films.clean_catalog_rows(read_catalog(spark, base_dir))


# --- reconciled films -------------------------------------------------------


def films_per_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published films per release year, mean known budget, total revenue."""
    m = _movies(spark, base_dir)
    budgeted = F.col("budget") > 0
    return m.groupBy(F.year("release_date").alias("year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(budgeted).alias("budgeted"),
        F.avg(F.when(budgeted, F.col("budget"))).alias("mean_budget"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))


def _credits(movies: DataFrame) -> DataFrame:
    """(name, role, kaggle_id) per distinct non-null name of each role list."""
    entries = F.array(*[F.struct(F.lit(r).alias("role"), F.array_distinct(F.col(r)).alias("names"))
                        for r in CREDIT_ROLES])
    return (movies.select("kaggle_id", F.explode(entries).alias("e"))
            .select("kaggle_id", "e.role", F.explode("e.names").alias("name"))
            .where(F.col("name").isNotNull()))


def credits_by_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """People credited on published films, with film counts per role."""
    return (_credits(_movies(spark, base_dir))
            .groupBy("name", "role")
            .agg(F.count_distinct("kaggle_id").alias("films")))


def director_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per director: films, total revenue, mean runtime and votes received."""
    movies = _movies(spark, base_dir)
    rows = films.with_star_counts(movies, read_ratings(spark, base_dir))
    votes = sum((F.col(c) for c in STAR_COLUMNS[1:]), F.col(STAR_COLUMNS[0]))
    per_row = rows.select("kaggle_id", "revenue", "runtime", votes.alias("votes"),
                          F.explode(F.array_distinct("director")).alias("director"))
    return (per_row.where(F.col("director").isNotNull())
            .groupBy("director")
            .agg(F.count_distinct("kaggle_id").alias("films"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
                 F.avg("runtime").alias("mean_runtime"),
                 F.sum("votes").cast("bigint").alias("votes")))


def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country of the published films: films, total budget and revenue."""
    m = _movies(spark, base_dir)
    per_row = m.select("budget", "revenue", F.explode(F.array_distinct("country")).alias("country"))
    return (per_row.where(F.col("country").isNotNull())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.coalesce(F.sum("budget"), F.lit(0.0)).alias("total_budget"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue")))


def language_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record language values of the matched films, most frequent first; a
    list is one value and differs from a plain string."""
    p = _pairs(spark, base_dir)
    return (p.groupBy(F.col("language_value").alias("value"),
                      F.col("language_is_list").alias("is_list"))
            .agg(F.count(F.lit(1)).alias("pairs"))
            .orderBy(F.desc("pairs"), "value"))


def video_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog video flag over the matched films."""
    return value_counts(_pairs(spark, base_dir), "video", "pairs").orderBy(F.desc("pairs"))


def implausible_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined pairs removed as wrong matches."""
    pairs = films.join_records_catalog(*_inputs(spark, base_dir))
    return pairs.where(films.implausible(pairs)).select(
        "imdb_id", "rec_ord", "kaggle_id", "title_wiki", "title_kaggle",
        "release_date_wiki", "release_date_kaggle")


def _figures(pairs: DataFrame) -> DataFrame:
    """One row per kept pair and figure: catalog and record values."""
    entries = F.array(*[
        F.struct(F.lit(out).alias("column"), F.col(cat).alias("catalog_value"),
                 F.col(rec).alias("record_value"))
        for out, cat, rec in ZERO_FILL_PAIRS])
    return pairs.select("imdb_id", "kaggle_id", F.explode(entries).alias("f")).select(
        "imdb_id", "kaggle_id", "f.column", "f.catalog_value", "f.record_value")


def zero_fill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a catalog zero was replaced by the record's value."""
    f = _figures(_pairs(spark, base_dir))
    return f.where(F.col("catalog_value") == 0).select(
        "imdb_id", "kaggle_id", "column", "record_value")


def source_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept pairs whose record and catalog figures disagree."""
    f = _figures(_pairs(spark, base_dir))
    cond = (F.col("catalog_value").isNotNull() & F.col("record_value").isNotNull()
            & (F.col("catalog_value") != 0) & (F.col("catalog_value") != F.col("record_value")))
    return f.where(cond).select(
        "imdb_id", "kaggle_id", "column", "catalog_value", "record_value",
        (F.col("record_value") / F.col("catalog_value")).alias("ratio"))


# --- catalog ----------------------------------------------------------------


def _named(catalog: DataFrame, col: str, out: str) -> DataFrame:
    """(kaggle_id, name) for each ``name`` in a Python-literal catalog cell."""
    return (catalog.select("kaggle_id", F.explode(literal_names(F.col(col))).alias(out))
            .where(F.col(out).isNotNull()))


def genre_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adult catalog films per genre."""
    g = _named(_clean_catalog(spark, base_dir), "genres", "genre")
    return g.groupBy("genre").agg(F.count_distinct("kaggle_id").alias("films"))


def company_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adult catalog films per production company."""
    c = _named(_clean_catalog(spark, base_dir), "production_companies", "company")
    return c.groupBy("company").agg(F.count_distinct("kaggle_id").alias("films"))


def collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film series: films per collection and the first release date."""
    cat = _clean_catalog(spark, base_dir)
    named = (cat.select("kaggle_id", "release_date",
                        F.explode(literal_names(F.col("belongs_to_collection"), "dict")).alias("collection"))
             .where(F.col("collection").isNotNull()))
    return named.groupBy("collection").agg(
        F.count_distinct("kaggle_id").alias("films"),
        F.min("release_date").alias("first_release"))


def _rated_groups(spark: SparkSession, base_dir: str, film_groups: DataFrame,
                  group: str) -> DataFrame:
    """Votes and mean stars per group of films. Ratings are reduced to one row
    per film before the join, so the join handles films, not rating rows."""
    per_film = (rated(read_ratings(spark, base_dir))
                .groupBy("movieId")
                .agg(F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("stars")))
    joined = film_groups.join(per_film, film_groups["kaggle_id"] == per_film["movieId"])
    return joined.groupBy(group).agg(
        F.count_distinct("movieId").alias("films"),
        F.sum("votes").cast("bigint").alias("votes"),
        (F.sum("stars") / F.sum("votes")).alias("mean_rating"))


def mean_rating_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote volume and mean stars per catalog genre."""
    g = _named(_clean_catalog(spark, base_dir), "genres", "genre")
    film_genres = g.where(F.col("kaggle_id").isNotNull()).distinct()
    return _rated_groups(spark, base_dir, film_genres, "genre")


def mean_rating_by_release_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote volume and mean stars by release decade of the rated films."""
    cat = _clean_catalog(spark, base_dir)
    decade: Column = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    film_decades = (cat.where(F.col("kaggle_id").isNotNull() & F.col("release_date").isNotNull())
                    .select("kaggle_id", decade.alias("decade")).distinct())
    return _rated_groups(spark, base_dir, film_decades, "decade")


def top_rated_films(spark: SparkSession, base_dir: str, top: int = 20,
                    min_votes: int = 50) -> DataFrame:
    """The best-rated films with enough votes, with their catalog titles."""
    summary = (rated(read_ratings(spark, base_dir)).groupBy("movieId")
               .agg(F.count(F.lit(1)).alias("votes"), F.avg("rating").alias("mean_rating"))
               .where(F.col("votes") >= min_votes))
    titles = (_clean_catalog(spark, base_dir).where(F.col("kaggle_id").isNotNull())
              .groupBy("kaggle_id").agg(F.min("title").alias("title")))
    cand = summary.join(titles, summary["movieId"] == titles["kaggle_id"])
    ranked = cand.orderBy(F.desc("mean_rating"), F.desc("votes"), F.asc("movieId")).limit(top)
    # The window runs over at most ``top`` rows left by the limit.
    w = Window.orderBy(F.desc("mean_rating"), F.desc("votes"), F.asc("movieId"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "movieId", "title", "votes", "mean_rating")


def duplicate_catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film ids listed more than once in the non-adult catalog."""
    cat = _clean_catalog(spark, base_dir).where(F.col("imdb_id").isNotNull())
    # Distinct lines are counted exactly: rows are first reduced to distinct
    # full lines, then counted per id.
    lines = cat.groupBy(*cat.columns).agg(F.count(F.lit(1)).alias("n"))
    return (lines.groupBy("imdb_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count_distinct("kaggle_id").alias("distinct_ids"),
                 F.count(F.lit(1)).alias("distinct_lines"))
            .where(F.col("rows") >= 2))


def title_mismatch_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept record/catalog pairs whose titles differ even after normalising
    case, white space and Unicode form: candidates for wrongly linked films
    that the release-date rule does not catch."""
    from marquee.functions.literals import normalized_title

    pairs = _pairs(spark, base_dir)
    differ = ~F.coalesce(normalized_title(F.col("title_wiki"))
                         == normalized_title(F.col("title_kaggle")), F.lit(False))
    return pairs.where(differ).select(
        "imdb_id", "rec_ord", "kaggle_id", "title_wiki", "title_kaggle",
        "release_date_wiki", "release_date_kaggle")


# --- reference SQL ------------------------------------------------------------
# DuckDB statements over the raw tables that state what two of the catalog
# and rating reports return; the tests compare both.

MEAN_RATING_BY_RELEASE_DECADE_SQL = f"""
WITH c AS ({films.CLEAN_CATALOG_SQL}),
fd AS (SELECT DISTINCT kaggle_id, CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade
       FROM c WHERE kaggle_id IS NOT NULL AND release_date IS NOT NULL),
r AS (SELECT movieId, rating FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL)
SELECT decade, count(DISTINCT movieId) AS films, count(*) AS votes, avg(rating) AS mean_rating
FROM r JOIN fd ON r.movieId = fd.kaggle_id GROUP BY decade
"""

TOP_RATED_FILMS_SQL = f"""
WITH s AS (SELECT movieId, count(*) AS votes, avg(rating) AS mean_rating FROM film_ratings
           WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId HAVING count(*) >= 50),
t AS (SELECT kaggle_id, min(title) AS title FROM ({films.CLEAN_CATALOG_SQL})
      WHERE kaggle_id IS NOT NULL GROUP BY kaggle_id)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, votes DESC, movieId) AS INTEGER) AS rank,
       movieId, title, votes, mean_rating
FROM s JOIN t ON s.movieId = t.kaggle_id
ORDER BY rank LIMIT 20
"""


def figure_disagreement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per figure (runtime, budget, revenue) over the kept pairs: how many
    pairs hold both a record and a non-zero catalog value, how many of them
    disagree, and the spread of record/catalog ratios among those that do
    (approximate quartiles with a bounded-memory sketch, rank error below
    1/1000), to judge which source to trust for each figure."""
    f = _figures(_pairs(spark, base_dir))
    both = f.where(F.col("catalog_value").isNotNull() & F.col("record_value").isNotNull()
                   & (F.col("catalog_value") != 0))
    differ = F.col("catalog_value") != F.col("record_value")
    ratio = F.when(differ, F.col("record_value") / F.col("catalog_value"))
    return both.groupBy("column").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(differ).alias("disagree"),
        F.percentile_approx(ratio, [0.25, 0.5, 0.75], 1000).alias("ratio_quartiles"))
