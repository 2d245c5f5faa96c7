"""Core film jobs: each takes ``(spark, base_dir)``, where ``base_dir`` holds
the raw ``film_records``, ``film_catalog`` and ``film_ratings`` tables, and
returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import STAR_COLUMNS
from marquee.operators.records import (
    explode_keys,
    film_records,
    fold_alt_titles,
    parse_records,
    resolved_map,
    synonym_long,
    with_film_id,
)
from marquee.operators.table import epoch_to_timestamp
from marquee.plans import films
from marquee.sources.raw import (
    read_catalog,
    read_catalog_csv,
    read_ratings,
    read_ratings_csv,
    read_records,
    read_records_json_array,
)
from marquee.sources.sinks import publish_table
from marquee.sources.storage import materialize, output_root

# --- records ----------------------------------------------------------------


def ingest_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the scraped records: one row per key with its position,
    JSON kind and value text; a payload that is not a JSON object gives one
    row of kind ``invalid`` holding the payload."""
    recs = parse_records(read_records(spark, base_dir))
    keys = explode_keys(recs.where(F.col("rec").isNotNull()))
    invalid = recs.where(F.col("rec").isNull()).select(
        "rec_ord", F.lit(None).cast("string").alias("key"), F.lit(None).cast("int").alias("pos"),
        F.lit("invalid").alias("kind"), F.col("payload").alias("value"))
    return keys.unionByName(invalid)


def filter_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that describe a film, payload unchanged."""
    return film_records(parse_records(read_records(spark, base_dir))).select("rec_ord", "payload")


def extract_imdb_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film id found in each record's link."""
    recs = parse_records(read_records(spark, base_dir))
    return with_film_id(recs).select("rec_ord", "imdb_id")


def fold_alt_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternate-title keys of each record collected into one map."""
    return fold_alt_titles(parse_records(read_records(spark, base_dir)))


def merge_synonym_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical field values resolved from synonym keys, with the winning key."""
    recs = parse_records(read_records(spark, base_dir)).where(F.col("rec").isNotNull())
    return synonym_long(recs)


def dedup_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """First film record per film id, with the size of its group."""
    return films.first_ids(films.eligible_records(read_records(spark, base_dir)))


def film_record_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw key: records holding it, holding JSON null, and missing it."""
    recs = parse_records(read_records(spark, base_dir))
    rows = recs.select(F.count(F.lit(1))).scalar()
    keys = (recs.select(F.explode(F.col("rec")).alias("key", "v"))
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count_if(F.is_variant_null("v")).alias("json_null")))
    return keys.select("key", "present", "json_null",
                       (rows - F.col("present") + F.col("json_null")).alias("missing"),
                       rows.alias("rows"))


def drop_sparse_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse-field decision per field of the first-per-film records, with the
    null counts behind it."""
    first = films.first_per_film(read_records(spark, base_dir))
    m = first.select("imdb_id", resolved_map(F.col("rec")).alias("m"))
    rows = first.select(F.count(F.lit(1))).scalar()
    fields = (m.select(F.explode("m").alias("field", "v"))
              .groupBy("field")
              .agg(F.count(F.lit(1)).alias("present"),
                   F.count_if(F.is_variant_null("v")).alias("json_null")))
    id_row = first.agg(F.lit("imdb_id").alias("field"), F.count(F.lit(1)).alias("present"),
                       F.count_if(F.col("imdb_id").isNull()).alias("json_null"))
    out = fields.unionByName(id_row).select(
        "field", (rows - F.col("present") + F.col("json_null")).alias("nulls"),
        rows.alias("rows"))
    return out.withColumn("kept", F.col("nulls") < F.col("rows") * F.lit(0.9))


def clean_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per film id from the scraped records."""
    return films.clean_records(read_records(spark, base_dir)).select(*films.TYPED_RECORD_COLUMNS)


# --- catalog ----------------------------------------------------------------


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog as text, with ``line_ok`` flagging intact lines."""
    cat = read_catalog(spark, base_dir)
    ok = (F.coalesce(F.col("adult").isin("True", "False"), F.lit(False))
          & F.coalesce(F.col("id").rlike(r"^[0-9]+\z"), F.lit(False)))
    return cat.withColumn("line_ok", ok)


def publish_catalog_audits(spark: SparkSession, raw_catalog: DataFrame) -> None:
    """Publish the catalog's rejected lines (adult flag neither True nor
    False) and the kept cells that could not be read, for review."""
    root = output_root(spark)
    publish_table(films.adult_domain_rejects(raw_catalog), root, "catalog_adult_rejects")
    publish_table(films.catalog_cast_failures(raw_catalog), root, "catalog_cast_failures")


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adult catalog rows with typed numbers and dates; the rejected
    lines and unreadable cells are published as audit tables."""
    raw = read_catalog(spark, base_dir)
    publish_catalog_audits(spark, raw)
    return films.clean_catalog_rows(raw)


def adult_domain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows whose adult flag is neither True nor False."""
    return films.adult_domain_rejects(read_catalog(spark, base_dir)).select(
        "adult", "id", "imdb_id", "title")


def catalog_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept catalog cells whose number or date text cannot be read."""
    return films.catalog_cast_failures(read_catalog(spark, base_dir))


# --- ratings ----------------------------------------------------------------


def ingest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with Unix seconds turned into a zone-less UTC timestamp."""
    r = epoch_to_timestamp(read_ratings(spark, base_dir), "timestamp", "rated_at")
    return r.select("userId", "movieId", "rating", "rated_at")


def non_adult_film_vote_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star-value vote counts of every non-adult catalog film (0 when none)."""
    cat = films.clean_catalog_rows(read_catalog(spark, base_dir))
    ids = cat.where(F.col("kaggle_id").isNotNull()).select("kaggle_id").distinct()
    out = films.with_star_counts(ids, read_ratings(spark, base_dir))
    return out.select("kaggle_id", *STAR_COLUMNS)


# --- pairing and publishing -------------------------------------------------


def _typed_inputs(spark: SparkSession, base_dir: str):
    records = films.clean_records(read_records(spark, base_dir))
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    return records, catalog


def join_records_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """All record/catalog pairs on the film id, both sides' competing values."""
    records, catalog = _typed_inputs(spark, base_dir)
    pairs = films.join_records_catalog(records, catalog)
    return pairs.select("imdb_id", "rec_ord", "kaggle_id", "title_wiki", "title_kaggle",
                        "release_date_wiki", "release_date_kaggle", "budget_wiki",
                        "budget_kaggle", "running_time", "runtime", "box_office", "revenue")


def reconcile_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published movies rows."""
    records, catalog = _typed_inputs(spark, base_dir)
    return films.reconcile(records, catalog)


def load_movies_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the three raw sources, reconcile films and replace table ``movies``.

    Side outputs: ``catalog_adult_rejects`` (adult flag neither True nor
    False) and ``catalog_cast_failures`` are published beside it. All
    ratings are read and typed; ``ratings_audit`` says how many values could
    be. The rating table itself is ``movies_with_ratings``.
    The returned DataFrame reads the table just published.
    """
    return publish_movies(read_records(spark, base_dir), read_catalog(spark, base_dir), read_ratings(spark, base_dir))


def publish_movies(records: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Replace table ``movies`` and its audits from the three raw sources; returns the new table."""
    spark = records.sparkSession
    root = output_root(spark)
    publish_catalog_audits(spark, catalog)
    typed = epoch_to_timestamp(ratings, "timestamp", "rated_at").select("userId", "movieId", "rating", "rated_at")
    publish_table(typed.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"{c}_read") for c in typed.columns]),
                  root, "ratings_audit")
    movies = films.reconcile(films.clean_records(records), films.clean_catalog_rows(catalog))
    return spark.read.parquet(publish_table(movies, root, "movies"))


def load_movies_from_files(spark: SparkSession, records: str, catalog: str, ratings: str) -> DataFrame:
    """``load_movies_table`` from the original files: paths of JSON arrays of
    records and of headed CSV files of catalog and ratings.

    The parsed files are stored first: record numbers must not change between
    reads, and JSON arrays and multi-line CSV can't be split by later steps.
    """
    return publish_movies(materialize(read_records_json_array(spark, records), "file-records"),
                          materialize(read_catalog_csv(spark, catalog), "file-catalog"),
                          read_ratings_csv(spark, ratings))


def movies_with_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published movies rows with vote counts per star value, written as
    table ``movies_with_ratings``; returns the table just published."""
    records, catalog = _typed_inputs(spark, base_dir)
    movies = films.reconcile(records, catalog)
    out = films.with_star_counts(movies, read_ratings(spark, base_dir))
    path = publish_table(out, output_root(spark), "movies_with_ratings")
    return spark.read.parquet(path)


# --- reference SQL ------------------------------------------------------------
# DuckDB statements over the raw ``film_records`` table that state what the
# record jobs above return; the tests compare both.

_IS_OBJECT = "(json_valid(payload) AND json_type(payload) = 'OBJECT')"
_KEYS = "json_keys(payload)"

FILM_RECORDS_SQL = f"""
SELECT rec_ord, payload FROM film_records
WHERE {_IS_OBJECT}
  AND (list_contains({_KEYS}, 'Director') OR list_contains({_KEYS}, 'Directed by'))
  AND list_contains({_KEYS}, 'imdb_link') AND NOT list_contains({_KEYS}, 'No. of episodes')
"""

EXTRACT_IMDB_ID_SQL = f"""
SELECT rec_ord,
       CASE WHEN {_IS_OBJECT} AND json_type(json_extract(payload, '$."imdb_link"')) = 'VARCHAR'
            THEN nullif(regexp_extract(json_extract_string(payload, '$."imdb_link"'), 'tt[0-9]{{7}}'), '')
       END AS imdb_id
FROM film_records
"""

DEDUP_FILM_RECORDS_SQL = f"""
SELECT imdb_id, min(rec_ord) AS rec_ord, count(*) AS group_size FROM (
  SELECT rec_ord,
         CASE WHEN json_type(json_extract(payload, '$."imdb_link"')) = 'VARCHAR'
              THEN nullif(regexp_extract(json_extract_string(payload, '$."imdb_link"'), 'tt[0-9]{{7}}'), '')
         END AS imdb_id
  FROM ({FILM_RECORDS_SQL}) eligible) ids
GROUP BY imdb_id
"""
