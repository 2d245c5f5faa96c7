"""Per-record parsing jobs and data-quality audits of the scraped records,
plus the matching reports between records and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import (
    BOX_OFFICE_KEY,
    BUDGET_KEY,
    DIRECTOR_KEYS,
    EPISODE_KEYS,
    RELEASE_KEY,
    RUNTIME_KEY,
)
from marquee.functions import text as T
from marquee.functions.literals import normalized_title
from marquee.functions.variant import as_string, is_missing, joined_text, json_text, kind
from marquee.operators.normalize import normalize_minutes, normalize_money, normalize_release_date
from marquee.operators.records import (
    filter_by_keys,
    key_condition,
    parse_records,
    resolve_value,
    with_film_id,
)
from marquee.operators.relational import join_null_safe
from marquee.plans import films, jobs
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.storage import materialize


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_records(read_records(spark, base_dir))


def _field_present(spark: SparkSession, base_dir: str, value) -> DataFrame:
    """Records whose ``value`` (a VARIANT expression over ``rec``) is present
    and not JSON null, with ``v`` and its joined text ``t``."""
    recs = _records(spark, base_dir).select("rec_ord", value.alias("v"))
    return recs.where(~is_missing(F.col("v"))).select("rec_ord", "v", joined_text(F.col("v")).alias("t"))


# --- parsing jobs -----------------------------------------------------------


def parse_box_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box office of each record in dollars."""
    rows = _field_present(spark, base_dir, F.col("rec")[BOX_OFFICE_KEY])
    return normalize_money(rows, "t", "box_office").select("rec_ord", "box_office")


def parse_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget of each record in dollars, citation marks ignored."""
    rows = _field_present(spark, base_dir, F.col("rec")[BUDGET_KEY])
    return normalize_money(rows, "t", "budget", strip_citation_marks=True).select(
        "rec_ord", "budget")


def parse_release_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release date found in each record's resolved release field."""
    rows = _field_present(spark, base_dir, resolve_value(F.col("rec"), RELEASE_KEY))
    return normalize_release_date(rows, "t", "release_date").select("rec_ord", "release_date")


def parse_running_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running time of each record in minutes (unreadable gives 0)."""
    rows = _field_present(spark, base_dir, resolve_value(F.col("rec"), RUNTIME_KEY))
    parsed = normalize_minutes(rows, "t", "m")
    return parsed.select("rec_ord", F.coalesce(F.col("m"), F.lit(0.0)).alias("minutes"))


# --- audits -----------------------------------------------------------------


def money_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money texts in neither dollar form (budget after range collapsing,
    box office as scraped); values that are neither text nor list have
    NULL text."""
    recs = _records(spark, base_dir)
    entries = F.array(
        F.struct(F.lit(BOX_OFFICE_KEY).alias("field"), F.col("rec")[BOX_OFFICE_KEY].alias("v")),
        F.struct(F.lit(BUDGET_KEY).alias("field"), F.col("rec")[BUDGET_KEY].alias("v")))
    cells = (recs.select("rec_ord", F.explode(entries).alias("e"))
             .select("rec_ord", "e.field", "e.v")
             .where(~is_missing(F.col("v")))
             .withColumn("joined", joined_text(F.col("v"))))
    text = F.when(F.col("field") == BUDGET_KEY, T.collapse_money_range(F.col("joined"))
                  ).otherwise(F.col("joined"))
    cells = cells.withColumn("text", text)
    return cells.where(F.col("text").isNull() | ~T.matches_money_form(F.col("text"))).select(
        "rec_ord", "field", "text")


def non_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of the parsed fields that are not plain strings."""
    rec = F.col("rec")
    entries = F.array(
        F.struct(F.lit(BOX_OFFICE_KEY).alias("field"), rec[BOX_OFFICE_KEY].alias("v")),
        F.struct(F.lit(BUDGET_KEY).alias("field"), rec[BUDGET_KEY].alias("v")),
        F.struct(F.lit(RELEASE_KEY).alias("field"), resolve_value(rec, RELEASE_KEY).alias("v")),
        F.struct(F.lit(RUNTIME_KEY).alias("field"), resolve_value(rec, RUNTIME_KEY).alias("v")))
    cells = (_records(spark, base_dir).select("rec_ord", F.explode(entries).alias("e"))
             .select("rec_ord", "e.field", "e.v")
             .where(~is_missing(F.col("v")))
             .withColumn("kind", kind(F.col("v"))))
    return cells.where(F.col("kind") != "string").select(
        "rec_ord", "field", "kind", json_text(F.col("v")).alias("value"))


def record_key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload keys spelled differently that differ only by case or white space."""
    keys = (_records(spark, base_dir).select(F.explode(F.map_keys("rec")).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("records")))
    norm = F.lower(F.regexp_replace(
        F.regexp_replace(F.col("key"), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    keys = keys.withColumn("normalized", norm)
    shared = (keys.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings"))
              .where(F.col("spellings") >= 2).select("normalized"))
    return keys.join(shared, "normalized").select("key", "normalized", "records")


def duplicate_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film ids scraped more than once, and whether the copies differ."""
    elig = films.eligible_records(read_records(spark, base_dir)).where(
        F.col("imdb_id").isNotNull())
    return (elig.groupBy("imdb_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("payload").alias("distinct_payloads"),
                 F.min("rec_ord").alias("first_rec_ord"),
                 F.max("rec_ord").alias("last_rec_ord"))
            .where(F.col("records") >= 2))


def unmatched_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records with no catalog row of equal film id (NULL pairs NULL)."""
    records = films.clean_records(read_records(spark, base_dir))
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    return join_null_safe(records, catalog, "imdb_id", "left_anti").select(
        "imdb_id", "rec_ord", "url", "imdb_link", "title", "release_date")


def match_unlinked_by_title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog partners proposed for film records without a usable film id,
    by equal normalised title and release year."""
    recs = filter_by_keys(_records(spark, base_dir), DIRECTOR_KEYS, (), EPISODE_KEYS)
    cand = with_film_id(recs).where(F.col("imdb_id").isNull())
    year_v = F.col("rec")["year"]
    cand = cand.select(
        "rec_ord",
        normalized_title(as_string(F.col("rec")["title"])).alias("norm_title"),
        F.when(kind(year_v) == "number", F.try_variant_get(year_v, "$", "double")).alias("year"))
    cand = cand.where(F.col("norm_title").isNotNull() & F.col("year").isNotNull())
    cat = films.clean_catalog_rows(read_catalog(spark, base_dir))
    cat = cat.select("kaggle_id", "imdb_id", "title",
                     normalized_title(F.col("title")).alias("norm_title"),
                     F.year("release_date").cast("double").alias("year"))
    cat = cat.where(F.col("norm_title").isNotNull() & F.col("year").isNotNull())
    return cand.join(cat, ["norm_title", "year"]).select("rec_ord", "kaggle_id", "imdb_id", "title")


def match_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row counting what survives each stage and what finds a partner.

    Film ids and release dates of both sides are stored once, and everything
    about pairs is counted from there; the counts are scalar sub-queries of a
    one-row result.
    """
    raw = read_records(spark, base_dir)
    rec_counts = parse_records(raw).select(F.struct(
        F.count(F.lit(1)).alias("records"),
        F.count_if(key_condition(F.col("rec"))).alias("eligible")).alias("c")).scalar()
    records = materialize(films.clean_records(raw).select("imdb_id", "release_date"), "coverage-records")
    raw_catalog = read_catalog(spark, base_dir)
    cat_counts = raw_catalog.select(F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("adult") == "False").alias("kept")).alias("c")).scalar()
    catalog = materialize(films.clean_catalog_rows(raw_catalog).select("imdb_id", "release_date"), "coverage-catalog")
    pairs = films.join_records_catalog(records, catalog)
    pair_counts = pairs.select(F.struct(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("imdb_id").isNull()).alias("null_id"),
        F.count_if(films.implausible(pairs)).alias("implausible")).alias("c")).scalar()
    films_unmatched = join_null_safe(records, catalog, "imdb_id", "left_anti")
    cat_unmatched = join_null_safe(catalog, records.select("imdb_id"), "imdb_id", "left_anti")

    def n(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        rec_counts.getField("records").alias("records"),
        rec_counts.getField("eligible").alias("eligible"),
        n(records).alias("films"),
        cat_counts.getField("rows").alias("catalog_rows"),
        cat_counts.getField("kept").alias("catalog_kept"),
        pair_counts.getField("pairs").alias("pairs"),
        pair_counts.getField("null_id").alias("null_id_pairs"),
        pair_counts.getField("implausible").alias("implausible"),
        (pair_counts.getField("pairs") - pair_counts.getField("implausible")).alias("movies"),
        n(films_unmatched).alias("films_unmatched"),
        n(cat_unmatched).alias("catalog_unmatched"))


# --- reference SQL ------------------------------------------------------------
# DuckDB statement over the raw ``film_records`` table stating what
# ``duplicate_film_records`` returns; the tests compare both.

DUPLICATE_FILM_RECORDS_SQL = f"""
SELECT imdb_id, count(*) AS records, count(DISTINCT payload) AS distinct_payloads,
       min(rec_ord) AS first_rec_ord, max(rec_ord) AS last_rec_ord
FROM (
  SELECT rec_ord, payload,
         CASE WHEN json_type(json_extract(payload, '$."imdb_link"')) = 'VARCHAR'
              THEN nullif(regexp_extract(json_extract_string(payload, '$."imdb_link"'), 'tt[0-9]{{7}}'), '')
         END AS imdb_id
  FROM ({jobs.FILM_RECORDS_SQL}) eligible) ids
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id HAVING count(*) >= 2
"""
