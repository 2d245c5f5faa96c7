"""Published side tables: links of films to people and companies, the wide form
of the scraped records, and the movies load that refuses unreadable values."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import BOX_OFFICE_KEY, BUDGET_KEY, RELEASE_KEY
from marquee.functions import text as T
from marquee.functions.literals import placed_names
from marquee.functions.variant import joined_text, parse_object
from marquee.operators.records import resolve_value
from marquee.plans import films
from marquee.plans.jobs import reconcile_movies
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.sinks import publish_table
from marquee.sources.storage import materialize, output_root

LIST_RELATIONS = ["country", "distributor", "producers", "director", "starring", "cinematography", "editors",
                  "writers", "composers", "based_on"]
LITERAL_RELATIONS = ["genres", "production_companies", "production_countries", "spoken_languages"]


def publish_film_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, companies, genres, countries and languages of each film, one row
    per value with its first place in the film's lists; also table ``film_links``."""
    movies = reconcile_movies(spark, base_dir).where(F.col("kaggle_id").isNotNull())
    lists = movies.select("kaggle_id", *LIST_RELATIONS, *[placed_names(F.col(c)).alias(c) for c in LITERAL_RELATIONS])
    links = (lists.select("kaggle_id", F.explode(F.array(*[
                F.struct(F.lit(c).alias("relation"), F.col(c).alias("values"))
                for c in LIST_RELATIONS + LITERAL_RELATIONS])).alias("x"))
             .select("kaggle_id", "x.relation", F.posexplode("x.values").alias("position", "value"))
             .where(F.col("value").isNotNull())
             .groupBy("kaggle_id", "relation", "value").agg(F.min("position").alias("position"))
             .select("kaggle_id", "relation", "position", "value"))
    return spark.read.parquet(publish_table(links, output_root(spark), "film_links"))


def column_names(keys: list[str], taken: str) -> dict[str, str]:
    """A column name for every key: lower case, letters, digits and underscores
    only, numbered where keys would share one."""
    names, used = {}, {taken}
    for key in sorted(keys):
        base = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_") or "key"
        name, n = base, 1
        while name in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name)
        names[key] = name
    return names


def widen_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``film_records_wide``, one column per payload key; returns the
    column of each key and how many records fill it.

    The distinct keys reach Spark's driver, since they become the table's schema.
    """
    records = read_records(spark, base_dir).select("rec_ord", parse_object(F.col("payload"), "string").alias("rec"))
    records = materialize(records.where(F.col("rec").isNotNull()), "record-texts")
    filled = materialize(records.select(F.explode("rec").alias("key", "value")).groupBy("key").agg(
        F.count("value").alias("filled")), "record-keys")
    names = column_names([r["key"] for r in filled.select("key").collect()], "rec_ord")
    wide = records.select("rec_ord", *[F.col("rec")[key].alias(name) for key, name in names.items()])
    publish_table(wide, output_root(spark), "film_records_wide")
    columns = spark.createDataFrame(list(names.items()), "key string, column_name string")
    return columns.join(filled, "key").select("key", "column_name", "filled")


RECORD_CHECKS = ["box_office", "budget", "release_date"]
CATALOG_CHECKS = ["budget", "id", "popularity", "release_date"]


def _record_cells(records: DataFrame) -> DataFrame:
    """Amount or date found in each checked field, and whether it fails to give a value."""
    def text(key: str):
        return joined_text(resolve_value(F.col("rec"), key))

    found = films.first_per_film(records).select(
        F.col("rec_ord").cast("string").alias("row"),
        T.extract_money_text(T.collapse_money_range(text(BOX_OFFICE_KEY))).alias("box_office"),
        T.extract_money_text(T.strip_citations(T.collapse_money_range(text(BUDGET_KEY)))).alias("budget"),
        F.regexp_substr(text(RELEASE_KEY), F.lit(T.DATE_ANY)).alias("release_date"))
    values = {"box_office": T.money_value, "budget": T.money_value, "release_date": T.date_from_match}
    return _cells(found, "records", {c: F.col(c).isNotNull() & values[c](F.col(c)).isNull() for c in RECORD_CHECKS})


def _catalog_cells(catalog: DataFrame) -> DataFrame:
    readers = films.catalog_readers()
    bad = {c: F.col(c).isNotNull() & readers[c].isNull() for c in CATALOG_CHECKS}
    bad["budget"] = ~F.coalesce(F.col("budget").rlike(films.INTEGER_TEXT), F.lit(False))
    return _cells(films.non_adult(catalog).withColumn("row", F.col("id")), "catalog", bad)


def _cells(rows: DataFrame, source: str, bad: dict) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), wrong.alias("unreadable"))
                      for c, wrong in bad.items()])
    return rows.select(F.lit(source).alias("source"), "row", F.explode(cells).alias("x")).select("source", "row", "x.*")


def strict_movies_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace table ``movies`` only if every checked source value can be read.

    Returns the number of unreadable values per field. They are listed, with
    record number or catalog id, in table ``movies_load_blockers``.
    """
    cells = _record_cells(read_records(spark, base_dir)).unionByName(_catalog_cells(read_catalog(spark, base_dir)))
    root = output_root(spark)
    publish_table(cells.where("unreadable").drop("unreadable"), root, "movies_load_blockers")
    counts = {(r["source"], r["field"]): (r["rows"], r["bad"]) for r in cells.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("unreadable").alias("bad")).collect()}
    publish = not any(bad for _, bad in counts.values())
    if publish:
        publish_table(reconcile_movies(spark, base_dir), root, "movies")
    checks = [("records", c) for c in RECORD_CHECKS] + [("catalog", c) for c in CATALOG_CHECKS]
    return spark.createDataFrame([(*check, *counts.get(check, (0, 0)), publish) for check in checks],
                                 "source string, field string, rows bigint, unreadable bigint, published boolean")
