"""One row per real film, however often the catalog or the records list it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.graphs import catalog_duplicate_clusters
from marquee.plans.jobs import reconcile_movies
from marquee.sources.sinks import publish_table
from marquee.sources.storage import output_root

#: Figures whose zero means unknown.
ZERO_IS_UNKNOWN = ("runtime", "budget", "revenue")


def one_row_per_film(movies: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge the ``movies`` rows whose catalog ids are equal or in one of ``clusters`` (``kaggle_id, cluster_id``).

    Each column holds the value of the listing with most votes that has one,
    and, among equal listings, of the record whose page comes last by address.
    Rows without a catalog id are left out.
    """
    def best(name: str) -> Column:
        value = F.col(name)
        known = value != 0 if name in ZERO_IS_UNKNOWN else F.lit(True)
        order = F.struct(known, "vote_count", "popularity", -F.col("kaggle_id"), "wikipedia_url", value)
        return F.max_by(value, F.when(value.isNotNull(), order)).alias(name)

    film = F.coalesce("cluster_id", "kaggle_id")
    rows = movies.where("kaggle_id is not null").join(clusters.select("kaggle_id", "cluster_id"), "kaggle_id", "left")
    merged = rows.groupBy(film.alias("film")).agg(
        F.min("kaggle_id").alias("kaggle_id"), *[best(c) for c in movies.columns if c != "kaggle_id"],
        F.array_sort(F.collect_set("kaggle_id")).alias("kaggle_ids"), F.count(F.lit(1)).alias("rows"))
    return merged.select(*movies.columns, "kaggle_ids", "rows")


def unique_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace table ``unique_movies`` with one row per published film, and return it."""
    unique = one_row_per_film(reconcile_movies(spark, base_dir), catalog_duplicate_clusters(spark, base_dir))
    return spark.read.parquet(publish_table(unique, output_root(spark), "unique_movies"))
