"""Graph jobs: duplicate catalog clusters and the credit network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.fields import CREDIT_ROLES
from marquee.operators.graph import connected_components
from marquee.plans import films
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.storage import materialize


def catalog_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of catalog entries describing the same film: rows sharing a
    catalog id or a film id (not NULL, not ``0``), linked transitively.

    One row per catalog id of a cluster holding at least two rows.
    """
    cat = films.clean_catalog_rows(read_catalog(spark, base_dir)).where(
        F.col("kaggle_id").isNotNull())
    per_id = cat.groupBy("kaggle_id").agg(F.count(F.lit(1)).alias("id_rows"))
    incidence = (cat.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "0"))
                 .select(F.col("kaggle_id").alias("node"), F.col("imdb_id").alias("group")))
    labels = connected_components(incidence, per_id.select(F.col("kaggle_id").alias("node")))
    sized = materialize(per_id.join(labels.withColumnRenamed("node", "kaggle_id"), "kaggle_id"),
                        "catalog-clusters")
    clusters = sized.groupBy("component").agg(
        F.sum("id_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("ids"))
    clusters = materialize(clusters, "catalog-cluster-sizes")
    return (sized.join(clusters, "component")
            .where(F.col("rows") >= 2)
            .select("kaggle_id", F.col("component").alias("cluster_id"), "rows", "ids"))


def credit_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of people linked by shared credits on published films.

    Each published row is a group linking every name it lists in any credit
    role; the component of a name is the smallest name reachable from it.
    """
    records = films.clean_records(read_records(spark, base_dir))
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    movies = films.reconcile(records, catalog)
    names = F.flatten(F.array(*[F.coalesce(F.col(r), F.array().cast("array<string>"))
                                for r in CREDIT_ROLES]))
    # Each published row gets an id before its names are exploded; the
    # stored table fixes the ids, so a recomputed task cannot renumber rows.
    numbered = movies.select(F.monotonically_increasing_id().alias("group"),
                             F.array_distinct(names).alias("names"))
    rows = numbered.select("group", F.explode("names").alias("node"))
    incidence = materialize(rows.where(F.col("node").isNotNull()), "credits")
    labels = materialize(connected_components(incidence, incidence.select("node")), "communities")
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")),
                        "community-sizes")
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("name"), "component", "size"))
