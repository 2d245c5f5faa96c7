"""Atomic table publishing and the jobs that publish tables."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs, ratings
from marquee.sources.sinks import current_version, publish_table, read_published


def test_publish_replaces_whole_table(spark, scratch):
    root = os.path.join(scratch, "tables")
    first = spark.range(5).withColumn("tags", F.array(F.lit("a"), F.lit("b")))
    publish_table(first, root, "t")
    second = spark.range(3).select(F.col("id").alias("other"))
    publish_table(second, root, "t")
    back = read_published(spark, root, "t")
    assert back.columns == ["other"]
    assert sorted(r[0] for r in back.collect()) == [0, 1, 2]


def test_failed_publish_keeps_previous_version(spark, scratch):
    root = os.path.join(scratch, "tables")
    publish_table(spark.range(4), root, "t")
    before = current_version(spark, root, "t")
    # A job that fails while its rows are computed (made up for the test).
    bad = spark.range(10).select(F.raise_error(F.lit("broken input")).alias("x"))
    with pytest.raises(Exception):
        publish_table(bad, root, "t")
    assert current_version(spark, root, "t") == before
    assert read_published(spark, root, "t").count() == 4


def test_missing_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_published(spark, os.path.join(scratch, "none"), "t")


def test_load_movies_table_rerun(spark, base_dir, scratch):
    spark.conf.set("spark.marquee.output.dir", os.path.join(scratch, "out"))
    try:
        first = jobs.load_movies_table(spark, base_dir).collect()
        second = jobs.load_movies_table(spark, base_dir)
        assert sorted(map(repr, second.collect())) == sorted(map(repr, first))
        root = os.path.join(scratch, "out")
        assert read_published(spark, root, "movies").count() == len(first)
        rejects = read_published(spark, root, "catalog_adult_rejects")
        assert rejects.where(F.col("adult").isin("True", "False")).count() == 0
        valid = ratings.ratings_validation(spark, base_dir)
        quarantine = read_published(spark, root, "ratings_quarantine")
        total = spark.read.parquet(f"{base_dir}/film_ratings.parquet").count()
        assert valid.count() + quarantine.count() == total
        assert quarantine.where(F.col("reason").isNull()).count() == 0
    finally:
        spark.conf.unset("spark.marquee.output.dir")


def test_table_folder_never_mixes_versions(spark, scratch):
    root = os.path.join(scratch, "tables")
    publish_table(spark.range(4), root, "t")
    publish_table(spark.range(2), root, "t")
    with pytest.raises(Exception):
        spark.read.parquet(os.path.join(root, "t")).count()
    assert spark.table("t").count() == 2
