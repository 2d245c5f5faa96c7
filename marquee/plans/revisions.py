"""What later scrapes of the same films change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.versions import version_differences
from marquee.plans import films
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.storage import materialize


def movies_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published movies that change if each film's latest scrape is kept instead of its first."""
    records = read_records(spark, base_dir)
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    old, new = (materialize(films.reconcile(films.clean_records(records, latest), catalog), f"movies-{name}")
                for name, latest in (("first", False), ("latest", True)))
    return version_differences(old, new, ["imdb_id", "kaggle_id"])
