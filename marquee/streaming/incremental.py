"""Incremental upkeep of the movies table as record and catalog batches arrive.

State kept under one folder (in the shared checkpoint folder by default):

* ``firsts/batch_id=N`` -- first record per film id (and group size) over all
  records received up to batch N. First-per-key is associative, so batch N's
  table is batch N-1's merged with batch N's eligible records; earlier raw
  records are never re-read.
* ``catalog/batch_id=N`` -- the clean catalog rows of batch N.
* ``movies`` -- the published table (atomic pointer switch per batch).
* ``_BATCH`` -- the last batch applied; applying it again is a no-op, and a
  batch interrupted before this marker moves is simply applied again.

Per batch only the film ids touched by the batch (its records' and catalog
rows' ids) are reconciled again; rows of other films are carried over from
the previous version. When the batch flips the sparse-field decision, every
film is reconciled again, since the rule applies to all rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.relational import keep_first
from marquee.plans import films
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.sinks import _read_text, _write_text, publish_table, read_published
from marquee.streaming.arrivals import arrived

FIRSTS_SCHEMA = "imdb_id STRING, rec_ord BIGINT, payload STRING, group_size BIGINT"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def last_batch(spark: SparkSession, state: str) -> int:
    """Id of the last batch applied under ``state``, or -1."""
    text = _read_text(spark, f"{state}/_BATCH")
    return -1 if not text else int(text)


def _firsts(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    path = f"{state}/firsts/batch_id={batch_id}"
    return spark.read.schema(FIRSTS_SCHEMA).parquet(path) if _exists(spark, path) else None


def _catalog_so_far(spark: SparkSession, state: str, upto: int) -> DataFrame:
    path = f"{state}/catalog"
    schema = films.clean_catalog_rows(
        spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in _catalog_cols()))).schema
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    from pyspark.sql.types import LongType

    df = spark.read.schema(schema.add("batch_id", LongType())).parquet(path)
    return df.where(F.col("batch_id") <= upto).drop("batch_id")


def _catalog_cols():
    from marquee.fields import CATALOG_COLUMNS

    return CATALOG_COLUMNS


def _key_in(df: DataFrame, keys: DataFrame, has_null_key: bool, negate: bool) -> DataFrame:
    """Rows of ``df`` whose imdb_id is (or with ``negate`` is not) among ``keys``,
    NULL matching NULL."""
    how = "left_anti" if negate else "left_semi"
    non_null = df.where(F.col("imdb_id").isNotNull()).join(keys, "imdb_id", how)
    nulls = df.where(F.col("imdb_id").isNull())
    if has_null_key != negate:
        return non_null.unionByName(nulls)
    return non_null


def apply_batch(spark: SparkSession, state: str, batch_id: int,
                records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge one batch of raw records (``rec_ord, payload``) and raw catalog
    rows (all text) into the movies table under ``state``; returns the table.

    Batch ids must increase by one; a batch at or below the last applied one
    changes nothing.
    """
    done = last_batch(spark, state)
    if batch_id <= done:
        return read_published(spark, state, "movies")
    if batch_id != done + 1:
        raise ValueError(f"batch {batch_id} arrives after batch {done}")

    # Catalog rows of this batch, cleaned.
    clean_batch = films.clean_catalog_rows(catalog)
    clean_batch.write.mode("overwrite").parquet(f"{state}/catalog/batch_id={batch_id}")
    clean_batch = spark.read.parquet(f"{state}/catalog/batch_id={batch_id}")

    # First record per film id so far.
    eligible = films.eligible_records(records).select("imdb_id", "rec_ord", "payload")
    incoming = eligible.withColumn("group_size", F.lit(1).cast("bigint"))
    prev = _firsts(spark, state, done)
    merged_in = incoming if prev is None else prev.unionByName(incoming)
    firsts = keep_first(merged_in.withColumnRenamed("group_size", "_n"), "imdb_id", "rec_ord")
    sizes = merged_in.groupBy("imdb_id").agg(F.sum("group_size").cast("bigint").alias("group_size"))
    firsts = firsts.join(sizes, firsts["imdb_id"].eqNullSafe(sizes["imdb_id"])).select(
        firsts["imdb_id"], "rec_ord", "payload", "group_size")
    firsts.write.mode("overwrite").parquet(f"{state}/firsts/batch_id={batch_id}")
    firsts = _firsts(spark, state, batch_id)

    parsed_firsts = films.eligible_records(firsts.select("rec_ord", "payload"))
    parsed_firsts = parsed_firsts.select("imdb_id", "rec_ord", "payload", "rec")
    sparse = films.sparse_fields(parsed_firsts)
    prev_sparse = None
    if prev is not None:
        prev_parsed = films.eligible_records(prev.select("rec_ord", "payload"))
        prev_sparse = films.sparse_fields(prev_parsed.select("imdb_id", "rec_ord", "payload", "rec"))

    catalog_all = _catalog_so_far(spark, state, batch_id)
    if prev is None or sparse != prev_sparse:
        typed = films.typed_records(parsed_firsts, sparse)
        movies = films.reconcile(typed, catalog_all)
    else:
        touched = (eligible.select("imdb_id")
                   .unionByName(clean_batch.select("imdb_id")))
        has_null = touched.where(F.col("imdb_id").isNull()).limit(1).count() > 0
        keys = touched.where(F.col("imdb_id").isNotNull()).distinct()
        typed = films.typed_records(_key_in(parsed_firsts, keys, has_null, False), sparse)
        fresh = films.reconcile(typed, _key_in(catalog_all, keys, has_null, False))
        carried = _key_in(read_published(spark, state, "movies"), keys, has_null, True)
        movies = carried.unionByName(fresh)
    publish_table(movies, state, "movies")
    _write_text(spark, f"{state}/_BATCH", f"{batch_id}\n")
    return read_published(spark, state, "movies")


def _rows_of(spark: SparkSession, files: list[str], table: DataFrame) -> DataFrame:
    """The rows of ``table`` that lie in ``files``."""
    return spark.read.schema(table.schema).parquet(*files) if files else table.limit(0)


def upsert_movies_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the movies table kept for ``base_dir`` up to date with its raw tables.

    Files that came in since the last run are merged as one batch; without new
    files nothing changes. A replaced file makes the table start over.
    """
    sources = [f"{base_dir.rstrip('/')}/{name}.parquet" for name in ("film_records", "film_catalog")]
    state, batches = arrived(spark, "movies_incremental", sources)
    records, catalog = read_records(spark, base_dir), read_catalog(spark, base_dir)
    done = last_batch(spark, state)
    for batch, files in sorted(batches.items()):
        if batch > done:
            own = {name: [f for f in files if f"/{name}.parquet" in f] for name in ("film_records", "film_catalog")}
            apply_batch(spark, state, batch, _rows_of(spark, own["film_records"], records),
                        _rows_of(spark, own["film_catalog"], catalog))
    return read_published(spark, state, "movies")
