"""Streaming and incremental jobs: results after several arrivals and a
restart equal the batch jobs over everything, with nothing counted twice."""

import glob
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.fields import STAR_COLUMNS
from marquee.plans import films, jobs, ratings
from marquee.sources.raw import read_catalog, read_records
from marquee.streaming.incremental import apply_batch, upsert_movies_incremental
from marquee.streaming.ratings import (run_daily_rating_counts, run_rating_histogram,
                                       stream_daily_rating_counts)
from marquee.streaming.records import run_record_dedup


def _split(src, dest, parts):
    """Write the rows of ``src`` into ``parts`` files under ``dest`` (in
    order, so the last files hold the latest arrivals)."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r[:key]))


def test_rating_histogram_stream(spark, base_dir, scratch):
    src = os.path.join(scratch, "in")
    parts = _split(f"{base_dir}/film_ratings.parquet", os.path.join(scratch, "all"), 4)
    os.makedirs(src)
    state = os.path.join(scratch, "state")
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    run_rating_histogram(spark, src, state, files_per_batch=1)
    for p in parts[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    got = run_rating_histogram(spark, src, state, files_per_batch=1)
    again = run_rating_histogram(spark, src, state, files_per_batch=1)
    want = ratings.rating_histogram(spark, base_dir).select(
        "movieId", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STAR_COLUMNS])
    assert _rows(got, 1) == _rows(want, 1)
    assert _rows(again, 1) == _rows(want, 1)


def test_daily_counts_stream(spark, base_dir, scratch):
    src = os.path.join(scratch, "in")
    parts = _split(f"{base_dir}/film_ratings.parquet", os.path.join(scratch, "all"), 3)
    os.makedirs(src)
    state = os.path.join(scratch, "state")
    os.link(parts[0], os.path.join(src, "a.parquet"))
    run_daily_rating_counts(spark, src, state)
    os.link(parts[1], os.path.join(src, "b.parquet"))
    os.link(parts[2], os.path.join(src, "c.parquet"))
    got = run_daily_rating_counts(spark, src, state, files_per_batch=1)
    r = spark.read.parquet(f"{base_dir}/film_ratings.parquet")
    day = F.to_date(F.timestamp_add("SECOND", F.col("timestamp"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    want = r.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("votes"),
        F.count_distinct("userId").alias("users"), F.avg("rating").alias("mean_rating"))

    def norm(df):
        return sorted((d, a, b, c, None if m is None else round(m, 9)) for d, a, b, c, m in df.collect())

    assert norm(got) == norm(want)


def test_record_dedup_stream_any_order(spark, base_dir, scratch):
    src = os.path.join(scratch, "in")
    parts = _split(f"{base_dir}/film_records.parquet", os.path.join(scratch, "all"), 3)
    os.makedirs(src)
    state = os.path.join(scratch, "state")
    # Later records arrive first.
    os.link(parts[2], os.path.join(src, "a.parquet"))
    run_record_dedup(spark, src, state)
    os.link(parts[0], os.path.join(src, "b.parquet"))
    os.link(parts[1], os.path.join(src, "c.parquet"))
    got = run_record_dedup(spark, src, state, files_per_batch=1)
    want = jobs.dedup_film_records(spark, base_dir)
    assert _rows(got, 1) == _rows(want, 1)


def test_incremental_movies(spark, base_dir, scratch):
    records = read_records(spark, base_dir)
    catalog = read_catalog(spark, base_dir)
    n = records.count()
    # Three record batches by file order, catalog in two halves by row hash;
    # together they are the whole tables.
    cut1, cut2 = n // 3, 2 * n // 3
    ordered = records.withColumn("_i", F.row_number().over(Window.orderBy("rec_ord")))
    rb = [ordered.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i")
          for lo, hi in [(0, cut1), (cut1, cut2), (cut2, n)]]
    half = F.abs(F.xxhash64(*catalog.columns)) % 2
    cb = [catalog.where(half == 0), catalog.where(half == 1), catalog.limit(0)]
    state = os.path.join(scratch, "state")
    for i in range(3):
        out = apply_batch(spark, state, i, rb[i], cb[i])
    again = apply_batch(spark, state, 2, rb[2], cb[2])
    want = jobs.reconcile_movies(spark, base_dir)

    def key(df):
        return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()),
                      key=repr)

    assert key(out) == key(want)
    assert key(again) == key(want)
    assert films.MOVIES_COLUMNS == out.columns


def test_registered_stream_jobs_rerun_without_double_counting(spark, base_dir):
    from marquee.streaming.ratings import stream_rating_histogram
    from marquee.streaming.records import stream_record_dedup

    want = jobs.dedup_film_records(spark, base_dir)
    assert _rows(stream_record_dedup(spark, base_dir), 1) == _rows(want, 1)
    assert _rows(stream_record_dedup(spark, base_dir), 1) == _rows(want, 1)
    hist = ratings.rating_histogram(spark, base_dir).select(
        "movieId", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STAR_COLUMNS])
    assert _rows(stream_rating_histogram(spark, base_dir), 1) == _rows(hist, 1)
    assert _rows(stream_rating_histogram(spark, base_dir), 1) == _rows(hist, 1)


def test_stream_tables_read_from_snapshots(spark, base_dir, scratch, monkeypatch):
    from marquee.streaming import sink

    monkeypatch.setattr(sink, "SNAPSHOT_EVERY", 2)
    src = os.path.join(scratch, "in")
    parts = _split(f"{base_dir}/film_ratings.parquet", os.path.join(scratch, "all"), 5)
    os.makedirs(src)
    for p in parts:
        os.link(p, os.path.join(src, os.path.basename(p)))
    state = os.path.join(scratch, "state")
    got = run_rating_histogram(spark, src, state, files_per_batch=1)
    assert sorted(os.listdir(os.path.join(state, "table_snapshots"))) == ["upto=2", "upto=4"]
    want = ratings.rating_histogram(spark, base_dir).select(
        "movieId", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STAR_COLUMNS])
    assert _rows(got, 1) == _rows(want, 1)
    daily_state = os.path.join(scratch, "daily")
    daily = run_daily_rating_counts(spark, src, daily_state, files_per_batch=1)
    r = spark.read.parquet(f"{base_dir}/film_ratings.parquet")
    day = F.to_date(F.timestamp_add("SECOND", F.col("timestamp"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    expect = r.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("votes"),
        F.count_distinct("userId").alias("users"))
    assert sorted(tuple(x[:4]) for x in daily.collect()) == sorted(tuple(x) for x in expect.collect())


def _texts(df):
    return sorted(map(str, df.collect()))


def test_registered_jobs_follow_new_and_replaced_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name in ("film_records", "film_catalog", "film_ratings"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    half = f"{scratch}/half"
    parts = {name: sorted(glob.glob(f"{scratch}/{name}.parquet/part-*.parquet"))
             for name in ("film_records", "film_catalog", "film_ratings")}
    for name in parts:
        os.makedirs(f"{half}/{name}.parquet")

    def put(which, at):
        for name, files in parts.items():
            shutil.copy(files[which], f"{half}/{name}.parquet/{at}.parquet")

    for which, at in ((0, "a"), (1, "b"), (1, "b"), (2, "a")):  # first, new, touched, replaced
        put(which, at)
        movies = _texts(upsert_movies_incremental(spark, half))
        assert movies == _texts(jobs.reconcile_movies(spark, half))
        assert movies == _texts(upsert_movies_incremental(spark, half))
        counts = stream_daily_rating_counts(spark, half).agg(F.sum("rows")).first()[0]
        assert counts == spark.read.parquet(f"{half}/film_ratings.parquet").count()
