"""Generic table operators on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import table
from marquee.operators.records import parse_records


def test_widen_and_drop_sparse(spark):
    # Made-up records: key b is present in 1 of 10 rows, c in 2 of 10.
    rows = [(i, '{"a": %d%s%s}' % (i, ', "b": 1' if i == 0 else "",
                                    ', "c": "x"' if i < 2 else "")) for i in range(10)]
    recs = parse_records(spark.createDataFrame(rows, "rec_ord BIGINT, payload STRING"))
    wide = table.widen_records(recs)
    assert wide.columns == ["rec_ord", "a", "b", "c"]
    flat = wide.select("rec_ord", *[F.to_json(c).alias(c) for c in ["a", "b", "c"]])
    kept = table.drop_sparse_columns(flat, 0.9, keep=["rec_ord"])
    assert kept.columns == ["rec_ord", "a", "c"]
    profile = table.null_profile(flat).first().asDict()
    assert profile == {"rows": 10, "rec_ord": 0, "a": 0, "b": 9, "c": 8}


def test_keep_flag_and_casts(spark):
    df = spark.createDataFrame(
        [("False", "12", "2001-02-03"), ("True", "1", "2001-02-03"), (None, "2", None),
         ("False", "x", "2001-02-30")], "adult STRING, n STRING, d STRING")
    kept = table.keep_flag(df, "adult", "False")
    assert kept.columns == ["n", "d"] and kept.count() == 2
    typed = table.cast_columns(kept, {"n": F.col("n").try_cast("bigint")})
    assert [r[0] for r in typed.collect()] == [12, None]
    with pytest.raises(ValueError):
        table.cast_columns(kept, {"n": F.col("n").try_cast("bigint")}, strict=True)
    dates = table.cast_dates(kept, "d")
    assert [r["d"] for r in dates.collect()] == [dt.date(2001, 2, 3), None]


def test_text_and_ids(spark):
    df = spark.createDataFrame([('["$1", "million"]', "see tt0123456789"), ('"x"', None)],
                               "j STRING, link STRING")
    df = df.withColumn("v", F.parse_json("j"))
    out = table.extract_id(table.flatten_text(df, ["v"]), "link", "id").collect()
    assert [(r["v"], r["id"]) for r in out] == [("$1 million", "tt0123456"), ("x", None)]
    derived = table.derive_where_present(df, "link", F.length("link"), "n").collect()
    assert [r["n"] for r in derived] == [16, None]


def test_counts_pivot_and_attach(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 0.5), (2, 10, 0.5), (None, 10, 1.0), (3, None, 0.5), (4, 11, None)],
        "userId BIGINT, movieId BIGINT, rating DOUBLE")
    long = table.count_by(ratings, ["movieId", "rating"], "userId", "votes")
    assert sorted(tuple(r) for r in long.collect()) == [(10, 0.5, 2), (10, 1.0, 0)]
    wide = table.pivot_counts(long, "movieId", "rating", [0.5, 1.0, 1.5], "votes", ["a", "b", "c"])
    assert [tuple(r) for r in wide.collect()] == [(10, 2, 0, None)]
    films = spark.createDataFrame([(10, "x"), (12, "y"), (None, "z")], "id BIGINT, t STRING")
    counts = table.prefix_columns(wide, ["a", "b", "c"], "r_")
    got = table.attach_histogram(films, counts, "id", "movieId", ["r_a", "r_b", "r_c"])
    assert got.columns == ["id", "t", "r_a", "r_b", "r_c"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
        [(10, "x", 2, 0, 0), (12, "y", 0, 0, 0), (None, "z", 0, 0, 0)], key=repr)


def test_epoch_to_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (86399,)], "t BIGINT")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in table.epoch_to_timestamp(df, "t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(1970, 1, 1, 0, 0, 0), dt.datetime(1970, 1, 1, 23, 59, 59)]
