"""Readers and parsers on small damaged inputs, made up for these tests."""

from pyspark.sql import functions as F

from marquee.functions.variant import parse_object
from marquee.plans.films import INTEGER_TEXT
from marquee.sources import raw


def test_only_whole_json_objects_are_records(spark):
    bad = ["{'a':'b'}", '{"a":1} trailing', '{"a":NaN}', "[1]", '{"a":1},{"b":2}', "x", ""]
    rows = spark.createDataFrame([(p,) for p in bad], "p string").select(parse_object(F.col("p")).alias("r"))
    assert rows.where("r is not null").count() == 0


def test_last_value_of_a_repeated_key_counts(spark):
    rows = spark.createDataFrame([('{"a":1,"b":"x","a":2}',)], "p string").select(
        parse_object(F.col("p")).alias("r")).selectExpr("map_keys(r)", "cast(r['a'] as int)")
    assert tuple(rows.first()) == (["b", "a"], 2)


def test_number_text_ends_at_the_end(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(F.col("t").rlike(INTEGER_TEXT)).collect()
    assert [r[0] for r in rows] == [True, False]


def test_json_lines_keep_file_order_whatever_the_sizes(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"n":0}\n{"n":1}\n')
    (tmp_path / "b.jsonl").write_text("".join(f'{{"n":{i}}}\n' for i in range(2, 5000)))
    rows = raw.read_records_json_lines(spark, str(tmp_path)).orderBy("rec_ord").collect()
    assert [r["payload"] for r in rows] == [f'{{"n":{i}}}' for i in range(5000)]


def test_csv_columns_follow_the_header(spark, tmp_path):
    (tmp_path / "r.csv").write_text("timestamp,rating,movieId,userId\n9,4.5,2,1\n")
    assert tuple(raw.read_ratings_csv(spark, str(tmp_path)).first()) == (1, 2, 4.5, 9)
