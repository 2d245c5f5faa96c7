"""Operators on small hand-built rows, including odd ones (JSON nulls,
repeated keys, NULL ids, payloads that are not objects). The records are made
up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators.records import (
    explode_keys,
    film_records,
    fold_alt_titles,
    parse_records,
    synonym_long,
    with_film_id,
)
from marquee.operators.relational import fill_zero_from, join_null_safe, keep_first, not_true
from marquee.plans import films

RECORDS = [
    (1, '{"Director": null, "imdb_link": "https://x.example/title/tt0000001/"}'),
    (2, '{"Directed by": "A", "imdb_link": "x", "No. of episodes": null}'),
    (3, '{"Directed by": "A", "Director": "B", "imdb_link": "https://x.example/title/tt12345678/"}'),
    (4, '[1, 2]'),
    (5, 'not json'),
    (6, '{"Director": "C", "imdb_link": "https://x.example/title/tt0000001/", "Screenplay by": "A", "Story by": "B"}'),
    (7, '{"Director": "D", "imdb_link": null}'),
    (8, '{"Director": "E", "imdb_link": "no id here"}'),
    (9, '{"Director": "F", "Directed by": null, "imdb_link": 42, "Hangul": "x", "Arabic": null, "French": ["a", "b"]}'),
]


def _recs(spark):
    return parse_records(spark.createDataFrame(RECORDS, "rec_ord BIGINT, payload STRING"))


def test_filter_presence_not_value(spark):
    kept = sorted(r[0] for r in film_records(_recs(spark)).collect())
    assert kept == [1, 3, 6, 7, 8, 9]


def test_film_id(spark):
    ids = {r[0]: r[1] for r in with_film_id(_recs(spark)).select("rec_ord", "imdb_id").collect()}
    assert ids[1] == "tt0000001" and ids[3] == "tt1234567"
    assert ids[7] is None and ids[8] is None and ids[9] is None and ids[4] is None


def test_keep_first_null_group(spark):
    raw = spark.createDataFrame(RECORDS, "rec_ord BIGINT, payload STRING")
    first = {r[0]: (r[1], r[2]) for r in films.first_per_film(raw)
             .select("imdb_id", "rec_ord", "group_size").collect()}
    assert first == {"tt0000001": (1, 2), "tt1234567": (3, 1), None: (7, 3)}


def test_synonym_precedence_and_json_null(spark):
    rows = {(r[0], r[1]): (r[2], r[3]) for r in synonym_long(_recs(spark)).collect()}
    assert rows[(6, "Writer(s)")] == ("Story by", "B")
    assert rows[(9, "Director")] == ("Directed by", None)
    assert rows[(3, "Director")] == ("Directed by", "A")
    assert (1, "Writer(s)") not in rows


def test_fold_alt_titles_absent_not_empty(spark):
    rows = {r[0]: (dict(r[1]), r[2]) for r in fold_alt_titles(_recs(spark)).collect()}
    assert rows == {9: ({"Hangul": "x", "Arabic": None, "French": '["a","b"]'}, 3)}


def test_long_form_kinds(spark):
    rows = {(r[0], r[1]): (r[2], r[3], r[4]) for r in explode_keys(
        _recs(spark).where(F.col("rec").isNotNull())).collect()}
    assert rows[(9, "imdb_link")] == (2, "number", "42")
    assert rows[(9, "Directed by")] == (1, "null", None)
    assert rows[(9, "French")] == (5, "list", '["a","b"]')


def test_join_null_safe_pairs_nulls(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k STRING, x INT")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 12), (None, 13), ("b", 14)],
                                  "k STRING, y INT")
    got = sorted((tuple(r) for r in join_null_safe(left, right, "k").collect()), key=repr)
    assert got == sorted([("a", 1, 10), ("a", 1, 11), (None, 2, 12), (None, 2, 13)], key=repr)
    anti = join_null_safe(right, left.select("k"), "k", "left_anti").collect()
    assert [tuple(r) for r in anti] == [("b", 14)]


def test_fill_zero_and_three_valued_filters(spark):
    df = spark.createDataFrame([(0.0, 5.0), (7.0, 5.0), (None, 5.0), (0.0, None)], "c DOUBLE, r DOUBLE")
    got = [r[0] for r in df.select(fill_zero_from(F.col("c"), F.col("r"))).collect()]
    assert got == [5.0, 7.0, None, None]
    pairs = spark.createDataFrame([
        (dt.date(1996, 1, 2), dt.date(1964, 12, 31)), (dt.date(1996, 1, 1), dt.date(1964, 12, 31)),
        (dt.date(1996, 1, 2), dt.date(1965, 1, 1)), (None, dt.date(1964, 12, 31)),
        (dt.date(1996, 1, 2), None)], "release_date_wiki DATE, release_date_kaggle DATE")
    assert films.plausible_pairs(pairs).count() == 4
    cat = spark.createDataFrame([("False",), ("True",), ("junk",), (None,)], "adult STRING")
    assert [r[0] for r in films.adult_domain_rejects(cat).collect()] == ["junk", None]
    assert [r[0] for r in cat.where(not_true(F.col("adult") == "True")).collect()] == [
        "False", "junk", None]


def test_keep_first_generic(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), (None, 2, "b"), (None, 5, "e")],
                               "key STRING, ord INT, v STRING")
    got = sorted((tuple(r) for r in keep_first(df, "key", "ord", "n").collect()),
                 key=lambda r: (r[0] is None, r))
    assert got == [("k", 1, "a", 2), (None, 2, "b", 2)]


def test_components_long_chain_and_groups(spark):
    from marquee.operators.graph import connected_components

    n = 300
    # A chain of groups {i, i+1} (diameter n) and a few overlapping triples.
    rows = [(i, i) for i in range(n)] + [(i + 1, i) for i in range(n)]
    rows += [(1000, 5000), (1001, 5000), (1002, 5000), (1002, 5001), (1003, 5001), (2000, 5002)]
    inc = spark.createDataFrame(rows, "node LONG, group LONG")
    nodes = inc.select("node").union(spark.createDataFrame([(7000,)], "node LONG"))
    got = {r[0]: r[1] for r in connected_components(inc, nodes).collect()}
    assert all(got[i] == 0 for i in range(n + 1))
    assert [got[k] for k in (1000, 1001, 1002, 1003)] == [1000] * 4
    assert got[2000] == 2000 and got[7000] == 7000
