"""One row per film, similar films and keyword search, on small made-up rows and whole tables."""

from collections import defaultdict

import pytest

from marquee.plans import search
from marquee.plans.graphs import catalog_duplicate_clusters
from marquee.plans.jobs import reconcile_movies
from marquee.plans.uniques import ZERO_IS_UNKNOWN, one_row_per_film, unique_movies


def test_unique_movies_hold_every_row_once(spark, base_dir):
    cluster = {r["kaggle_id"]: r["cluster_id"] for r in catalog_duplicate_clusters(spark, base_dir).collect()}
    films = defaultdict(list)
    for r in reconcile_movies(spark, base_dir).where("kaggle_id is not null").collect():
        films[cluster.get(r["kaggle_id"], r["kaggle_id"])].append(r)
    found = {r["kaggle_id"]: r for r in unique_movies(spark, base_dir).collect()}
    assert len(found) == len(films)
    for rows in films.values():
        ids = sorted({r["kaggle_id"] for r in rows})
        film = found[ids[0]]
        assert (film["kaggle_ids"], film["rows"]) == (ids, len(rows))
        for name in rows[0].asDict():
            values = [r[name] for r in rows if r[name] is not None]
            if name in ZERO_IS_UNKNOWN:
                values = [v for v in values if v] or values
            assert film[name] in (values or [None])


def test_listings_of_one_film_complete_each_other(spark):
    rows = [(7, "Rain", 0.0, ["A"], 5, 1.0, "x"), (7, "Rain", 90.0, None, 5, 1.0, "y"), (3, "Rain!", 95.0, ["B"], 2, 1.0, "x"),
            (3, "Rain!", 95.0, ["B"], 2, 1.0, "x"), (4, None, None, None, None, None, None), (None, "Lost", 1.0, None, 1, 1.0, "z")]
    movies = spark.createDataFrame(rows, "kaggle_id bigint, title string, runtime double, director array<string>, "
                                         "vote_count bigint, popularity double, wikipedia_url string")
    clusters = spark.createDataFrame([(1, 1), (3, 1), (7, 1)], "kaggle_id bigint, cluster_id bigint")
    for order in ("title", "runtime"):
        found = one_row_per_film(movies.orderBy(order), clusters).orderBy("kaggle_id").collect()
        assert [tuple(r) for r in found] == [(3, "Rain", 90.0, ["A"], 5, 1.0, "y", [3, 7], 4),
                                             (4, None, None, None, None, None, None, [4], 1)]


def test_search_finds_words_in_any_case_and_form(spark):
    texts = [(1, "The Café"), (1, "The Café"), (2, "the THE café at night"), (3, "Nothing, really"), (4, None), (5, "..."), (None, "café")]
    index = search.word_weights(spark.createDataFrame(texts, "kaggle_id bigint, text string"))
    assert {(r["term"], r["kaggle_id"]): r["occurrences"] for r in index.collect()} == {
        ("the", 1): 1, ("café", 1): 1, ("the", 2): 2, ("café", 2): 1, ("at", 2): 1, ("night", 2): 1, ("nothing", 3): 1, ("really", 3): 1}
    assert [r["kaggle_id"] for r in search.best_matches(index, "CAFÉ night!").collect()] == [2, 1]
    assert search.best_matches(index, "?").count() == 0
