"""Ratings over time and across kinds of films, against plain Python."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute import clean_catalog, literal_names
from marquee.operators.history import totals_before
from marquee.plans import trends
from marquee.streaming.sittings import current_sittings, run_rating_sittings



def test_totals_before_look_up_another_table(spark):
    rng = random.Random(2)
    events = [(rng.choice("aaaab"), rng.randint(-40, 40), rng.choice([None, 1.0, 2.5, 4.0]), i) for i in range(300)]
    found = totals_before(spark.createDataFrame(events, "k string, t bigint, x double, n int"), "k", "t", "x", slice_length=7)
    assert found.columns == ["k", "t", "x", "n", "count_before", "sum_before"]
    for k, t, x, i, n, total in found.collect():
        earlier = [e[2] for e in events if e[0] == k and e[1] < t and e[2] is not None]
        assert (x, n, total) == (events[i][2], len(earlier), sum(earlier))
    assert found.count() == len(events)


def expected_cube(catalog, ratings):
    kinds = defaultdict(lambda: (set(), set(), set()))
    for row in clean_catalog(catalog):
        if row["kaggle_id"] is not None:
            genres, decades, languages = kinds[row["kaggle_id"]]
            genres.update(literal_names(row["genres"]) or [])
            decades.update([row["release_date"].year // 10 * 10] if row["release_date"] else [])
            languages.update([row["original_language"]] if row["original_language"] is not None else [])
    cells = defaultdict(lambda: [0, 0.0, set()])
    for r in ratings:
        if r["movieId"] in kinds and r["rating"] is not None:
            sides = [[(False, None)] + [(True, v) for v in values or [None]] for values in kinds[r["movieId"]]]
            for a in sides[0]:
                for b in sides[1]:
                    for c in sides[2]:
                        cell = cells[a[0], b[0], c[0], a[1], b[1], c[1]]
                        cell[0] += 1
                        cell[1] += r["rating"]
                        cell[2].add(r["userId"])
    return {k: (n, stars / n, len(users - {None})) for k, (n, stars, users) in cells.items()}


def test_rating_cube_counts_each_film_once_per_row(spark, base_dir):
    catalog, ratings = (pq.read_table(f"{base_dir}/{t}.parquet").to_pylist() for t in ("film_catalog", "film_ratings"))
    expected = expected_cube(catalog, ratings)
    rows = trends.rating_cube(spark, base_dir).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(expected)
    assert len({k[:3] for k in found}) == 8
    for key, (votes, mean, raters) in found.items():
        n, stars, users = expected[key]
        assert votes == n and mean == pytest.approx(stars)
        assert raters == users if users <= 10 else abs(raters - users) <= 0.05 * users


def test_late_ratings_lengthen_and_join_sittings(spark, scratch):
    folder = os.path.join(scratch, "in")

    def arrive(name, *rows):
        spark.createDataFrame([(1, film, 3.0, 60 * minute) for film, minute in rows],
                              "userId bigint, movieId bigint, rating double, timestamp bigint").coalesce(1).write.parquet(
            os.path.join(folder, name))

    def sittings(found):
        return sorted((r["started"].minute + 60 * r["started"].hour, r["ended"].minute + 60 * r["ended"].hour,
                       r["ratings"], r["films"]) for r in found.collect())

    state = os.path.join(scratch, "state")
    source = os.path.join(folder, "*")
    arrive("a", (7, 0), (8, 20), (9, 50), (None, 100))
    assert sittings(run_rating_sittings(spark, source, state)) == [(0, 20, 2, 2), (50, 50, 1, 1), (100, 100, 1, 0)]
    arrive("b", (8, 25), (8, 25), (5, 79))
    joined = [(0, 79 + 21, 7, 4)]
    assert sittings(run_rating_sittings(spark, source, state)) == joined
    assert sittings(run_rating_sittings(spark, source, state)) == joined == sittings(current_sittings(spark, state))


def test_sittings_don_t_depend_on_batches(spark, base_dir, scratch):
    log = spark.read.parquet(f"{base_dir}/club_ratings.parquet")
    log.repartition(4, "movieId").write.parquet(os.path.join(scratch, "in"))
    parts = run_rating_sittings(spark, os.path.join(scratch, "in"), os.path.join(scratch, "parts"), files_per_batch=1)
    whole = run_rating_sittings(spark, f"{base_dir}/club_ratings.parquet", os.path.join(scratch, "whole"))
    assert sorted(parts.collect()) == sorted(whole.collect())
    assert sum(r["ratings"] for r in whole.collect()) == log.where("userId is not null").count()
