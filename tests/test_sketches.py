"""Approximate rating jobs stay within their stated error bounds."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from marquee.plans import ratings


def _ratings(base_dir):
    return pq.read_table(f"{base_dir}/film_ratings.parquet").to_pylist()


def test_distinct_raters_within_five_percent(spark, base_dir):
    users = defaultdict(set)
    votes = Counter()
    for r in _ratings(base_dir):
        if r["movieId"] is not None and r["userId"] is not None and r["rating"] is not None:
            users[r["movieId"]].add(r["userId"])
            votes[r["movieId"]] += 1
    got = {r[0]: (r[1], r[2]) for r in ratings.approx_distinct_raters_per_film(spark, base_dir).collect()}
    assert set(got) == set(users)
    for m, (est, v) in got.items():
        assert v == votes[m]
        assert abs(est - len(users[m])) <= 0.05 * len(users[m])


def test_median_rank_error(spark, base_dir):
    values = defaultdict(list)
    for r in _ratings(base_dir):
        if r["movieId"] is not None and r["rating"] is not None:
            values[r["movieId"]].append(r["rating"])
    got = {r[0]: (r[1], r[2]) for r in ratings.approx_rating_median_per_film(spark, base_dir).collect()}
    assert set(got) == set(values)
    for m, (n, med) in got.items():
        vs = values[m]
        assert n == len(vs) and med in vs
        assert sum(1 for v in vs if v <= med) >= 0.49 * n
        assert sum(1 for v in vs if v >= med) >= 0.49 * n


def test_most_rated_share_bounds(spark, base_dir):
    counts = Counter(r["movieId"] for r in _ratings(base_dir) if r["movieId"] is not None)
    n = sum(counts.values())
    got = {r[0]: (r[1], r[2]) for r in ratings.approx_most_rated_films(spark, base_dir).collect()}
    for m, c in counts.items():
        if c > 0.001 * n:
            assert m in got
        if c < 0.0005 * n:
            assert m not in got
    for m, (est, share) in got.items():
        assert abs(est - counts[m]) <= 0.0001 * n
        assert abs(share - est / n) < 1e-12
