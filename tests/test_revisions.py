"""Differences between versions of a table, against an exact comparison of all rows."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from marquee.operators.versions import version_differences
from marquee.plans.revisions import movies_version_diff


def expected(old, new, columns, n_keys):
    found = {}
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (old, new)):
        for row in rows:
            side[tuple(row[:n_keys])][tuple(map(repr, row))] += 1
    for key in sides[0].keys() | sides[1].keys():
        a, b = (side[key] for side in sides)
        if a != b:
            change = "added" if not a else "removed" if not b else "changed"
            names = [c for i, c in enumerate(columns)
                     if Counter(r[i] for r in a.elements()) != Counter(r[i] for r in b.elements())] if change == "changed" else []
            found[key] = (change, a.total(), b.total(), names)
    return found


@pytest.mark.parametrize("buckets", [1, 1 << 16])
def test_differences_are_exact_and_symmetric(spark, buckets):
    rng = random.Random(4)

    def row():
        return (rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None]), rng.choice([None, 1, 2]), rng.choice([None, ["x", "y"], ["y", "x"], [None]]))

    old = [row() for _ in range(60)] + [(9, None, None, None)] * 2 + [(8, "a", 1, None), (8, "b", 2, None), (7, "a", None, 3 * ["x"])]
    new = rng.sample(old[:60], 50) + [row() for _ in range(8)] + [(9, None, None, None)] + [(8, "b", 1, None), (8, "a", 2, None), old[-1]]
    schema = "k int, a string, b int, c array<string>"
    tables = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    for x, y, a, b in ((old, new, *tables), (new, old, *reversed(tables))):
        found = version_differences(a, b, ["k"], buckets).collect()
        assert {(r["k"],): tuple(r)[1:] for r in found} == expected(x, y, ["k", "a", "b", "c"], 1)
    assert version_differences(tables[0], tables[0], ["k"], buckets).count() == 0


def test_movies_of_first_and_latest_scrapes(spark, base_dir):
    records = [(r["rec_ord"], r["payload"]) for r in pq.read_table(f"{base_dir}/film_records.parquet").to_pylist()]
    catalog = pq.read_table(f"{base_dir}/film_catalog.parquet").to_pylist()
    old, new = (brute.reconcile(rows, catalog) for rows in (records, [(-n, payload) for n, payload in records]))
    columns = list(old[0])
    want = expected([list(r.values()) for r in old], [list(r.values()) for r in new], columns, 2)
    found = movies_version_diff(spark, base_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want and len(found) == len(want)
