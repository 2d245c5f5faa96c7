"""Readers for the original file formats give the same rows as the stored
tables: JSON Lines and JSON-array records, headed CSV catalog and ratings."""

import csv
import json
import os

import pyarrow.parquet as pq

from marquee.fields import CATALOG_COLUMNS
from marquee.sources.raw import (
    read_catalog,
    read_catalog_csv,
    read_ratings,
    read_ratings_csv,
    read_records,
    read_records_json_array,
    read_records_json_lines,
)


def test_json_lines_records_keep_order(spark, base_dir, scratch):
    rows = sorted(pq.read_table(f"{base_dir}/film_records.parquet").to_pylist(),
                  key=lambda r: r["rec_ord"])
    path = os.path.join(scratch, "records.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(json.loads(r["payload"]), ensure_ascii=False) + "\n")
    got = read_records_json_lines(spark, path).orderBy("rec_ord").collect()
    assert [json.loads(g["payload"]) for g in got] == [json.loads(r["payload"]) for r in rows]


def test_json_array_records(spark, base_dir, scratch):
    rows = sorted(pq.read_table(f"{base_dir}/film_records.parquet").to_pylist(),
                  key=lambda r: r["rec_ord"])
    objs = [json.loads(r["payload"]) for r in rows]
    half = len(objs) // 2
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    for name, part in [("a.json", objs[:half]), ("b.json", objs[half:])]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(part, fh, ensure_ascii=False, indent=1)
    got = read_records_json_array(spark, folder).orderBy("rec_ord").collect()
    assert [json.loads(g["payload"]) for g in got] == objs


def test_catalog_csv_round_trip(spark, base_dir, scratch):
    rows = read_catalog(spark, base_dir).collect()
    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(CATALOG_COLUMNS)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in CATALOG_COLUMNS])
    got = read_catalog_csv(spark, path).collect()
    # Empty cells read back as NULL, as in the stored table.
    want = sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_ratings_csv(spark, base_dir, scratch):
    rows = read_ratings(spark, base_dir).collect()
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["userId", "movieId", "rating", "timestamp"])
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    got = read_ratings_csv(spark, path).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, rows))


def test_records_table_reader(spark, base_dir):
    assert read_records(spark, base_dir).columns == ["rec_ord", "payload"]
