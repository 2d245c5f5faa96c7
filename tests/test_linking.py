"""Links between film records and the catalog, found without film ids."""

import datetime
import json
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.operators.linkage import match_weights, rare_groups


def test_weights_are_learned_without_labels():
    rng = np.random.default_rng(1)
    true = [[0.05, 0.1, 0.85], [0.1, 0.9], [0.3, 0.7]]
    chance = [[0.8, 0.15, 0.05], [0.95, 0.05], [0.6, 0.4]]
    matches = rng.random(60_000) < 0.1
    columns = [np.where(matches, rng.choice(len(m), len(matches), p=m), rng.choice(len(u), len(matches), p=u))
               for m, u in zip(true, chance)]
    columns[2][rng.random(len(matches)) < 0.3] = -1
    counts = Counter(zip(*(c.tolist() for c in columns)))
    start, weights = match_weights(np.array(list(counts)), np.array(list(counts.values()), float))
    assert 1 / (1 + np.exp(-start)) == pytest.approx(0.1, abs=0.02)
    for found, m, u in zip(weights, true, chance):
        assert found == pytest.approx(np.log(np.array(m) / u), abs=0.35)


def test_names_with_one_changed_letter_share_a_rare_group(spark):
    rng = random.Random(2)
    names = list({" ".join("".join(rng.choice("abcdeimnost") for _ in range(rng.randint(3, 7))) for _ in range(3)) for _ in range(200)})
    twins = {n: n[:i] + "z" + n[i + 1:] for n in names for i in [rng.randrange(len(n))]}
    rows = spark.createDataFrame([(n,) for n in names + list(twins.values())] * 2 + [(None,)], "name string")
    groups = {r["name"]: set(r["groups"]) for r in rare_groups(rows, "name").collect()}
    assert len(groups) == len(set(names) | set(twins.values()))
    assert all(groups[a] & groups[b] for a, b in twins.items())


def without_link(payload, rng):
    """The record without its link and with one letter of its title replaced; made up for this test."""
    record = json.loads(payload)
    record.pop("imdb_link", None)
    title = record.get("title")
    at = [i for i, c in enumerate(title) if c.isalpha()] if isinstance(title, str) else []
    if at:
        i = rng.choice(at)
        record["title"] = title[:i] + rng.choice(string.ascii_uppercase.replace(title[i].upper(), "")) + title[i + 1:]
    return json.dumps(record)
