"""Learned reliability of sources, on conflicts made up for these tests and on the film tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.truth import agreement, believed, source_reliability
from marquee.plans.trust import FIGURES, SOURCES, trusted_figures
from marquee.sources import read_published
from marquee.sources.storage import output_root


def test_planted_reliabilities_are_found():
    rng = np.random.default_rng(1)
    planted = np.array([0.95, 0.6, 0.8, 0.9])
    right = rng.random((20_000, 4)) < planted
    values = np.where(right, 0, rng.integers(1, 21, right.shape))
    missing = rng.random(right.shape) < 0.3
    rows = [[-1 if m else next(j for j in range(4) if v[j] == v[i] and not gone[j]) for i, m in enumerate(gone)]
            for v, gone in zip(values.tolist(), missing.tolist())]
    counts = Counter(map(tuple, rows))
    patterns, n = np.array(list(counts)), np.array(list(counts.values()), float)
    found = source_reliability(patterns, n)
    assert found == pytest.approx(planted, abs=0.03)
    assert source_reliability(patterns, n, rounds=5000) == pytest.approx(found, abs=1e-4)
    assert believed(np.array([0, 1, 1, -1]), np.array([0.99, 0.6, 0.6, 0.9]))[0] == 0
    assert believed(np.array([0, 1, 1, 1]), found)[0] == 1


def test_rounded_values_agree(spark):
    rows = spark.createDataFrame([([1.0, None, 100.0, 100.5],), ([None, 2.0, 1.0, 2.0],)], "v array<double>")
    assert [r[0] for r in rows.select(agreement(F.col("v"), 0.01)).collect()] == [[0, -1, 2, 2], [-1, 1, 2, 1]]


def test_believed_figures_are_stated_by_their_sources(spark, base_dir):
    rows = trusted_figures(spark, base_dir).collect()
    assert len({(r["imdb_id"], r["figure"]) for r in rows}) == len(rows) > 100
    assert {r["figure"] for r in rows} == set(FIGURES)
    assert all(r["value"] > 0 and r["sources"] and set(r["sources"]) <= set(SOURCES) and 0 < r["probability"] <= 1 for r in rows)
    learned = read_published(spark, output_root(spark), "source_reliability").collect()
    assert len(learned) == len(FIGURES) * len(SOURCES) and all(0 < r["reliability"] < 1 for r in learned)
