"""Probabilistic record linkage: blocking by rare character groups and learned match weights.

Two tables describe the same things without a shared key. Only pairs that share
a rare part of their names are compared. A compared pair becomes a pattern: per
field, how well its two values agree. Expectation maximisation learns from the
counts of the patterns alone, without labelled pairs, how often each agreement
occurs among true pairs and among chance pairs (Fellegi and Sunter). There are
few patterns however many pairs, so learning costs the same at any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters in a group, and how many of a name's rarest groups are compared.
#: One changed character touches three groups, so a fourth still meets.
GROUP = 3
RAREST = 4


def name_key(name: Column) -> Column:
    """A name in lower case, with single spaces between its words."""
    return F.lower(F.trim(F.regexp_replace(name, F.lit(r"(?U)\s+"), F.lit(" "))))


def rare_groups(names: DataFrame, name: str) -> DataFrame:
    """The rarest character groups of every different ``name``: ``name, groups``."""
    padded = F.concat(F.lit(" "), F.col(name), F.lit(" "))
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - GROUP + 1, F.lit(1))),
                        lambda i: F.substring(padded, i, GROUP))
    groups = names.select(name).where(F.col(name).isNotNull()).distinct().select(
        name, F.explode(F.array_distinct(parts)).alias("group"))
    counted = groups.join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")
    place = F.row_number().over(Window.partitionBy(name).orderBy("n", "group"))
    return (counted.withColumn("place", place).where(F.col("place") <= RAREST)
            .groupBy(name).agg(F.collect_list("group").alias("groups")))


def pattern_counts(pairs: DataFrame, fields: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different patterns of agreement, -1 where a value is missing, and their counts."""
    found = pairs.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).collect()  # at most levels to the power of fields
    levels = [[-1 if r[f] is None else r[f] for f in fields] for r in found]
    return np.array(levels, np.int64).reshape(-1, len(fields)), np.array([r["n"] for r in found], float)


def match_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, list[np.ndarray]]:
    """Log odds that any pair matches, and per field the log odds that each level of agreement adds.

    The first guess takes a pair for a match to the degree that its fields agree.
    """
    if not len(patterns):
        return 0.0, [np.zeros(1)] * patterns.shape[1]
    sizes = np.maximum(patterns.max(axis=0), 0) + 1
    share = np.where(patterns >= 0, patterns / np.maximum(sizes - 1, 1), np.nan)
    match = np.clip(np.nan_to_num(np.nanmean(np.column_stack([share, np.zeros(len(share))]), axis=1)), 0, 1) ** 4
    for _ in range(rounds):
        prior = np.clip((match @ counts) / counts.sum(), 1e-9, 1 - 1e-9)
        weights = []
        for field, size in zip(patterns.T, sizes):
            seen = field >= 0
            true, chance = (np.bincount(field[seen], (counts * p)[seen], size) + 0.5 for p in (match, 1 - match))
            weights.append(np.log(true / true.sum()) - np.log(chance / chance.sum()))
        start = float(np.log(prior / (1 - prior)))
        odds = start + sum(np.where(f >= 0, w[f], 0.0) for f, w in zip(patterns.T, weights))
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return start, weights


def log_odds(fields: list[str], start: float, weights: list[np.ndarray]) -> Column:
    """A pair's log odds of being a match; a missing value adds nothing."""
    total = F.lit(start)
    for field, own in zip(fields, weights):
        total += F.coalesce(F.get(F.array(*[F.lit(float(w)) for w in own]), F.col(field)), F.lit(0.0))
    return total
