"""Which of several sources to believe, learned from where they agree.

Sources that err do so in different ways, so a value that several of them state
is probably right, and a source that often states such values is reliable. Both
are estimated in turns until they no longer change. What matters about an item
is only which sources agree on it. There are few such patterns however many
items, so learning costs the same at any size. It takes items with three or more
sources: two that disagree don't tell which one is wrong.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Wrong values that a source could state, and earlier experience: claims that were right, and wrong.
WRONG_VALUES = 20
RIGHT_BEFORE, WRONG_BEFORE = 4.0, 1.0


def agreement(values: Column, tolerance: float) -> Column:
    """For each of an item's values, the place of the first one close to it; -1 for a null."""
    def first(value: Column) -> Column:
        near = F.transform(values, lambda v: F.coalesce(F.abs(v - value) <= tolerance * F.greatest(F.abs(v), F.abs(value)), F.lit(False)))
        return F.array_position(near, True).cast("int") - 1

    return F.transform(values, first)


def _hypotheses(pattern: np.ndarray, reliability: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The values that may be the true one, -1 for none of those stated, and how probable each is."""
    there = pattern >= 0
    options = [*np.unique(pattern[there]).tolist(), -1]
    logs = []
    for option in options:
        right = there & (pattern == option)
        wrong = there & ~right
        different = len(np.unique(pattern[wrong]))
        logs.append(np.log(reliability[right]).sum() + np.log((1 - reliability[wrong]) / WRONG_VALUES).sum()
                    + different * np.log(WRONG_VALUES))
    odds = np.exp(np.array(logs) - max(logs))
    return options, odds / odds.sum()


def source_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """How often each source is right, from the patterns of ``agreement`` and their counts."""
    reliability = np.full(patterns.shape[1], RIGHT_BEFORE / (RIGHT_BEFORE + WRONG_BEFORE))
    for _ in range(rounds):
        right, stated = np.full(len(reliability), RIGHT_BEFORE), np.full(len(reliability), RIGHT_BEFORE + WRONG_BEFORE)
        for pattern, n in zip(patterns, counts):
            for option, share in zip(*_hypotheses(pattern, reliability)):
                right += n * share * ((pattern == option) & (pattern >= 0))
            stated += n * (pattern >= 0)
        before, reliability = reliability, right / stated
        if np.abs(reliability - before).max() < 1e-6:
            break
    return reliability


def believed(pattern: np.ndarray, reliability: np.ndarray) -> tuple[int, float]:
    """The place of the most probable value among those stated, and its probability."""
    options, shares = _hypotheses(pattern, reliability)
    best = int(np.argmax(shares[:-1]))
    return options[best], float(shares[best])
