"""Generic relational operators: first-per-key dedup, null-safe joins,
precedence fills and profile aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups or sorts.
ROWS_AT_ONCE = 1_000_000


def unused(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as keep it apart from the table's columns."""
    taken = {c.lower() for c in table.columns}

    def free(name: str) -> str:
        return free(f"_{name}") if name.lower() in taken else name

    return [free(name) for name in names]


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks that share ``rows`` at about a million each."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_AT_ONCE))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys`` into more partitions the more rows there are.

    Spark's own number of partitions is fixed, and it merges partitions by their
    compressed size, so tasks that group short numeric rows would need ever more memory.
    """
    return rows.repartition(tasks_for(rows), *keys)


def keep_first(df: DataFrame, key: str, order: str, size_col: str | None = None) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the row with the
    smallest ``order``, plus the group's row count as ``size_col``.

    Planned as a hash aggregate with ``min_by``, so every map task keeps only
    its current first row per key before the shuffle: a key holding a third of
    all rows costs one buffered row per task, not one overloaded reducer.
    """
    cols = [c for c in df.columns if c != key]
    aggs = [F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(order)).alias("_first")]
    if size_col:
        aggs.append(F.count(F.lit(1)).alias(size_col))
    out = df.groupBy(key).agg(*aggs)
    select = [F.col(key)] + [F.col(f"_first.`{c}`").alias(c) for c in cols]
    if size_col:
        select.append(F.col(size_col))
    return out.select(*select)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` where NULL matches NULL; the key appears once.

    ``<=>`` plans as an ordinary equi-join (the key and its NULL flag), and AQE
    splits a hot key -- such as a large NULL group -- into several tasks at run
    time. Both sides are shuffled: Spark would broadcast one by its compressed
    size, which sends many times that through the driver.
    """
    cond = left[key].eqNullSafe(right[key])
    joined = left.join(right.hint("merge"), cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    others = [c for c in right.columns if c != key]
    return joined.select(*[left[f"`{c}`"] for c in left.columns],
                         *[right[f"`{c}`"] for c in others])


def not_true(cond: Column) -> Column:
    """Negation that keeps rows where ``cond`` is NULL."""
    return ~F.coalesce(cond, F.lit(False))


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` is exactly 0; a NULL primary stays NULL."""
    return F.when(primary == 0, fallback).otherwise(primary)


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each value of ``col``, NULL counted as one value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
