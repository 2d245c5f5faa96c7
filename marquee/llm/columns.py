"""Column and window helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the ordering hash that a running sum groups by, below the group's own columns.
SLICE_BITS = 10


def extras_apart(*own: str):
    """Make an operator pass on columns that it doesn't know, whatever their names.

    While it works, all columns but ``own`` and those named in its arguments have
    names that nothing clashes with. Afterwards they have their own again, except
    where the operator adds a column of that name.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            known = {*own, *(a for a in (*args, *kwargs.values()) if isinstance(a, str))}
            apart = {c: f"other column {i}" for i, c in enumerate(docs.columns) if c not in known}
            done = operator(docs.toDF(*[apart.get(c, c) for c in docs.columns]), *args, **kwargs)
            names = {new: old for old, new in apart.items() if old not in done.columns}
            return done.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in done.columns
                                 if c in names or c not in apart.values()])

        return run

    return decorate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it (also inside nested lambdas)."""
    return F.transform(F.array(value), body)[0]


def shuffled(table: DataFrame) -> DataFrame:
    """Marks a table that grows with the corpus: joined by sort and merge at any
    size, so that a join's plan and its cost per row don't change as it grows."""
    return table.hint("merge")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def running_total(rows: DataFrame, group: list[str], order: str, ties: list[str],
                  amount: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows of the same group that come earlier.

    Rows come in the order of ``order``, a uniform 64-bit hash, then of
    ``ties``. A group may hold most of all rows: it is cut into slices by the
    leading bits of the hash, each slice is summed in a task of its own, and
    only the slices' sums are added up along the group. ``rows`` is evaluated
    twice and must have no null in ``group`` and ``order``.
    """
    rows = rows.withColumn("_slice", F.shiftright(order, 64 - SLICE_BITS))
    sums = rows.groupBy(*group, "_slice").agg(F.sum(amount).alias("_sum"))
    along = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "_slice", F.coalesce(F.sum("_sum").over(along), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*group, "_slice").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (inside.join(before, [*group, "_slice"])
            .withColumn(total, F.col("_before") + F.col("_inside"))
            .drop("_slice", "_before", "_inside"))


def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its key and text; repeated rows share it, null keys are fine."""
    return F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("null")),
                       F.hex(F.xxhash64(F.col(text))))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``start``, then ``step`` of it with each value in turn: one element more than ``values``.

    Works in blocks, so that a long array isn't copied once per element.
    """
    block = 64

    def along(part: Column, first: Column) -> Column:
        return F.aggregate(part, F.array(first), lambda done, x: F.concat(
            done, F.array(step(F.element_at(done, -1), x))))

    def blocks(parts: Column) -> Column:
        starts = along(F.transform(parts, lambda p: F.aggregate(p[1], p[0][0], step)), start)
        return let(starts, lambda s: F.concat(
            F.flatten(F.transform(parts, lambda p, i: F.slice(along(p[1], F.get(s, i)), 1, F.size(p[1])))),
            F.array(F.element_at(s, -1))))

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda b: F.array(
        F.array(start), F.slice(values, b * block + 1, block)))
    return F.when(F.size(values) == 0, F.array(start)).otherwise(let(cut, blocks))
