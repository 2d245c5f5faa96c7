"""What came before each event: running totals per key, looked up as of the event's own time.

A key may hold a large share of all events, so its history is not walked
through in one task. Time is cut into slices. Each slice of a key is summed on
its own, the sums are carried from slice to slice, and inside a slice a window
adds what is earlier there. A key's slices lie on many tasks, and only one row
per key and slice is walked through in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.relational import unused

DAY = 86_400


def totals_before(events: DataFrame, key: str, time: str, amount: str, slice_length: int = DAY) -> DataFrame:
    """Add ``count_before`` and ``sum_before``: number and sum of ``amount`` over
    the events of the same ``key`` with a strictly smaller ``time``.

    Events of one time don't count for each other. A row without an amount adds
    nothing but gets its totals, so the history of one table is looked up as of
    the times of another by uniting both, the asking rows without an amount.
    ``time`` is a whole number; neither it nor ``key`` may be null. ``events``
    is read twice.
    """
    part, n, total = unused(events, "slice", "n", "total")
    sliced = events.withColumn(part, F.floor(F.col(time) / slice_length))
    carry = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(key, part).agg(F.count(amount).alias(n), F.sum(amount).alias(total))
               .withColumns({n: F.sum(n).over(carry), total: F.sum(total).over(carry)}))
    within = Window.partitionBy(key, part).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)

    def added(before: str, inside: Column) -> Column:
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))

    return (sliced.join(carried, [key, part])
            .withColumns({"count_before": added(n, F.count(amount).over(within)),
                          "sum_before": added(total, F.sum(amount).over(within))}).drop(part, n, total))
