"""Differences between two versions of a table.

Two versions of a large table are mostly alike. Rows are dealt to buckets by
their key, and each version's row hashes are summed per bucket. Only rows of
buckets whose sums differ are compared value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets, so many that a few changed rows leave most of a table's rows out of the comparison.
BUCKETS = 1 << 16


def differing_buckets(rows: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` of each part of the table that isn't the same in both versions.

    ``rows`` holds both versions, the new one's rows with ``is_new``. Nulls are
    written out before hashing, since Spark's hash skips them.
    """
    values = F.to_json(F.struct(*[c for c in rows.columns if c != "is_new"]), {"ignoreNullFields": "false"})
    digest = F.xxhash64(values).cast("decimal(38,0)")
    sums = rows.groupBy(_bucket(keys, buckets).alias("bucket")).agg(
        *[F.struct(F.count_if(side), F.sum(F.when(side, digest))).alias(name)
          for name, side in (("old", ~F.col("is_new")), ("new", F.col("is_new")))])
    return sums.where(~F.col("old").eqNullSafe(F.col("new"))).select("bucket")


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def version_differences(old: DataFrame, new: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """One row per key whose rows aren't the same in both versions.

    Returns the keys, ``change`` (added, removed or changed), ``old_rows``,
    ``new_rows`` and ``changed_columns``. Null is a value like any other, lists
    compare in order, and repeated rows count. Both versions are read twice and
    should be stored tables; their columns must be the same and comparable.
    """
    rows = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    row = F.struct(*old.columns)

    def side(condition: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(condition, row)))

    found = (rows.withColumn("bucket", _bucket(keys, buckets)).join(differing_buckets(rows, keys, buckets), "bucket")
             .groupBy(*keys).agg(side(~F.col("is_new")).alias("old"), side(F.col("is_new")).alias("new"))
             .where(F.col("old") != F.col("new")))

    def values(rows_of: str, column: str) -> Column:
        return F.array_sort(F.transform(rows_of, lambda r: F.struct(r[column])))

    names = reduce(lambda a, b: F.concat(a, b), [
        F.when(values("old", c) != values("new", c), F.array(F.lit(c))).otherwise(F.array().cast("array<string>")) for c in old.columns])
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("changed")
    return found.select(*keys, change.alias("change"), F.size("old").cast("bigint").alias("old_rows"),
                        F.size("new").cast("bigint").alias("new_rows"),
                        F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
