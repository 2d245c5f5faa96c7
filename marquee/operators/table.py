"""Generic table operators used by the film jobs.

Each takes a DataFrame and returns one; none of them pulls rows to the driver
except the schema-sized results noted (distinct keys, per-column null
counts), whose size is bounded by the number of columns, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import utc_wall_clock
from marquee.functions.variant import joined_text


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# --- projections and filters ------------------------------------------------


def keep_flag(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose text flag ``col`` equals ``value`` exactly; the flag column
    is dropped. NULL and any other text are removed."""
    return df.where(_c(col) == F.lit(value)).drop(col)


def drop_superseded(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns whose values were replaced by resolved ones."""
    return df.drop(*cols)


def select_output(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select and order the published columns."""
    return df.select(*[_c(c) for c in cols])


def rename_output(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns to their published names."""
    return df.withColumnsRenamed(dict(mapping))


def derive_where_present(df: DataFrame, col: str, expr: Column, out: str) -> DataFrame:
    """Add ``out`` = ``expr`` for rows where ``col`` is not NULL; other rows
    stay, with a NULL result."""
    return df.withColumn(out, F.when(_c(col).isNotNull(), expr))


def prefix_columns(df: DataFrame, cols: Iterable[str], prefix: str) -> DataFrame:
    """Rename ``cols`` to ``prefix + name``."""
    return df.withColumnsRenamed({c: prefix + c for c in cols})


def fill_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NULL counts by 0 in ``cols`` only."""
    return df.withColumns({c: F.coalesce(_c(c), F.lit(0)).cast("bigint") for c in cols})


# --- typing -----------------------------------------------------------------


def cast_columns(df: DataFrame, readers: Mapping[str, Column], strict: bool = False) -> DataFrame:
    """Replace each column of ``readers`` by its typed value.

    Unreadable text becomes NULL. With ``strict``, one count first checks the
    whole table and raises if any non-NULL cell cannot be read.
    """
    if strict:
        cond = None
        for c, reader in readers.items():
            fail = _c(c).isNotNull() & reader.isNull()
            cond = fail if cond is None else (cond | fail)
        bad = df.where(cond).limit(1).count() if cond is not None else 0
        if bad:
            raise ValueError("table holds cells that cannot be read as their type")
    return df.withColumns(dict(readers))


def cast_dates(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd", strict: bool = False) -> DataFrame:
    """Text dates in ``fmt`` to DATE; unreadable text gives NULL (or raises
    with ``strict``)."""
    return cast_columns(df, {col: F.try_to_date(_c(col), fmt)}, strict)


def epoch_to_timestamp(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Unix seconds to TIMESTAMP_NTZ holding the UTC wall-clock time,
    independent of the session time zone."""
    return df.withColumn(out or col, utc_wall_clock(_c(col)))


def flatten_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """VARIANT columns to text: a list joined with single spaces, a string
    as itself, any other value NULL."""
    return df.withColumns({c: joined_text(_c(c)) for c in cols})


def extract_id(df: DataFrame, src: str, out: str, pattern: str = r"(?U)tt\d{7}") -> DataFrame:
    """First match of ``pattern`` in ``src`` as ``out`` (NULL when none)."""
    return df.withColumn(out, F.regexp_substr(_c(src), F.lit(pattern)))


# --- profiles and counts ----------------------------------------------------


def null_profile(df: DataFrame) -> DataFrame:
    """One row: the row count ``rows`` and, per column, its NULL count."""
    return df.select(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(_c(c).isNull()).alias(c) for c in df.columns])


def drop_sparse_columns(df: DataFrame, max_null: float = 0.9,
                        keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column (but ``keep``) whose NULLs are not strictly under
    ``max_null`` of the rows. The one-row profile reaches the driver."""
    profile = null_profile(df).first()
    rows = profile["rows"]
    kept = [c for c in df.columns if c in set(keep) or profile[c] < rows * max_null]
    return df.select(*[_c(c) for c in kept])


def widen_records(df: DataFrame, rec: str = "rec", keys: Iterable[str] | None = None,
                  passthrough: Iterable[str] = ("rec_ord",)) -> DataFrame:
    """One VARIANT column per record key; a key a record lacks is NULL.

    Without ``keys``, the distinct keys are collected first: one small
    aggregate whose size is the number of distinct keys, not of records.
    """
    if keys is None:
        keys = sorted(r[0] for r in df.select(F.explode(F.map_keys(_c(rec))).alias("k"))
                      .distinct().collect())
    return df.select(*[_c(c) for c in passthrough],
                     *[_c(rec)[k].alias(k) for k in keys])


def count_by(df: DataFrame, keys: list[str], col: str, out: str = "count") -> DataFrame:
    """Non-NULL ``col`` values per group of ``keys``; rows with a NULL key
    are dropped, and a group whose values are all NULL counts 0."""
    return (df.dropna(subset=keys).groupBy(*[_c(k) for k in keys])
            .agg(F.count(_c(col)).alias(out)))


def pivot_counts(df: DataFrame, index: str, column: str, values: list, count: str,
                 names: list[str], null_when_unseen: bool = True) -> DataFrame:
    """One row per ``index``, one column per value of ``column`` (named by
    ``names``) holding the summed ``count``.

    The values are given, so no discovery pass runs; this is one hash
    aggregate of conditional sums. A value the index never had is NULL (or 0
    without ``null_when_unseen``).
    """
    aggs = []
    for v, name in zip(values, names):
        hit = _c(column) == F.lit(v)
        total = F.sum(F.when(hit, _c(count)))
        aggs.append((total if null_when_unseen else F.coalesce(total, F.lit(0)))
                    .cast("bigint").alias(name))
    return df.groupBy(_c(index)).agg(*aggs)


def attach_histogram(df: DataFrame, counts: DataFrame, left_key: str, right_key: str,
                     count_cols: list[str]) -> DataFrame:
    """Left join of per-key counts onto ``df`` without adding the right key;
    rows without counts get 0."""
    joined = df.join(counts, df[left_key] == counts[right_key], "left")
    out = joined.select(*[df[f"`{c}`"] for c in df.columns],
                        *[counts[f"`{c}`"] for c in count_cols])
    return fill_counts(out, count_cols)
