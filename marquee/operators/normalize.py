"""Column normalisation jobs: each takes a table and returns it with one
parsed column added.

The parsers refer to an intermediate value (the found amount or date) several
times; computing it into its own column first keeps every projection small
enough for whole-stage code generation, and the optimizer does not merge a
non-trivial column back into a projection that uses it more than once.

Text without an amount or a date gives NULL. With ``strict``, an amount or date
that is found but has no value, such as the 39th of July, fails the job when its
row is computed, and the error names the column and the text. No extra pass over
the table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as T


def _readable(value: Column, found: str, src: str, strict: bool) -> Column:
    """``value``, or an error where it is NULL although something was ``found``."""
    if not strict:
        return value
    error = F.raise_error(F.concat(F.lit(f"column {src} holds text that cannot be read: "), F.col(src)))
    return F.when(value.isNotNull() | F.col(found).isNull(), value).otherwise(error)


def normalize_money(df: DataFrame, src: str, out: str,
                    strip_citation_marks: bool = False, strict: bool = False) -> DataFrame:
    """Add ``out``: dollars of the free text in ``src`` (NULL when none)."""
    tmp = f"__{out}_amount"
    t = T.collapse_money_range(F.col(src))
    if strip_citation_marks:
        t = T.strip_citations(t)
    return (df.withColumn(tmp, T.extract_money_text(t))
              .withColumn(out, _readable(T.money_value(F.col(tmp)), tmp, src, strict))
              .drop(tmp))


def normalize_release_date(df: DataFrame, src: str, out: str, strict: bool = False) -> DataFrame:
    """Add ``out``: the leftmost date found in the free text of ``src``."""
    tmp = f"__{out}_found"
    return (df.withColumn(tmp, F.regexp_substr(F.col(src), F.lit(T.DATE_ANY)))
              .withColumn(out, _readable(T.date_from_match(F.col(tmp)), tmp, src, strict))
              .drop(tmp))


def normalize_minutes(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: minutes of the free-text duration in ``src``; unreadable
    text gives 0, NULL stays NULL."""
    return df.withColumn(out, T.parse_minutes(F.col(src)))
