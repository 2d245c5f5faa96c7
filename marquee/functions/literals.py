"""Reading the catalog's Python-literal cells and normalising titles.

Catalog cells such as ``genres`` hold Python literals, for example
``[{'id': 18, 'name': 'Drama'}]``: single or double quotes depending on the
text, backslash escapes, nested values. No built-in Spark function reads that
grammar, so these helpers are small vectorised (Arrow-batched) pandas UDFs
that run inside executor tasks over whole columns; Spark still partitions,
shuffles and aggregates everything around them.
"""

from __future__ import annotations

import ast
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def _make_literal_names(shape: str, gaps: bool = False):
    # Built inside a function so that the UDF ships by value to the Python
    # workers and needs nothing but the standard library there.
    want = list if shape == "list" else dict

    def names_of(text):
        if text is None:
            return None
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
        if not isinstance(value, want):
            return None
        items = value if isinstance(value, list) else [value]
        names = [item["name"] if isinstance(item, dict) and isinstance(item.get("name"), str) else None
                 for item in items]
        return names if gaps else [name for name in names if name is not None]

    @F.pandas_udf(ArrayType(StringType()))
    def literal_names_udf(texts: pd.Series) -> pd.Series:
        return texts.map(names_of)

    return literal_names_udf


def _make_normalized_title():
    def normalize(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFC", text).split()).casefold()

    @F.pandas_udf(StringType())
    def normalized_title_udf(texts: pd.Series) -> pd.Series:
        return texts.map(normalize)

    return normalized_title_udf


_literal_names = {"list": _make_literal_names("list"), "dict": _make_literal_names("dict")}
_placed_names = _make_literal_names("list", gaps=True)
_normalized_title = _make_normalized_title()


def literal_names(text: Column, shape: str = "list") -> Column:
    """``name`` values of a Python-literal list of dicts (``shape="list"``)
    or of a single dict (``shape="dict"``).

    NULL when the text is NULL or not a literal of that shape; items that are
    not dicts with a text ``name`` contribute nothing.
    """
    return _literal_names[shape](text)


def placed_names(text: Column) -> Column:
    """Like ``literal_names`` of a list, but an item without a name keeps its place as NULL."""
    return _placed_names(text)


def normalized_title(text: Column) -> Column:
    """Title key for matching: Unicode NFC, white space trimmed and collapsed
    to single spaces, then case-folded."""
    return _normalized_title(text)
