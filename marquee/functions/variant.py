"""Column expressions over JSON values held as Spark VARIANT.

Scraped records are parsed into ``MAP<STRING, VARIANT>``: the map keeps exact
keys in file order, an absent key is missing from the map, and a JSON null is
a variant null (not an SQL NULL), so presence and null can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(payload: Column, values: str = "variant") -> Column:
    """JSON object text -> ``MAP<STRING,VARIANT>``; NULL when not a JSON object.

    With ``values="string"``, strings stay as they are and other values become
    compact JSON text, their keys in the order of the payload.

    Parsed inside an array, where text after the object is an error and not
    ignored. Of a repeated key the last value counts.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<map<string,{values}>>", strict)

    def last_values(record: Column) -> Column:
        keys = F.map_keys(record)
        last = F.filter(F.map_entries(record), lambda e, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(F.map_from_entries(last))

    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, last_values(found[0])))[0]


def kind(v: Column) -> Column:
    """JSON kind of a variant: string, list, number, boolean, object or null.

    NULL when the value itself is an SQL NULL (an absent key).
    """
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "STRING", "string")
            .when(s == "VOID", "null")
            .when(s.startswith("ARRAY"), "list")
            .when(s.startswith("OBJECT"), "object")
            .when(s == "BOOLEAN", "boolean")
            .otherwise("number"))


def is_json_null(v: Column) -> Column:
    """True for a JSON null, False for any other present value, NULL if absent."""
    return F.is_variant_null(v)


def is_missing(v: Column) -> Column:
    """Absent key or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """The text of a JSON string value; NULL for any other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """Compact JSON text of a value; NULL for JSON null or absent."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def display_text(v: Column) -> Column:
    """A string as itself, other kinds as compact JSON text, JSON null as NULL."""
    return F.when(F.schema_of_variant(v) == "STRING",
                  F.try_variant_get(v, "$", "string")).otherwise(json_text(v))


def joined_text(v: Column) -> Column:
    """A string as itself, a list joined with single spaces, else NULL.

    This is how free-text fields that are sometimes split into a list (money,
    dates, durations) are read.
    """
    s = F.schema_of_variant(v)
    return (F.when(s == "STRING", F.try_variant_get(v, "$", "string"))
            .when(s.startswith("ARRAY"),
                  F.array_join(F.try_variant_get(v, "$", "array<string>"), " ")))


def as_list(v: Column) -> Column:
    """A list column: a string gives a one-element list, a list stays, a number
    or other scalar gives its JSON text as one element, absent or JSON null
    gives NULL."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<string>"))
            .when(s == "STRING", F.array(F.try_variant_get(v, "$", "string")))
            .when(s.startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
            .otherwise(F.array(F.to_json(v))))
