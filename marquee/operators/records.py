"""Operators over scraped records held as ``rec MAP<STRING, VARIANT>``.

All of them are narrow projections or filters (no shuffle); the map functions
keep exact keys, so case, inner and trailing spaces and dots are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.fields import (
    ALT_TITLE_KEYS,
    DIRECTOR_KEYS,
    EPISODE_KEYS,
    LINK_KEY,
    SYNONYM_RULES,
)
from marquee.functions.text import extract_film_id
from marquee.functions.variant import as_string, display_text, kind, parse_object


def parse_records(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``rec``: the payload parsed into an ordered key -> VARIANT map.

    ``rec`` is NULL for a payload that is not a JSON object. The parse is
    produced by a generator (``explode_outer`` of a one-element array): the
    optimizer does not push later filters on ``rec`` below a generator, so
    each payload is parsed exactly once instead of once per predicate.
    """
    parsed = F.explode_outer(F.array(parse_object(F.col(payload)))).alias("rec")
    return records.select("*", parsed)


def has_key(rec: Column, key: str) -> Column:
    """Key presence; a key whose value is JSON null is present."""
    return F.coalesce(F.map_contains_key(rec, F.lit(key)), F.lit(False))


def key_condition(rec: Column, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,),
                  none_of=EPISODE_KEYS) -> Column:
    """True for a record holding one of ``any_of``, all of ``all_of`` and
    none of ``none_of``; false for a record that is not a JSON object."""
    cond = rec.isNotNull()
    if any_of:
        anyc = None
        for k in any_of:
            anyc = has_key(rec, k) if anyc is None else (anyc | has_key(rec, k))
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return F.coalesce(cond, F.lit(False))


def filter_by_keys(df: DataFrame, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,),
                   none_of=EPISODE_KEYS, rec: str = "rec") -> DataFrame:
    """Keep records holding one of ``any_of``, all of ``all_of`` and none of
    ``none_of``. Records that are not JSON objects are dropped."""
    return df.where(key_condition(F.col(rec), any_of, all_of, none_of))


def film_records(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Records that describe a film: a director key, a link, no episode count."""
    return filter_by_keys(df, DIRECTOR_KEYS, (LINK_KEY,), EPISODE_KEYS, rec)


def with_film_id(df: DataFrame, rec: str = "rec", out: str = "imdb_id") -> DataFrame:
    """Add the film id found in the link value (NULL when not a string)."""
    link = as_string(F.col(rec)[LINK_KEY])
    return df.withColumn(out, extract_film_id(link))


def resolve_value(rec: Column, field: str, sources=None) -> Column:
    """Value of a canonical field: the first present source key, strongest
    first, then the field's own key. A JSON null from a present key wins:
    it is a VARIANT null, not an SQL NULL, so ``coalesce`` stops at it."""
    sources = SYNONYM_RULES.get(field, []) if sources is None else sources
    keys = list(sources) + [field]
    if len(keys) == 1:
        return rec[keys[0]]
    return F.coalesce(*[rec[k] for k in keys])


def resolve_source(rec: Column, field: str, sources=None) -> Column:
    """Which key ``resolve_value`` takes the field from, or NULL."""
    sources = SYNONYM_RULES.get(field, []) if sources is None else sources
    expr = None
    for key in list(sources) + [field]:
        cond = rec[key].isNotNull()
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def synonym_long(df: DataFrame, rec: str = "rec", rules=None) -> DataFrame:
    """One row per record and canonical field with a present source key:
    ``field``, ``source_key`` and the value as display text."""
    rules = SYNONYM_RULES if rules is None else rules
    m = F.col(rec)
    entries = F.array(*[
        F.struct(F.lit(field).alias("field"),
                 resolve_source(m, field, srcs).alias("source_key"),
                 display_text(resolve_value(m, field, srcs)).alias("value"))
        for field, srcs in rules.items()])
    return (df.select("rec_ord", F.explode(entries).alias("e"))
              .where(F.col("e.source_key").isNotNull())
              .select("rec_ord", "e.field", "e.source_key", "e.value"))


def resolved_map(rec: Column, rules=None, fold=ALT_TITLE_KEYS,
                 fold_into: str = "alt_titles") -> Column:
    """The record after folding alternate titles and merging synonym keys.

    Returns ``MAP<STRING, VARIANT>`` where every synonym source key is gone,
    each canonical field holds its resolved value, and the alternate-title keys
    are replaced by one ``alt_titles`` entry (an object) when any was present.
    """
    rules = SYNONYM_RULES if rules is None else rules
    removed = set(fold)
    for field, srcs in rules.items():
        removed.update(srcs)
        removed.add(field)
    removed_arr = F.array(*[F.lit(k) for k in sorted(removed)])
    kept = F.map_filter(rec, lambda k, v: ~F.array_contains(removed_arr, k))
    canon = F.array(*[
        F.struct(F.lit(field).alias("key"),
                 resolve_value(rec, field, srcs).alias("value"),
                 F.exists(F.array(*[F.lit(s) for s in list(srcs) + [field]]),
                          lambda s: F.map_contains_key(rec, s)).alias("present"))
        for field, srcs in rules.items()])
    fold_arr = F.array(*[F.lit(k) for k in fold])
    folded = F.map_filter(rec, lambda k, v: F.array_contains(fold_arr, k))
    alt = F.struct(F.lit(fold_into).alias("key"),
                   F.parse_json(F.lit("{}")).alias("value"),
                   (F.size(folded) > 0).alias("present"))
    entries = F.filter(F.concat(canon, F.array(alt)), lambda e: e["present"])
    added = F.map_from_entries(F.transform(
        entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))
    return F.map_concat(kept, added)


def fold_alt_titles(df: DataFrame, rec: str = "rec", keys=ALT_TITLE_KEYS) -> DataFrame:
    """``alt_titles``: the alternate-title keys of a record as one text map.

    Strings stay as they are, other kinds become compact JSON text, JSON null
    becomes NULL. Records without any such key are left out.
    """
    arr = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(F.col(rec), lambda k, v: F.array_contains(arr, k))
    as_text = F.transform_values(folded, lambda k, v: display_text(v))
    return (df.select("rec_ord", as_text.alias("alt_titles"))
              .where(F.size("alt_titles") > 0)
              .withColumn("n_alt", F.size("alt_titles").cast("int")))


def explode_keys(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Long form: one row per key with its position, JSON kind and value text."""
    texts = F.map_values(parse_object(F.col("payload"), "string"))
    return (df.select("rec_ord", texts.alias("texts"), F.posexplode(F.col(rec)).alias("pos", "key", "v"))
              .select("rec_ord", "key", F.col("pos").cast("int").alias("pos"),
                      kind(F.col("v")).alias("kind"),
                      F.get("texts", F.col("pos")).alias("value")))
