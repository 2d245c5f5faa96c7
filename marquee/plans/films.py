"""The film cleaning and reconciling pipeline.

Scraped records and catalog rows are cleaned separately, paired on the film
id, and competing values are resolved into the published movies table:

    records -> film records -> film id -> first per id -> sparse rule -> typed
    catalog -> non-adult -> typed
    typed records x typed catalog (null ids pair) -> drop wrong matches
        -> catalog zeros filled from records -> 31 published columns
    movies + per-film star histogram of the ratings -> movies with ratings

Each stage is a DataFrame -> DataFrame function; the ``(spark, base_dir)``
jobs in ``marquee.plans.jobs`` wire them to the raw tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.fields import (
    BOX_OFFICE_KEY,
    BUDGET_KEY,
    IMPLAUSIBLE_CATALOG_BEFORE,
    IMPLAUSIBLE_RECORD_AFTER,
    LANGUAGE_KEY,
    MOVIES_COLUMNS,
    RECORD_LIST_FIELDS,
    RECORD_TEXT_FIELDS,
    RELEASE_KEY,
    RUNTIME_KEY,
    SPARSE_NULL_SHARE,
    STAR_COLUMNS,
    STAR_VALUES,
    ZERO_FILL_PAIRS,
)
from marquee.functions import text as T
from marquee.functions.text import try_cast
from marquee.functions.variant import as_list, as_string, display_text, is_missing, joined_text, kind
from marquee.operators.records import film_records, parse_records, resolve_value, with_film_id
from marquee.operators.table import (
    attach_histogram,
    drop_superseded,
    keep_flag,
    rename_output,
    select_output,
)
from marquee.operators.relational import fill_zero_from, join_null_safe, not_true
from marquee.sources.storage import materialize

# --- scraped records --------------------------------------------------------


def eligible_records(records: DataFrame) -> DataFrame:
    """Parsed film records (director key, link, no episode count) with their
    film id: ``rec_ord, payload, rec, imdb_id``."""
    return with_film_id(film_records(parse_records(records)))


def first_ids(eligible: DataFrame, latest: bool = False) -> DataFrame:
    """Per film id (NULL ids form one group): the smallest ``rec_ord``, or with
    ``latest`` the largest, and the group size -- ``imdb_id, rec_ord, group_size``.

    A hash aggregate over plain numbers with map-side partial aggregation, so
    a film id (or the NULL group) holding a third of all records costs one
    buffered row per task.
    """
    return eligible.groupBy("imdb_id").agg(
        (F.max if latest else F.min)("rec_ord").alias("rec_ord"), F.count(F.lit(1)).alias("group_size"))


def first_per_film(records: DataFrame, latest: bool = False) -> DataFrame:
    """The first (or ``latest``) film record per film id in file order, parsed:
    ``imdb_id, rec_ord, payload, rec, group_size``.

    The kept record numbers are joined back to the raw records on
    ``rec_ord`` (unique, so the join has no hot key; payloads are never broadcast) and stored: whatever is
    derived from them reads only the kept payloads.
    """
    ids = first_ids(eligible_records(records), latest)
    kept = records.select("rec_ord", "payload").hint("merge").join(ids, "rec_ord")
    return parse_records(materialize(kept, "first-records")).select("imdb_id", "rec_ord", "payload", "rec", "group_size")


def _gateway_key() -> int:
    """Identity of the running JVM gateway; cached column expressions are
    only reused while it lives."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    return id(sc._gateway) if sc is not None else 0


def _record_fields() -> dict[str, Column]:
    """Resolved raw value (VARIANT) of every field the cleaned records use."""
    return _record_fields_for(_gateway_key())


@functools.lru_cache(maxsize=4)
def _record_fields_for(gateway: int) -> dict[str, Column]:
    rec = F.col("rec")
    keys = list(RECORD_TEXT_FIELDS) + [BOX_OFFICE_KEY, BUDGET_KEY, RELEASE_KEY, RUNTIME_KEY]
    keys += list(RECORD_LIST_FIELDS)
    return {k: resolve_value(rec, k) for k in keys}


def sparse_fields(first: DataFrame, share: float = SPARSE_NULL_SHARE) -> set[str]:
    """Fields (keys after renaming) that are absent or JSON null in at least
    ``share`` of the first-per-film rows.

    One aggregate row of null counts reaches the driver; its size is the
    number of fields, whatever the data size.
    """
    fields = _record_fields()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(v)).alias(f"n{i}") for i, v in enumerate(fields.values())]
    row = first.agg(*aggs).first()
    rows = row["_rows"]
    return {k for i, k in enumerate(fields) if not row[f"n{i}"] < rows * share}


@functools.lru_cache(maxsize=16)
def _typed_stages(sparse: frozenset, gateway: int) -> tuple[list, list, list]:
    """Column lists of the three projections of ``typed_records``.

    Building these expressions takes thousands of calls into the JVM, so they
    are built once per set of sparse fields and reused.
    """
    fields = _record_fields()
    names = {k: f"_v{i}" for i, k in enumerate(fields)}
    # Stage 1: resolved raw values; a sparse field is emptied.
    resolved = ["imdb_id", "rec_ord", "rec"] + [
        (F.lit(None).cast("variant") if k in sparse else e).alias(names[k])
        for k, e in fields.items()]

    def v(key: str) -> Column:
        return F.col(names[key])

    # Stage 2: free text of the parsed fields, reduced to the found amount or
    # date; list and text columns in their final form.
    lang = F.col("rec")[LANGUAGE_KEY]
    texts = [
        "imdb_id", "rec_ord",
        *[as_string(v(k)).alias(name) for k, name in RECORD_TEXT_FIELDS.items()],
        T.extract_money_text(T.collapse_money_range(joined_text(v(BOX_OFFICE_KEY))))
        .alias("_box_office"),
        T.extract_money_text(T.strip_citations(T.collapse_money_range(joined_text(v(BUDGET_KEY)))))
        .alias("_budget"),
        F.regexp_substr(joined_text(v(RELEASE_KEY)), F.lit(T.DATE_ANY)).alias("_release"),
        joined_text(v(RUNTIME_KEY)).alias("_runtime"),
        is_missing(v(RUNTIME_KEY)).alias("_runtime_missing"),
        *[as_list(v(k)).alias(name) for k, name in RECORD_LIST_FIELDS.items()],
        # The raw language value is kept for value counts, where a list and
        # a plain string are different values.
        F.when(~is_missing(lang), display_text(lang)).alias("language_value"),
        F.when(~is_missing(lang), kind(lang) == "list").alias("language_is_list")]
    # Stage 3: typed values. A running time that is present but neither text
    # nor list counts as 0.
    running_time = (F.when(F.col("_runtime_missing"), F.lit(None).cast("double"))
                    .otherwise(F.coalesce(T.parse_minutes(F.col("_runtime")), F.lit(0.0))))
    typed = [
        "imdb_id", "rec_ord", *RECORD_TEXT_FIELDS.values(),
        T.money_value(F.col("_box_office")).alias("box_office"),
        T.money_value(F.col("_budget")).alias("budget"),
        T.date_from_match(F.col("_release")).alias("release_date"),
        running_time.alias("running_time"),
        *RECORD_LIST_FIELDS.values(), "language_value", "language_is_list"]
    return resolved, texts, typed


def typed_records(first: DataFrame, sparse: set[str]) -> DataFrame:
    """One typed row per film id from the first-per-film records.

    Built in three projections (resolved values, then their text, then parsed
    values) so that each stays small enough for code generation.
    """
    resolved, texts, typed = _typed_stages(frozenset(sparse), _gateway_key())
    return first.select(*resolved).select(*texts).select(*typed)


# Columns of the typed records, in order.
TYPED_RECORD_COLUMNS = (["imdb_id", "rec_ord"] + list(RECORD_TEXT_FIELDS.values())
                        + ["box_office", "budget", "release_date", "running_time"]
                        + list(RECORD_LIST_FIELDS.values()))


def clean_records(records: DataFrame, latest: bool = False) -> DataFrame:
    """Raw ``rec_ord, payload`` records -> one typed row per film id, from its first or ``latest`` record."""
    first = first_per_film(records, latest)
    return typed_records(first, sparse_fields(first))


# --- catalog ----------------------------------------------------------------

# A decimal number as text, exponent form allowed.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Catalog columns read as numbers or dates, with the rule for each.
CATALOG_NUMERIC = ["budget", "revenue", "runtime", "popularity", "vote_average"]


def decimal_of(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), try_cast(text, "double"))


def integer_id_of(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), try_cast(text, "bigint"))


def whole_number_of(text: Column) -> Column:
    d = decimal_of(text)
    return F.when(d == F.floor(d), try_cast(d, "bigint"))


def date_of(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def catalog_readers() -> dict[str, Column]:
    """Typed value of each catalog column read as a number or date."""
    out = {"id": integer_id_of(F.col("id"))}
    for c in CATALOG_NUMERIC:
        out[c] = decimal_of(F.col(c))
    out["vote_count"] = whole_number_of(F.col("vote_count"))
    out["release_date"] = date_of(F.col("release_date"))
    return out


def non_adult(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose adult flag is exactly the text ``False`` (the flag
    column itself is dropped)."""
    return keep_flag(catalog, "adult", "False")


def adult_domain_rejects(catalog: DataFrame) -> DataFrame:
    """Rows whose adult flag is NULL or any text other than True or False."""
    return catalog.where(not_true(F.col("adult").isin("True", "False")))


def clean_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Non-adult catalog rows with numbers and dates typed; unreadable text
    becomes NULL (see ``catalog_cast_failures``)."""
    r = catalog_readers()
    return non_adult(catalog).select(
        r["id"].alias("kaggle_id"), "imdb_id", "title", "original_title", "tagline",
        "belongs_to_collection",
        r["budget"].alias("budget"), r["revenue"].alias("revenue"),
        r["runtime"].alias("runtime"), r["release_date"].alias("release_date"),
        r["popularity"].alias("popularity"), r["vote_average"].alias("vote_average"),
        r["vote_count"].alias("vote_count"),
        "video", "genres", "original_language", "overview", "spoken_languages",
        "production_companies", "production_countries", "homepage", "poster_path",
        "status")


def catalog_cast_failures(catalog: DataFrame) -> DataFrame:
    """Non-adult cells whose number or date text cannot be read: one row per
    row and failing column."""
    r = catalog_readers()
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("text"),
                 (F.col(c).isNotNull() & r[c].isNull()).alias("bad"))
        for c in ["id", "budget", "revenue", "runtime", "popularity", "vote_average",
                  "vote_count", "release_date"]])
    return (non_adult(catalog)
            .select(F.col("id").alias("id_text"), "imdb_id",
                    F.explode(F.filter(cells, lambda c: c["bad"])).alias("c"))
            .select("id_text", "imdb_id", "c.column", "c.text"))


# --- pairing and reconciling ------------------------------------------------


def join_records_catalog(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pair of a typed record and a clean catalog row with equal film
    id, NULL pairing with NULL. Clashing names get ``_wiki`` / ``_kaggle``."""
    r = (records.withColumnRenamed("title", "title_wiki")
         .withColumnRenamed("release_date", "release_date_wiki")
         .withColumnRenamed("budget", "budget_wiki"))
    c = (catalog.withColumnRenamed("title", "title_kaggle")
         .withColumnRenamed("release_date", "release_date_kaggle")
         .withColumnRenamed("budget", "budget_kaggle"))
    return join_null_safe(r, c, "imdb_id")


def implausible(pairs: DataFrame) -> Column:
    """A recent scraped film paired with an old catalog film; NULL dates never qualify."""
    return ((F.col("release_date_wiki") > F.lit(IMPLAUSIBLE_RECORD_AFTER).cast("date"))
            & (F.col("release_date_kaggle") < F.lit(IMPLAUSIBLE_CATALOG_BEFORE).cast("date")))


def plausible_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(not_true(implausible(pairs)))


# Published names of the columns that keep a side's value under another name.
MOVIES_RENAMES = {
    "title_kaggle": "title", "url": "wikipedia_url",
    "release_date_kaggle": "release_date", "budget_kaggle": "budget",
}


def resolve_movies(pairs: DataFrame) -> DataFrame:
    """Kept pairs -> the 31 published columns: catalog values first, catalog
    zeros of runtime, budget and revenue filled from the record."""
    filled = pairs.withColumns(
        {cat: fill_zero_from(F.col(cat), F.col(rec)) for _, cat, rec in ZERO_FILL_PAIRS})
    superseded = drop_superseded(
        filled, ["title_wiki", "release_date_wiki"] + [rec for _, _, rec in ZERO_FILL_PAIRS])
    return select_output(rename_output(superseded, MOVIES_RENAMES), MOVIES_COLUMNS)


def reconcile_pairs(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """The pairs the published table keeps, with every column of both sides."""
    return plausible_pairs(join_records_catalog(records, catalog))


def reconcile(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed records + clean catalog -> the published movies rows."""
    return resolve_movies(reconcile_pairs(records, catalog))


# --- ratings histogram ------------------------------------------------------


def star_counts(ratings: DataFrame, key: str = "movieId", null_when_unseen: bool = False,
                ) -> DataFrame:
    """Per film, the number of votes at each star value.

    Rows with a NULL film or rating are ignored; a vote counts when its user is
    not NULL. With ``null_when_unseen`` a star value the film never received
    is NULL (a value received only from NULL users is 0); otherwise it is 0.
    One hash aggregate with conditional counts: partial aggregation on the map
    side keeps a hot film to one buffer row per task.
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col("rating").isNotNull())
    user = F.col("userId").isNotNull()
    aggs = []
    for v, name in zip(STAR_VALUES, STAR_COLUMNS):
        hit = F.col("rating") == F.lit(v)
        counted = F.count_if(hit & user)
        if null_when_unseen:
            aggs.append(F.when(F.count_if(hit) > 0, counted).alias(name))
        else:
            aggs.append(counted.alias(name))
    return rated.groupBy(key).agg(*aggs)


def with_star_counts(movies: DataFrame, ratings: DataFrame, key: str = "kaggle_id") -> DataFrame:
    """``movies`` with the ten star-count columns; films without votes get 0.

    Ratings are aggregated to one row per film before the join.
    """
    counts = star_counts(ratings).withColumnRenamed("movieId", "_film")
    return attach_histogram(movies, counts, key, "_film", STAR_COLUMNS)


# --- reference SQL ------------------------------------------------------------
# DuckDB statements over the raw ``film_catalog`` / ``film_ratings`` tables
# that state what the catalog jobs return; the tests compare both.

_DEC = DECIMAL_TEXT.removeprefix("^").removesuffix(r"\z")


def _sql_decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN try_cast({c} AS DOUBLE) END"


CLEAN_CATALOG_SQL = f"""
SELECT CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS kaggle_id,
       imdb_id, title, original_title, tagline, belongs_to_collection,
       {_sql_decimal('budget')} AS budget, {_sql_decimal('revenue')} AS revenue,
       {_sql_decimal('runtime')} AS runtime,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       {_sql_decimal('popularity')} AS popularity, {_sql_decimal('vote_average')} AS vote_average,
       CASE WHEN {_sql_decimal('vote_count')} = floor({_sql_decimal('vote_count')})
            THEN CAST({_sql_decimal('vote_count')} AS BIGINT) END AS vote_count,
       video, genres, original_language, overview, spoken_languages, production_companies,
       production_countries, homepage, poster_path, status
FROM film_catalog WHERE adult = 'False'
"""

ADULT_DOMAIN_AUDIT_SQL = """
SELECT adult, id, imdb_id, title FROM film_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

NON_ADULT_FILM_VOTE_HISTOGRAM_SQL = (
    "SELECT k.kaggle_id, "
    + ", ".join(f"count(CASE WHEN r.rating = {v} AND r.userId IS NOT NULL THEN 1 END) AS {c}"
                for v, c in zip(STAR_VALUES, STAR_COLUMNS))
    + f" FROM (SELECT DISTINCT kaggle_id FROM ({CLEAN_CATALOG_SQL}) WHERE kaggle_id IS NOT NULL) k"
    + " LEFT JOIN film_ratings r ON r.movieId = k.kaggle_id GROUP BY k.kaggle_id")

CATALOG_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT id AS id_text, imdb_id, '{c}' AS \"column\", {c} AS text FROM film_catalog "
    f"WHERE adult = 'False' AND {c} IS NOT NULL AND NOT coalesce({rule}, false)"
    for c, rule in [
        ("id", "regexp_full_match(id, '[+-]?[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL"),
        *[(c, f"{_sql_decimal(c)} IS NOT NULL") for c in CATALOG_NUMERIC],
        ("vote_count", f"{_sql_decimal('vote_count')} = floor({_sql_decimal('vote_count')})"),
        ("release_date", "regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND "
                         "try_strptime(release_date, '%Y-%m-%d') IS NOT NULL"),
    ])
