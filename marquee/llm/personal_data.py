"""Personal data in texts: by form, and by the contexts in which it occurs.

Emails, IP addresses, card and phone numbers are found by their form. These
entities are the seeds of a search by context. The words before them are lexical
patterns, which also introduce identifiers that no form explains, such as phone
numbers in an unusual notation. A pattern that mostly introduces personal data is
trusted, and so are the identifiers after it. Wherever these occur again, they
support further patterns, which lead to further identifiers in the next round.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import let, row_key, running, text_or_empty
from marquee.sources.storage import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
#: Forms by kind. Possessive quantifiers and the starts of runs keep long texts linear.
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: What could be an identifier: a word with a digit, and digit groups after it, also in brackets.
CANDIDATE = (r"(?<![\p{L}\p{N}])(?:\((?=\p{N}))?+\p{L}*+\p{N}"
             r"(?:[._@+:/-]?+[\p{L}\p{N}]|(?<=\p{N})[\x20()-]{1,3}+\p{N})*+")
#: The last two words of a text (or the only one), in its last characters.
CONTEXT, CONTEXT_CHARS = r"(?<!\S)((?:\S++\s++)?\S++)\s*+$", 80


class Search(NamedTuple):
    """How far the search by context goes."""

    rounds: int = 3  # times that found identifiers support new patterns
    least_support: float = 5  # different trusted identifiers that a pattern needs
    confidence: float = 0.8  # share of trusted ones among all that a pattern introduces
    least_length: int = 6  # characters of an identifier; years and small numbers are shorter


def matches(text: Column, form: str) -> Column:
    """All matches as ``start, end, value, before``; offsets count code points, ``before`` ends where the match starts."""
    def before(found: Column, i: Column) -> Column:
        # The two matches before this one are words of its context as well.
        parts = [F.get(found[name], i - back) for back in (2, 1, 0) for name in ("gaps", "values")][:-1]
        return F.right(F.concat_ws("", *[F.right(p, F.lit(CONTEXT_CHARS)) for p in parts]), F.lit(CONTEXT_CHARS))

    def located(found: Column) -> Column:
        sizes = F.transform(found["values"], lambda v, i: F.length(v) + F.length(F.get(found["gaps"], i)))
        return let(running(sizes, F.lit(0), lambda a, b: a + b), lambda ends: F.transform(
            found["values"], lambda v, i: F.struct(
                (F.get(ends, i + 1) - F.length(v)).alias("start"), F.get(ends, i + 1).alias("end"), v.alias("value"),
                before(found, i).alias("before"))))

    return let(F.struct(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("values"),
                        F.split(text, form, -1).alias("gaps")), located)


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """Entities of all kinds by form: ``start, rank, end, value, before``, sorted; ``rank`` is the kind's place in ``KINDS``."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value"),
            m["before"].alias("before")))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _context(before: Column) -> Column:
    return F.translate(F.lower(F.regexp_extract(before, CONTEXT, 1)), "123456789", "0" * 9)


def _instance(value: Column) -> Column:
    """Names an identifier in any notation: only its letters and digits count."""
    return F.xxhash64(F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def confident_patterns(seeds: DataFrame, others: DataFrame, search: Search = Search()) -> DataFrame:
    """``pattern, rank`` of the contexts that introduce personal data of a kind.

    ``seeds`` has ``pattern, value, rank``, ``others`` has ``pattern, value``.
    A seed is trusted fully, any other identifier as much as the best pattern
    before it. Repeated occurrences count once.
    """
    trusted = materialize(seeds.select(_instance(F.col("value")).alias("instance"), "rank", F.lit(1.0).alias("trust"))
                          .distinct(), "trusted-identifiers")
    edges = seeds.select("pattern", "value").unionByName(others.select("pattern", "value")).where("pattern != ''")
    edges = materialize(edges.select("pattern", _instance(F.col("value")).alias("instance")).distinct(), "pattern-identifiers")
    # A pattern can't have more support than identifiers.
    sizes = materialize(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
                        .where(F.col("size") >= search.least_support), "pattern-sizes")
    edges = materialize(edges.join(sizes, "pattern", "left_semi"), "pattern-identifiers")
    count, patterns = -1, None
    for _ in range(search.rounds):
        support = edges.join(trusted, "instance").groupBy("pattern", "rank").agg(F.sum("trust").alias("support"))
        patterns = materialize(support.where(F.col("support") >= search.least_support).join(sizes, "pattern").select(
            "pattern", "rank", (F.col("support") / F.col("size")).alias("trust")).where(F.col("trust") >= search.confidence),
            "trusted-patterns")
        before, count = count, patterns.count()
        if count == before:
            break
        found = edges.join(patterns, "pattern").select("instance", "rank", "trust")
        trusted = materialize(trusted.unionByName(found).groupBy("instance", "rank").agg(F.max("trust").alias("trust")),
                              "trusted-identifiers")
    return patterns.select("pattern", "rank")


def find_personal_data(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """One row per document: ``doc_id``, ``entities`` found by form and ``spans``, those and the ones found by context.

    Both are arrays of ``start, rank, end``. A null text counts as empty.
    Spans found by context never overlap entities found by form.
    """
    text = text_or_empty()
    known = entities(text)
    free = F.filter(matches(text, CANDIDATE), lambda m: F.length(m["value"]) >= search.least_length)
    found = docs.select("doc_id", row_key().alias("_row"), known.alias("known"), free.alias("free")).withColumn(
        "free", F.filter("free", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))))
    found = materialize(found.select(
        "doc_id", "_row", F.transform("known", lambda k: F.struct(
            k["start"], k["rank"], k["end"], k["value"], _context(k["before"]).alias("pattern"))).alias("known"),
        F.transform("free", lambda m: F.struct(
            m["start"], m["end"], m["value"], _context(m["before"]).alias("pattern"))).alias("free")), "identifiers")
    others = found.select("_row", F.explode("free").alias("x")).select("_row", "x.*")
    patterns = confident_patterns(found.select(F.explode("known").alias("x")).select("x.*"), others, search)
    added = materialize(others.join(patterns, "pattern").groupBy("_row").agg(
        F.collect_set(F.struct("start", "rank", "end")).alias("added")), "context-spans")
    bare = F.transform("known", lambda k: F.struct(k["start"].alias("start"), k["rank"].alias("rank"), k["end"].alias("end")))
    return found.join(added, "_row", "left").select(
        "doc_id", bare.alias("entities"),
        F.when(F.col("added").isNull(), bare).otherwise(F.array_sort(F.concat(bare, "added"))).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, and the places of all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(rank: int, kind: str) -> Column:
        return F.size(F.filter("entities", lambda e: e["rank"] == rank)).cast("bigint").alias(f"n_{kind}")

    counts = [count(rank, kind) for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("entities")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
