"""Document fingerprints by winnowing.

A text is cut into units, every run of ``GRAM`` units is hashed, and of every
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost one on a
tie, together with its position. Two texts that share a passage of
``GRAM + WINDOW - 1`` units therefore share a kept hash.

Units are words, in short texts and long ones alike, so that a note is found in
a book that quotes it. They are single characters in texts with less than a space
every ``LONGEST_MEAN`` characters, as in scripts written without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.columns import let, text_or_empty

GRAM = 4
WINDOW = 8
LONGEST_MEAN = 32

#: Kept hashes are longs: 31 bits of hash above 32 bits that count down with the position.
_LAST = (1 << 32) - 1


def units(text: Column) -> Column:
    lowered = F.lower(text)
    characters = F.regexp_extract_all(lowered, F.lit("(?s)."), F.lit(0))
    return let(F.split(lowered, r"\s+"), lambda words: F.when(
        F.size(words) * LONGEST_MEAN < F.length(text), characters).otherwise(words))


def _grams(words: Column) -> Column:
    """Hash and position of every gram; a text of fewer units is one gram."""
    def gram(i: Column) -> Column:
        value = F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)])
        return F.shiftleft(value.bitwiseAND(0x7FFFFFFF), 32) + (F.lit(_LAST) - i)

    last = F.greatest(F.size(words) - GRAM, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(
        F.array().cast("array<bigint>"))


def _window_minima(hashes: Column) -> Column:
    """The smallest of each ``WINDOW`` neighbours, from minima over 2, 4, ... neighbours."""
    def widen(minima: Column, step: int) -> Column:
        return let(minima, lambda m: F.zip_with(
            m, F.slice(m, step + 1, F.greatest(F.size(m), F.lit(1))), lambda a, b: F.least(a, b)))

    def minima(h: Column) -> Column:
        out, step = h, 1
        while step < WINDOW:
            out, step = widen(out, step), step * 2
        return F.slice(out, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(1)))

    return let(hashes, minima)


def winnow(text: Column) -> Column:
    """The kept hashes with their positions, in text order; empty for a text without units."""
    return F.array_distinct(_window_minima(let(units(text), _grams)))


def as_text(kept: Column) -> Column:
    """``hash:position`` of every kept gram, comma-joined."""
    return F.array_join(F.transform(kept, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32))), F.lit(":"),
        (F.lit(_LAST) - x.bitwiseAND(_LAST)).cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes, twice, over the hashes of both; 1 if neither has any."""
    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32)))

    def dice(pair: Column) -> Column:
        both = F.size(pair["a"]) + F.size(pair["b"])
        shared = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * shared / both)

    return let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), dice)


def with_next(rows: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by descending ``key``; the last row's is the first row.

    Rows are dealt to ``buckets`` ranges of the key, bounded by its quantiles.
    The first row of a range goes to the range before it as well, so each row
    crosses the network once and no task sees more than its range. Null keys
    count as the lowest. Of rows with equal keys, any may come first.
    """
    key_of = F.coalesce(F.col(key), F.lit(-(1 << 63)).cast("long"))
    keys = rows.select(key_of.alias("k"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = (keys.agg(F.percentile_approx("k", shares, 100 * buckets)).first()[0] or []) if shares else []
    # Two levels: which group of cuts, then which cut in it.
    cuts = sorted(set(cuts))
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]

    def bucket(k: Column) -> Column:
        if not cuts:
            return F.lit(0)
        heads = F.array(*[F.lit(g[0]).cast("long") for g in groups])
        table = F.array(*[F.array(*[F.lit(c).cast("long") for c in g]) for g in groups])
        return let(F.size(F.filter(heads, lambda c: c <= k)), lambda g: F.when(g == 0, 0).otherwise(
            (g - 1) * width + F.size(F.filter(F.get(table, g - 1), lambda c: c <= k))))

    firsts = keys.select("k", bucket(F.col("k")).alias("b")).groupBy("b").agg(F.max("k").alias("k")).collect()
    first = {r.b: r.k for r in firsts}  # at most one row per bucket
    order = sorted(first, reverse=True)
    before = {first[b]: order[i - 1] for i, b in enumerate(order)}
    sent = F.create_map(*[F.lit(x).cast("long" if i % 2 == 0 else "int")
                          for pair in before.items() for i, x in enumerate(pair)]) if before else None
    if sent is None:
        return rows.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(f"next_{c}") for c in columns])
    places = let(F.element_at(sent, key_of), lambda b: F.when(b.isNull(), F.array(
        F.struct(bucket(key_of).alias("bucket"), F.lit(False).alias("guest")))).otherwise(F.array(
            F.struct(bucket(key_of).alias("bucket"), F.lit(False).alias("guest")),
            F.struct(b.alias("bucket"), F.lit(True).alias("guest")))))
    along = Window.partitionBy("_at.bucket").orderBy("_at.guest", F.desc("_key"))
    return (rows.withColumns({"_key": key_of, "_at": F.explode(places)})
            .withColumns({f"next_{c}": F.lead(c).over(along) for c in columns})
            .where(~F.col("_at.guest")).drop("_key", "_at"))


def edited_texts(docs: DataFrame, buckets: int) -> DataFrame:
    """Each document beside a copy whose last third is the start of the next document.

    Takes ``doc_id``, ``text`` and ``kept``; adds ``edited``, ``next_text`` and ``next_kept``.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    return with_next(docs, "doc_id", ["text", "kept"], buckets).withColumn("edited", F.concat(
        F.left("text", F.length("text") - third), F.left("next_text", third)))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, of a partly rewritten copy of each, and
    how alike they are: a measure of what the fingerprints recognise."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", text_or_empty().alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = edited_texts(docs.withColumn("kept", winnow(F.col("text"))), buckets)
    return (pairs.withColumn("edited_kept", winnow(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("kept")).alias("fingerprint"),
                    as_text(F.col("edited_kept")).alias("edited_fingerprint"),
                    likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                    likeness(F.col("kept"), F.col("next_kept")).alias("near_next")))
