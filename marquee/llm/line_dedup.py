"""Removal of lines that repeat an earlier line of the corpus, up to one changed word.

Two lines match if they are equal, however short, or if both are long enough and
one word added, removed or replaced turns one into the other; case and spacing
don't count. In scripts written without spaces every character is a word. Lines meet in their
deletion neighbourhoods: a line is hashed once as a whole and once without each
word. Lines that agree without the word at the same place differ in that word;
a line that equals another without one of its words lacks that word. The words of
the two lines are then compared, and the earliest line of a group is kept.

Only lines that could match need their neighbourhood. One changed word leaves
the first or the second half of a line as it was, so lines first meet by their
halves, and each says in which half the changed word must lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import extras_apart, let, running, shuffled, text_or_empty
from marquee.sources.storage import materialize

#: In shorter lines one changed word changes what is said, so only equal ones match.
LEAST_WORDS = 5
#: The same for lines in scripts without spaces, where a word has about two characters.
LEAST_CHARACTERS = 10
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

FIRST, SECOND = 0, 1


def line_words(line: Column) -> Column:
    apart = F.when(F.octet_length(line) > F.length(line), F.regexp_replace(line, UNSPACED, " $0 ")).otherwise(line)
    return F.array_remove(F.split(F.lower(apart), r"\s+"), "")


def _long_enough(words: Column, line: Column) -> Column:
    """Whether a line may match another that has one word changed."""
    spaced = (F.octet_length(line) == F.length(line)) | ~line.rlike(UNSPACED)
    return (F.size(words) >= LEAST_CHARACTERS) | ((F.size(words) >= LEAST_WORDS) & spaced)


def _with_document(docs: DataFrame) -> DataFrame:
    """Adds ``_doc``, which names a row by id and text; equal rows count as one."""
    return docs.withColumn("_doc", F.xxhash64(F.col("doc_id"), F.col("text")))


def _order() -> Column:
    """Place of a line in the corpus, as one number: by document id, then downwards. Null ids come first.

    Different documents of one id follow each other by the hash ``_doc``.
    """
    document = F.pmod("_doc", F.lit(9 * 10**8)) * F.lit(10**10) + F.col("line")
    return (F.coalesce("doc_id", F.lit(-(1 << 63))).cast("decimal(19,0)") * F.lit(str(10**19)).cast("decimal(20,0)")
            + document.cast("decimal(19,0)")).cast("decimal(38,0)")


def _half_hashes(words: Column) -> Column:
    """Hashes of the first and last words, up to the middle and one before it:
    lines whose lengths differ by one have a length in common."""
    n = F.size(words)
    return F.array(*[
        F.xxhash64(F.lit(side), F.slice(words, 1 if side == FIRST else n - size + 1, size))
        for side in (FIRST, SECOND) for size in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int"))])


def _word_hash(word: Column, at: Column) -> Column:
    return F.xxhash64(word, at.cast("int"))


def _neighbourhood(words: Column, changed: Column) -> Column:
    """``variant, hole`` for the whole line (hole -1, with its ``content``) and for the line without each word that
    may have changed.

    A variant is the XOR of its words' hashes with their places. ``before``
    joins the words up to a place, ``after`` those from it on, moved one down.
    """
    def xor(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b)

    def build(line: Column) -> Column:
        w, n = line["words"], F.size(line["words"])
        before = running(F.transform(w, lambda x, i: _word_hash(x, i)), F.lit(0).cast("bigint"), xor)
        moved = running(F.transform(w, lambda x, i: _word_hash(x, i - 1)), F.lit(0).cast("bigint"), xor)
        first = F.when(F.array_contains(line["changed"], FIRST), F.lit(0)).otherwise(F.floor((n - 1) / 2).cast("int"))
        last = F.when(F.array_contains(line["changed"], SECOND), n - 1).otherwise(F.floor((n + 1) / 2).cast("int"))
        return let(F.struct(before.alias("before"), moved.alias("moved")), lambda s: F.concat(
            F.array(F.struct(F.element_at(s["before"], -1).alias("variant"), F.lit(-1).alias("hole"),
                             F.array_join(w, " ").alias("content"))),
            F.transform(F.sequence(first, last), lambda i: F.struct(
                F.get(s["before"], i).bitwiseXOR(F.element_at(s["moved"], -1)).bitwiseXOR(F.get(s["moved"], i + 1))
                .alias("variant"), i.alias("hole"), F.lit(None).cast("string").alias("content")))))

    return let(F.struct(words.alias("words"), changed.alias("changed")), build)


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word added, removed or replaced."""
    def rest_agrees(x: Column) -> Column:
        # Past the first difference, the longer array skips a word; equally long ones both do.
        a, b, at = x["a"], x["b"], x["at"].cast("int")
        return (at == 0) | (F.slice(a, F.greatest(at, F.lit(1)) + (F.size(a) >= F.size(b)).cast("int"), F.size(a))
                            == F.slice(b, F.greatest(at, F.lit(1)) + (F.size(b) >= F.size(a)).cast("int"), F.size(b)))

    return let(F.struct(a.alias("a"), b.alias("b")), lambda x: let(F.struct(
        x["a"].alias("a"), x["b"].alias("b"),
        F.array_position(F.zip_with(x["a"], x["b"], lambda v, w: v.eqNullSafe(w)), False).alias("at")), rest_agrees))


def _lines(docs: DataFrame) -> DataFrame:
    """Hashes of every line that isn't blank; ``halves`` is null for short ones."""
    lines = docs.select("_doc", "doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content"))
    words = lines.where(F.col("content").rlike(r"\S")).withColumn("words", line_words(F.col("content")))
    return words.select(
        "_doc", "line", _order().alias("at"), F.xxhash64("words").alias("whole"),
        F.when(_long_enough(F.col("words"), F.col("content")), _half_hashes(F.col("words"))).alias("halves"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``_doc, line`` of every line that repeats an earlier one, counted from 0."""
    docs = _with_document(docs.select("doc_id", "text"))
    lines = materialize(_lines(docs), "lines")
    firsts = materialize(lines.groupBy("whole").agg(F.min("at").alias("first")), "first-lines")
    lines = materialize(lines.join(shuffled(firsts), "whole"), "ordered-lines")
    copies = lines.where(F.col("at") > F.col("first")).select("_doc", "line")

    originals = lines.where(F.col("at") == F.col("first"))
    halves = originals.select("_doc", "line", "whole", F.posexplode("halves").alias("which", "half"))
    shared = materialize(halves.groupBy("half").agg(F.min("whole").alias("a"), F.max("whole").alias("b"))
                         .where(F.col("a") != F.col("b")).select("half"), "shared-halves")
    # A shared first half leaves the change to the second, and the other way round.
    close = (halves.join(shuffled(shared), "half").select("_doc", F.struct(
        "line", F.when(F.col("which") < 2, SECOND).otherwise(FIRST).alias("changed")).alias("x"))
        .groupBy("_doc").agg(F.collect_set("x").alias("close")))
    picked = docs.join(shuffled(materialize(close, "close-lines")), "_doc").dropDuplicates(["_doc"]).select(
        "_doc", "doc_id", F.split("text", "\n").alias("lines"), F.explode(F.array_distinct("close.line")).alias("line"), "close")
    variants = materialize(picked.select(
        "_doc", "line", _order().alias("at"), F.explode(_neighbourhood(
            line_words(F.get("lines", F.col("line"))),
            F.transform(F.filter("close", lambda x: x["line"] == F.col("line")), lambda x: x["changed"]))).alias("v"))
        .select("_doc", "line", "at", "v.variant", "v.hole", "v.content"), "line-variants")

    # Replaced words: the same place left out. Added words: one line is the other without a word.
    replaced = variants.where("hole >= 0").groupBy("variant", "hole").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    whole = variants.where("hole < 0").select("variant", F.col("at").alias("first"), F.lit(-1).alias("hole"))
    shorter = variants.where("hole >= 0").groupBy("variant").agg(F.min("at").alias("first"))
    by_place = materialize(replaced.where(F.col("first") < F.col("last")).select("variant", "hole", "first"), "replaced-words")
    near = (variants.join(shuffled(by_place), ["variant", "hole"]).where(F.col("at") > F.col("first"))
            .unionByName(variants.where("hole >= 0").join(shuffled(materialize(whole.drop("hole"), "whole-lines")), "variant")
                         .where(F.col("at") > F.col("first")))
            .unionByName(variants.where("hole < 0").join(shuffled(materialize(shorter, "shortened-lines")), "variant")
                         .where(F.col("at") > F.col("first")), allowMissingColumns=True))
    pairs = materialize(near.select("_doc", "line", "at", "first").distinct(), "line-pairs")
    contents = variants.where("hole < 0").select("at", "content")
    checked = (pairs.join(shuffled(contents), "at")
               .join(shuffled(contents.select(F.col("at").alias("first"), F.col("content").alias("earlier"))), "first")
               .where(one_word_apart(F.split("content", " "), F.split("earlier", " "))))
    return copies.unionByName(checked.select("_doc", "line")).distinct()


def line_decisions(docs: DataFrame) -> DataFrame:
    """``_doc`` and ``repeated``, the sorted numbers of its repeated lines; only documents that have any."""
    return materialize(repeated_lines(docs).groupBy("_doc").agg(F.sort_array(F.collect_set("line")).alias("repeated")),
                       "repeated-lines")


@extras_apart("doc_id", "text")
def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat earlier ones; other columns are unchanged.

    Documents of which nothing is left are dropped. Rows that equal an earlier
    row in id and text are treated like it. A null or empty text stays as it is.
    """
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_repeated", i))
    joined = _with_document(docs).join(
        shuffled(line_decisions(docs).withColumnRenamed("repeated", "_repeated")), "_doc", "left").withColumn("_kept", F.when(
            F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    return (joined.where(F.col("_repeated").isNull() | (F.trim("_kept") != ""))
            .select(*[F.col("_kept").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat earlier lines of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = _with_document(docs).select("doc_id", "_doc", F.size(F.split(text_or_empty(), "\n")).alias("n_lines"))
    return counted.join(line_decisions(docs), "_doc", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"))
