"""Fill-in-the-middle training examples.

A text is cut at two places into prefix, middle and suffix, and put together
again with the middle last, so that a model learns to fill a gap. The cuts fall
between units: a run of letters or any other single character. The number of
units is counted first; a pattern made for the row then takes the wanted number
of units for the prefix and for the middle. Its groups are possessive, so one
match without any backtracking finds all three parts, however long the text.

All random draws come from a hash of the document's key: a rerun cuts alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import let, text_or_empty

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents left as they are, and percent of the others with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the hash of seed and key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def example(text: Column, key: Column, seed: int = 1) -> Column:
    """The example made of ``text``: a struct of ``n`` units, ``form``, ``output``,
    and the characters of prefix and middle.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text unchanged, which empty texts and texts that hold one of
    the three marks always are. ``text`` must not be null.
    """
    h1, h2, h3, h4 = _draws(key, seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (h3 % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(h4 % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))

    def output(cut: Column) -> Column:
        units = [F.concat(F.lit(f"((?:{UNIT}){{"), n.cast("string"), F.lit("}+)"))
                 for n in (F.least(cut["a"], cut["b"]), F.abs(cut["a"] - cut["b"]))]
        order = (F.when(cut["form"] == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
                 .otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"))
        made = F.when(cut["form"] == "plain", text).otherwise(
            F.regexp_replace(text, F.concat(F.lit(r"(?s)\A"), *units, F.lit(r"(.*)\z")), order))
        return F.struct(cut["n"].alias("n"), cut["form"].alias("form"), made.alias("output"))

    def measured(made: Column) -> Column:
        p, s, m = (F.locate(mark, made["output"]).cast("bigint") for mark in (PREFIX, SUFFIX, MIDDLE))
        mark = len(PREFIX)
        return F.struct(
            made["n"].alias("n"), made["form"].alias("form"), made["output"].alias("output"),
            F.when(made["form"] == "psm", s - p - mark).when(made["form"] == "spm", m - p - mark).alias("prefix_chars"),
            F.when(made["form"] != "plain", F.length(made["output"]) - m - mark + 1).alias("middle_chars"))

    count = F.regexp_count(text, F.lit(UNIT)).cast("bigint")
    cuts = let(count, lambda n: F.struct(n.alias("n"), form.alias("form"), (h1 % (n + 1)).alias("a"), (h2 % (n + 1)).alias("b")))
    return let(let(cuts, output), measured)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    def parts(*marks: str) -> Column:
        return F.lit(r"(?s)\A" + "(.*?)".join(marks) + r"(.*)\z")

    return (F.when(form == "psm", F.regexp_replace(output, parts(PREFIX, SUFFIX, MIDDLE), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, parts(SUFFIX, PREFIX, MIDDLE), F.lit("$2$3$1")))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", into: str = "example", seed: int = 1) -> DataFrame:
    """Add each document's example as column ``into``, which replaces one of that name.

    All other columns and all rows stay; a null text counts as empty. Equal
    rows, and rows with a null key and equal texts, get equal examples.
    """
    return docs.withColumn(into, example(text_or_empty(), F.col(key), seed))


def document_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document by its digest, beside the
    digest of the text that it gives back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    made = F.col("example")
    return fill_in_middle(docs).select(
        "doc_id", made["n"].alias("n"), made["form"].alias("form"), made["prefix_chars"].alias("prefix_chars"),
        made["middle_chars"].alias("middle_chars"), F.sha2(made["output"], 256).alias("output_sha256"),
        F.sha2(restored(made["output"], made["form"]), 256).alias("restored_sha256"))


#: DuckDB: the examples by lists of units instead of one match.
DOCUMENT_EXAMPLES_SQL = """
WITH units AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h,
         regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS u FROM documents),
draws AS (
  SELECT *, len(u) AS n, ('0x' || h[1:8])::BIGINT % (len(u) + 1) AS a, ('0x' || h[9:16])::BIGINT % (len(u) + 1) AS b,
         CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                   OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form FROM units),
parts AS (
  SELECT *, array_to_string(u[1:least(a, b)], '') AS p, array_to_string(u[least(a, b) + 1:greatest(a, b)], '') AS m,
         array_to_string(u[greatest(a, b) + 1:], '') AS s FROM draws)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(p) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(m) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        ELSE '<S>' || s || '<P>' || p || '<M>' || m END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
