"""Rules that reject unusable documents and strip lines a host repeats.

Two rules look at a document alone: it is too short, or mostly made of
repeated phrases. The third compares documents: a line found in a large share of
the different documents of one host is boilerplate, such as a licence note. It is removed,
and a document left with little else is rejected.

Copies of one document are no evidence of boilerplate. A line therefore counts
once per group of near duplicates, however many documents the group has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import extras_apart, row_key, shuffled
from marquee.llm.simhash import text_groups
from marquee.sources.storage import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: A line in more than this share of a host's different documents is boilerplate, on small hosts from this number on.
MOST_SHARE = 0.05
LEAST_DOCUMENTS = 10
#: Shorter lines, such as headings, give a text its form and stay however common they are.
LEAST_LINE_WORDS = 4
#: A document must keep this share of its words.
LEAST_LEFT = 0.3

_DIGITS = re.compile(r"\d+")


def line_hash(line: str) -> int:
    """Hash of a line without regard to case, spacing and numbers."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(_DIGITS.sub("0", " ".join(line.lower().split()))) - (1 << 63)


def repeated_words(words: list) -> int:
    """Words that lie in a run of three found twice or more, the first time included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    again = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= again
    return int(covered.sum())


def text_counts(text: str) -> dict:
    """Counts of one text; ``lines`` holds its different lines with hash and words."""
    words = text.encode().split()  # splits at ASCII space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    sized: dict[int, int] = {}
    for line in lines:
        h = line_hash(line)
        sized[h] = sized.get(h, 0) + len(line.encode().split())
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "lines": [{"line": h, "words": n} for h, n in sized.items()],
    }


_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _counted(docs: DataFrame, host: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_counts(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_row"], batch["_host"], batch["_text"],
                 *[pa.array([x[c] for x in found], pa.int64()) for c in _COUNTS],
                 pa.array([x["lines"] for x in found], _LINES)], ["doc_id", "_row", "_host", "_text", *_COUNTS, "lines"])

    return docs.select("doc_id", row_key().alias("_row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
                       F.xxhash64("text").alias("_text"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, _row string, _host string, _text bigint, "
        + ", ".join(f"{c} bigint" for c in _COUNTS) + ", lines array<struct<line: bigint, words: bigint>>")


def _in_many(lines: DataFrame, unit: str, limits: DataFrame) -> DataFrame:
    """``_host, line`` of the lines that at least ``limit`` different values of ``unit`` have."""
    return (lines.select("_host", "line", unit).distinct().groupBy("_host", "line").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= LEAST_DOCUMENTS).join(limits, "_host").where(F.col("n") > F.col("limit")).select("_host", "line"))


def boilerplate_lines(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """``_host, line`` of the lines that too many different documents of a host have.

    A line in few different texts is in few groups as well, so only documents
    with a line in many are grouped, one of each text.
    """
    limits = materialize(counted.select("_host", "_text").distinct().groupBy("_host").agg(F.greatest(
        F.lit(LEAST_DOCUMENTS - 1), MOST_SHARE * F.count(F.lit(1))).alias("limit")), "host-limits")
    long = F.filter("lines", lambda x: x["words"] >= LEAST_LINE_WORDS)
    lines = counted.select("_host", "_row", "_text", F.explode(F.transform(long, lambda x: x["line"])).alias("line"))
    frequent = materialize(_in_many(lines, "_text", limits), "frequent-lines")
    found = materialize(lines.join(frequent, ["_host", "line"]), "frequent-line-places")
    samples = materialize(found.groupBy("_text").agg(F.min("_row").alias("_row")).select("_row"), "frequent-line-texts")
    groups = materialize(text_groups(docs.select("doc_id", "text", row_key().alias("_row")).join(
        shuffled(samples), "_row", "left_semi")), "text-groups")
    grouped = found.select("_host", "line", "_text").distinct().join(
        shuffled(groups.withColumnRenamed("content", "_text")), "_text")
    return _in_many(grouped, "root", limits)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``removed``, the hashes of boilerplate lines.

    A null text counts as empty and fails; null hosts count as one host.
    """
    counted = materialize(_counted(docs, host), "text-counts")
    common = materialize(boilerplate_lines(docs, counted), "boilerplate-lines")
    removed = (counted.select("_host", "_row", F.explode("lines.line").alias("line")).join(common, ["_host", "line"])
               .groupBy("_row").agg(F.collect_set("line").alias("removed")))
    gone = F.aggregate(F.filter("lines", lambda x: F.array_contains("removed", x["line"])), F.lit(0).cast("bigint"),
                       lambda total, x: total + x["words"])
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (counted.join(materialize(removed, "removed-lines"), "_row", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.coalesce(gone, F.lit(0)) >= LEAST_LEFT * F.col("n_words")))
            .drop("lines", "_host", "_text"))


@extras_apart("doc_id", "text", "source")
def usable_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines; other columns are unchanged."""
    names = docs.columns
    verdicts = materialize(judge(docs, host).where("kept").select("_row", "removed").dropDuplicates(["_row"]), "usable")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, removed in zip(batch["text"].to_pylist(), batch["_removed"].to_pylist()):
                gone = set(removed or ())
                texts.append("\n".join(x for x in text.split("\n") if not x.strip(SPACES) or line_hash(x) not in gone)
                             if gone else text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names], names)

    kept = docs.withColumn("_row", row_key()).join(
        shuffled(verdicts.withColumnRenamed("removed", "_removed")), "_row")
    return kept.select(*names, "_removed").mapInArrow(strip, docs.schema)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    found = judge(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *_COUNTS, "base_failed", "kept", F.size(F.coalesce("removed", F.array())).alias("n_common_lines"))
