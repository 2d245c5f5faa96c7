"""Importance resampling: draw the documents that look most like a target text.

Texts are described by their words and pairs of neighbouring words, hashed into
buckets. A bucket's gain tells how much more common it is in the target than in
the corpus. A document weighs the mean gain of its features; with a random
term from a hash of its key added, the highest scores are a weighted draw
without replacement.

A first pass over the texts counts buckets. Its result, one number per bucket
however large the corpus, turns into gains that a second pass averages.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import flat_words, portions
from marquee.sources.storage import materialize

#: Everything but letters, digits and characters beyond ASCII, after lower-casing.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7


def text_features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the row and bucket of every feature: all words, then all pairs."""
    words, rows = flat_words(pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS))
    coded = words.dictionary_encode()
    code, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    sums = [crc32(w) for w in spelled]
    together = rows[1:] == rows[:-1]
    pairs = pa.array((code[:-1] * len(spelled) + code[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(spelled), 1))
    spaced = [b" " + w for w in spelled]
    joined = np.fromiter((crc32(spaced[b], sums[a]) for a, b in zip(first.tolist(), second.tolist())), np.int64, len(first))
    found = np.concatenate([np.array(sums, np.int64)[code], joined[pairs.indices.to_numpy()]]) % buckets
    return np.bincount(rows, minlength=len(texts)), np.concatenate([rows, rows[1:][together]]), found


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start, end in portions(batch["text"]):
                total += np.bincount(text_features(batch["text"][start:end], buckets)[2], minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's shares in target and corpus, one added to every count."""
    s, t = corpus + 1.0, target + 1.0
    return np.floor(1000 * np.log(t * s.sum() / (s * t.sum()))).astype(np.int64)


def weight(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features; 0 without any."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def average(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for start, end in portions(texts):
            n_words, rows, buckets = text_features(texts[start:end], len(gains))
            n = np.bincount(rows, minlength=end - start)
            total = np.bincount(rows, gains[buckets], end - start).astype(np.int64)  # whole numbers, exact as doubles
            parts.append(np.stack([n_words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], fields=list(kind))

    return F.arrow_udf(average, "n_words bigint, n_features bigint, weight bigint")(text)


def noise(key: Column, seed: int = SEED) -> Column:
    """A draw from the Gumbel distribution in thousandths, fixed by the key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance_ranks(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
                     least_words: int = LEAST_WORDS) -> DataFrame:
    """Score every document by likeness to the texts of ``target`` and rank those drawn.

    Returns ``doc_id, n_words, n_features, weight, score, rank``, one row per
    row of ``docs``; other columns are not kept. Drawn is the given share of the
    documents with enough words; the others have no rank. A null text has no
    words. Ties go to the smaller ``doc_id``, nulls first; repeated rows are
    ranked one after the other.

    Scores are whole numbers within a few ten thousand of 0, so the number of
    documents per score is a small table. It tells how many documents lie
    above a score, and each score is numbered on its own.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(docs.select("doc_id", weight(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise(F.col("doc_id"))).alias("score")), "importance")
    enough = F.col("n_words") >= least_words
    counts = sorted(((r["score"], r["count"]) for r in scored.where(enough).groupBy("score").count().collect()), reverse=True)
    draw = share_percent * sum(n for _, n in counts) // 100
    above, before = [], 0
    for score, n in counts:
        if before < draw:
            above.append((score, before))
        before += n
    ahead = docs.sparkSession.createDataFrame(above, "score bigint, ahead bigint")
    order = Window.partitionBy("score", "enough").orderBy("doc_id")
    numbered = scored.withColumn("enough", enough).withColumn("place", F.row_number().over(order))
    rank = F.when(F.col("enough"), F.col("ahead") + F.col("place"))
    return (numbered.join(F.broadcast(ahead), "score", "left").withColumn("rank", F.when(rank <= draw, rank))
            .select("doc_id", "n_words", "n_features", "weight", "score", "rank"))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
             least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents drawn for their likeness to ``target``, all columns unchanged.

    Rows that share a ``doc_id`` stay together if one of them is drawn.
    """
    drawn = importance_ranks(docs, target, share_percent, least_words).where(F.col("rank").isNotNull())
    drawn = drawn.select(F.col("doc_id").alias("drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn"]), "left_semi")


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents by their likeness to the benchmark texts, the drawn quarter ranked."""
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    return importance_ranks(*tables).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))
