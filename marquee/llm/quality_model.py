"""A quality classifier over document statistics.

Each text becomes a few statistics: how its characters, words and lines are
distributed. Random Fourier features of them approximate a Gaussian kernel, so
a linear model can follow curved boundaries. Every partition sums its share of
the normal equations; the sums are added up and solved as ridge regression.
Isotonic regression on labelled rows held back from that fit then turns the
model's values into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import materialize

FOURIER = 256
RIDGE = 1e-3
SEED = 7
#: One in this many training rows calibrates the scores instead of fitting the model.
CALIBRATION = 5
BINS = 1000
THRESHOLD = 0.3

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:'\"()-"


def statistics(text: str) -> list[float]:
    """Numbers that describe a text whatever its language; all finite, also without words."""
    raw = text.encode()
    share = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    runs = list(zip(words, words[1:], words[2:]))
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        np.log1p(len(raw)), np.log1p(len(words)), share[65:91].sum(), share[97:123].sum(), share[48:58].sum(),
        share[128:].sum(), share[list(SYMBOLS)].sum(), share[ord("!")], share[list(MARKS)].sum(), share[ord("|")],
        np.log1p(sum(map(len, words)) / n), len(set(words)) / n, max(Counter(words).values(), default=0) / n,
        len(set(runs)) / max(1, len(runs)), np.log1p(len(words) / max(1, len(lines))),
        len(set(lines)) / max(1, len(lines)),
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of each text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([statistics(t.as_py() or "") for t in batch["text"]], pa.list_(pa.float64()))],
                ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")


def _fourier(mean: np.ndarray, std: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Features whose inner products approximate a Gaussian kernel of the standardised statistics."""
    rng = np.random.default_rng(SEED)
    weights = rng.normal(size=(len(mean), FOURIER)) / np.sqrt(len(mean))
    phases = rng.uniform(0, 2 * np.pi, FOURIER)

    def features(x: np.ndarray) -> np.ndarray:
        z = np.clip((x - mean) / std, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / FOURIER) * np.cos(z @ weights + phases)])

    return features


def _solve(rows: DataFrame, features: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Ridge weights from normal equations that every partition sums for itself."""
    size = FOURIER + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                z = features(np.stack(batch["x"]))
                total += z.T @ np.hstack([z, batch["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"i": range(size), "sums": list(total)})

    parts = (rows.select("x", "label").mapInPandas(sums, "i int, sums array<double>").groupBy("i")
             .agg(F.array(*[F.sum(F.get("sums", F.lit(j))) for j in range(size + 1)]).alias("sums")).collect())
    total = np.zeros((size, size + 1))
    for row in parts:  # one row per feature
        total[row["i"]] = row["sums"]
    ridge = RIDGE * max(1.0, total[0, 0]) * np.eye(size)
    ridge[0, 0] = 1e-9
    return np.linalg.solve(total[:, :size] + ridge, total[:, size])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame, trains: Column) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every row of ``docs``: how likely its label is 1.

    ``labels`` holds ``doc_id, label``; rows where ``trains`` holds teach the
    model, all of them. Null labels are left out. Without any, scores are 0.5.
    """
    found = materialize(with_statistics(docs), "text-statistics")
    taught = materialize(found.join(labels.where(F.col("label").isNotNull() & trains), "doc_id").withColumn(
        "calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0), "labelled-statistics")
    dims = len(statistics(""))
    one = taught.agg(F.count(F.lit(1)).alias("n"), *[f(F.get("x", F.lit(i))).alias(f"{name}{i}") for i in range(dims)
                                                     for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    if not one["n"]:
        return found.select("doc_id", F.lit(0.5).alias("score"))
    mean, std = (np.array([one[f"{name}{i}"] for i in range(dims)]) for name in ("mean", "std"))
    features = _fourier(mean, np.maximum(std, 1e-6))
    weights = _solve(taught.where(~F.col("calibrates")), features)

    def scored(rows: DataFrame, key: str, turn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                raw = features(np.stack(batch["x"])) @ weights if len(batch) else np.empty(0)
                yield pd.DataFrame({key: batch[key], "score": turn(raw)})

        return rows.select(key, "x").mapInPandas(run, f"{key} {rows.schema[key].dataType.simpleString()}, score double")

    def clipped(raw: np.ndarray) -> np.ndarray:
        return np.clip((raw + 0.5) / 2, 0, 1)

    bins = (scored(taught.where("calibrates"), "label", clipped)
            .groupBy(F.floor(F.col("score") * BINS).alias("bin"))
            .agg(F.avg("score").alias("at"), F.avg("label").alias("value"), F.count(F.lit(1)).alias("n")).toPandas()
            .sort_values("bin"))  # at most BINS + 1 rows
    if len(bins):
        at, steps = bins["at"].to_numpy(), isotonic(bins["value"].to_numpy(float), bins["n"].to_numpy(float))
    else:
        at, steps = np.array([0.25, 0.75]), np.array([0.0, 1.0])

    def calibrated(raw: np.ndarray) -> np.ndarray:
        x = clipped(raw)
        return 0.99 * np.interp(x, at, steps) + 0.01 * x  # the second part keeps the order within a step

    return scored(found, "doc_id", calibrated)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids never teaches the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
