"""Packing documents into training sequences of a fixed length.

Documents become token ids. Whole windows are cut off first; what is left of
each document is shorter than a window, so a histogram over the lengths
1..window describes the rest of the corpus, however large. Combinations of up
to three lengths that fill a window exactly are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram. The counts are rounded down, and the few pieces left over are packed
greedily. Only this plan over lengths is made on the driver; Spark numbers the
pieces of each length and deals them to the planned places.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import running_total, shuffled
from marquee.sources.storage import materialize

WINDOW = 1024
SEPARATOR = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text before merging; no token spans two of these pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"


@cache
def _encoder(path: str):
    """The encoding that a tokenizer file describes, once per worker process.

    The file spells each byte of a token as one character: a printable one as
    itself, the others in order as the characters from 256 on. Added tokens,
    such as the end of a text, are found in texts as the tokenizer finds them.
    """
    import tiktoken

    described = json.loads(Path(path).read_text(encoding="utf-8"))
    added = {t["content"]: t["id"] for t in described["added_tokens"]}
    shown = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    others = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, closed by the separator id, into whole windows and a rest.

    Returns ``doc_id, copy, origin, start, length, ids, doc_tokens``; ``ids`` holds
    little-endian unsigned 32-bit ids. A null text counts as empty and so
    leaves the separator alone. Other columns of ``docs`` are not kept.

    ``copy`` numbers the rows, not gapless: the pieces of repeated rows stay
    apart. Store the pieces before using the number twice. A text that follows
    its own copy is not encoded again, and ``origin`` is the first copy's number.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            held, last, ids, origin = 0, None, b"", 0
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"]):
                text, copy = text.as_py() or "", copy.as_py()
                if text != last:
                    ids, last, origin = array("I", [*encode(text, allowed_special="all"), SEPARATOR]).tobytes(), text, copy
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    for column, value in zip(rows, (doc_id.as_py(), copy, origin, at // 4, len(piece) // 4, piece, len(ids) // 4)):
                        column.append(value)
                    held += len(piece)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)
                    rows, held = [[] for _ in names], 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)

    names = ["doc_id", "copy", "origin", "start", "length", "ids", "doc_tokens"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("copy"), "text").mapInArrow(
        cut, "doc_id bigint, copy bigint, origin bigint, start bigint, length bigint, ids binary, doc_tokens bigint")


def combinations(window: int, histogram: np.ndarray) -> np.ndarray:
    """Up to three lengths, padded with 0, that add up to ``window``; only lengths that occur."""
    there = np.flatnonzero(histogram)
    there = there[there < window]
    a, b = np.meshgrid(there, np.append(there, 0), indexing="ij")
    c = window - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    found = np.stack([a[fits], b[fits], c[fits]], axis=1)
    return found[(found[:, 2] == 0) | (histogram[found[:, 2]] > 0)]


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that
    the lengths used come as near as possible to ``histogram``.

    Accelerated projected gradient; the matrix has three ones a column and is
    never built. Columns are scaled by what the histogram can supply.
    """
    used = histogram.astype(float)
    used[0] = 0.0
    supply = np.where(combos > 0, used[combos], np.inf).min(axis=1)
    scale = np.sqrt(np.maximum(supply, 1e-9))

    def lengths(x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(used))
        for k in range(combos.shape[1]):
            out += np.bincount(combos[:, k], weights=x * scale, minlength=len(used))
        out[0] = 0.0
        return out

    def back(r: np.ndarray) -> np.ndarray:
        return scale * r[combos].sum(axis=1)

    v = np.ones(len(combos))
    for _ in range(20):  # the largest curvature, by power iteration
        v = back(lengths(v))
        largest = np.linalg.norm(v)
        v /= max(largest, 1e-30)
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0.0, y - back(lengths(y) - used) / (1.02 * largest))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x * scale


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are filled that way.

    ``histogram[n]`` counts the pieces of ``n`` tokens. Every piece is used
    exactly once. The plan's size is bounded by the window, not by the corpus.
    """
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combos = combinations(window, left)
    if len(combos):
        counts = np.floor(repeat_counts(combos, left) + 1e-6).astype(np.int64)
        for i in np.argsort(-counts, kind="stable"):
            lengths = [int(n) for n in combos[i] if n]
            n = min([int(counts[i]), *(int(left[a]) // lengths.count(a) for a in set(lengths))])
            if n <= 0:
                continue
            for a in lengths:
                left[a] -= n
            plan.append((tuple(lengths), n))
    while left.any():  # the longest piece first, then the longest that still fits
        room, lengths = window, []
        free = left.copy()
        while room and (fit := np.flatnonzero(free[:room + 1])).size:
            lengths.append(int(fit[-1]))
            free[fit[-1]] -= 1
            room -= int(fit[-1])
        n = min(int(left[a]) // lengths.count(a) for a in set(lengths))
        for a in lengths:
            left[a] -= n
        plan.append((tuple(lengths), n))
    return plan


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece its sequence and its offset there.

    ``pieces`` needs ``doc_id, copy, start, length`` with lengths from 1 to
    ``window``; its other columns are kept. It should be a stored table, as it
    is read three times. Adds ``sequence_id`` and ``offset``.
    """
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    runs: dict[int, list[tuple[int, int, int]]] = {n: [] for n in range(window + 1)}
    sequence, dealt = 0, np.zeros(window + 1, np.int64)
    for lengths, n in packing_plan(histogram, window):
        offset = 0
        for a in lengths:
            runs[a].append((int(dealt[a]), sequence - int(dealt[a]), offset))
            dealt[a] += n
            offset += a
        sequence += n
    places = {a: np.array(r, np.int64) for a, r in runs.items() if r}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            ids, offsets = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for a in np.unique(length):
                own, table = length == a, places[int(a)]
                run = np.searchsorted(table[:, 0], rank[own], "right") - 1
                ids[own], offsets[own] = rank[own] + table[run, 1], table[run, 2]
            kept = [batch[i] for i, name in enumerate(batch.schema.names) if name != "_rank"]
            names = [name for name in batch.schema.names if name != "_rank"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids), pa.array(offsets)],
                                             [*names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    ranked = running_total(
        pieces.withColumns({"_order": F.xxhash64("doc_id", "start", "copy"), "_one": F.lit(1).cast("bigint")}),
        ["length"], "_order", ["doc_id", "start", "copy"], "_one", "_rank").drop("_order", "_one")
    ranked = ranked.select(*pieces.columns, "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(deal, f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids.

    Places are found without the ids. These join their places last, once for all
    copies of a document that follow each other.
    """
    pieces = materialize(token_pieces(docs, tokenizer, window), "pieces")
    ids = pieces.where(F.col("copy") == F.col("origin")).select("origin", "start", "ids")
    return pack_pieces(pieces.drop("ids"), window).join(shuffled(ids), ["origin", "start"]).select(
        "doc_id", "copy", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, each piece by its CRC."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, default_tokenizer())
    digests = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_pieces(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
