"""Removal of passages that an earlier document already has.

A window is a run of 13 words. A word goes if some window over it also starts
in a document with a smaller id. Most windows occur once, and they should not
travel: a first pass over the texts fills a count-min sketch. Every task counts
into its own sketch, the sketches are merged, and the merged one never counts a
window too low. A second pass sends on only the windows that it counts twice or
more, and these are compared exactly. The sketch decides how much is compared,
never what is removed.

The sketch has a fixed size, as every task holds a copy of it. Its counters stop
at two, so two bits each are enough: seen, and seen again. Once a corpus has
several times more windows than the sketch has cells, most windows are sent on;
``bits`` makes it larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import flat_words, portions
from marquee.llm.columns import shuffled
from marquee.operators.relational import unused

WINDOW = 13
#: Cells in each row of the sketch, as a power of two, and the multipliers that make its rows.
SKETCH_BITS = 28
ROW_KEYS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Bytes of a row that are merged at a time.
BLOCK = 1 << 13
#: Text whose windows are held at once, beside the sketch.
TEXT_BYTES = 2 << 20

def window_hashes(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every window; words are split at ASCII white space."""
    from xxhash import xxh3_64_intdigest

    words, rows = flat_words(pc.ascii_split_whitespace(texts))
    coded = words.dictionary_encode()
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    own = np.fromiter(map(xxh3_64_intdigest, spelled), np.uint64, len(spelled))[coded.indices.to_numpy()]
    n = max(len(own) - window + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for k in range(window):  # a polynomial over the words, all windows at once
        hashes *= np.uint64(0x2545F4914F6CDD1D)
        hashes += own[k:n + k]
    hashes ^= hashes >> np.uint64(32)
    first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(texts)))])
    inside = rows[:n] == rows[window - 1:]
    return hashes[inside], rows[:n][inside], (np.arange(n) - first[rows[:n]])[inside]


class Sketch:
    """Count-min sketch whose counters stop at two, as one bit plane for seen and one for seen again."""

    def __init__(self, bits: int = SKETCH_BITS):
        self.bits = bits
        self.once, self.again = np.zeros((2, len(ROW_KEYS), (1 << bits) // 8), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row, key in enumerate(ROW_KEYS):
            cells = np.sort((hashes * key) >> np.uint64(64 - self.bits))
            new = np.diff(cells, prepend=cells[:1] + np.uint64(1)) != 0
            _set(self.again[row], cells[~new])
            cells = cells[new]
            _set(self.again[row], cells[_get(self.once[row], cells)])
            _set(self.once[row], cells)


def _get(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (plane[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _set(plane: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of ``cells``, which are sorted."""
    if len(cells):
        at = (cells >> np.uint64(3)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        plane[at[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8), starts)


def repeated_cells(docs: DataFrame, window: int = WINDOW, bits: int = SKETCH_BITS) -> np.ndarray:
    """The merged sketch's plane of cells counted twice or more: 64 MB at 28 bits, whatever the corpus."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(bits)
        for batch in batches:
            for start, end in portions(batch["text"], TEXT_BYTES):
                sketch.add(window_hashes(batch["text"][start:end], window)[0])
        once, again = sketch.once.reshape(-1, BLOCK), sketch.again.reshape(-1, BLOCK)
        for part in np.array_split(np.flatnonzero(once.any(axis=1)), 16):
            yield pa.RecordBatch.from_arrays([pa.array(part), *(
                pa.array([plane[i].tobytes() for i in part], pa.binary()) for plane in (once, again))], ["block", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, *planes in zip(*(batch[c].to_pylist() for c in ("block", "once", "again"))):
                once, again = (np.frombuffer(p, np.uint8) for p in planes)
                if block in merged:
                    had, had_again = merged[block]
                    once, again = once | had, again | had_again | once & had
                merged[block] = once, again
        yield pa.RecordBatch.from_arrays([pa.array(merged, pa.int64()), pa.array(
            [again.tobytes() for _, again in merged.values()], pa.binary())], ["block", "again"])

    # As few sketches as keep every core busy, since each has the full size.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    filled = docs.select("text").coalesce(cores).mapInArrow(fill, "block bigint, once binary, again binary")
    plane = np.zeros((len(ROW_KEYS) * (1 << bits) // 8 // BLOCK, BLOCK), np.uint8)
    for part in filled.repartition("block").mapInArrow(merge, "block bigint, again binary").toArrow().to_batches():
        for block, again in zip(part["block"].to_pylist(), part["again"]):
            plane[block] = np.frombuffer(again.as_buffer(), np.uint8)
    return plane.reshape(len(ROW_KEYS), -1)


def repeated_windows(docs: DataFrame, window: int = WINDOW, bits: int = SKETCH_BITS) -> DataFrame:
    """Where windows start that also start in a document with a smaller id.

    Returns ``id, tag, starts``, at most one row per document: its id (a null id
    counts as the smallest), 16 bits of its text's hash, which tell documents of
    one id apart, and word numbers.

    A task that sees a window in several documents decides it for all but the
    first of them; these travel under a key of their own. So a passage in a
    third of all documents leaves each task once, and no group of equal windows
    grows with its copies.
    """
    seen = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, bits))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch[c].to_numpy() for c in ("id", "tag"))
            for start, end in portions(batch["text"], TEXT_BYTES):
                hashes, rows, at = window_hashes(batch["text"][start:end], window)
                maybe = np.ones(len(hashes), bool)
                for plane, key in zip(seen.value, ROW_KEYS):
                    maybe[maybe] = _get(plane, (hashes[maybe] * key) >> np.uint64(64 - bits))
                hashes, rows, at = hashes[maybe], rows[maybe] + start, at[maybe]
                order = np.lexsort((ids[rows], hashes))
                new = np.diff(hashes[order], prepend=~hashes[order][:1]) != 0
                smallest = np.empty(len(rows), np.int64)
                smallest[order] = ids[rows][order][np.flatnonzero(new)][np.cumsum(new) - 1]
                own, place = ids[rows], at << 16 | tags[rows]
                known = own > smallest
                hashes[known] = np.stack([own, place])[:, known].astype(np.uint64).T @ ROW_KEYS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.where(known, ~place, place)), pa.array(hashes.view(np.int64))], ["id", "place", "hash"])

    tag = F.pmod(F.hash("text"), F.lit(1 << 16)).cast("bigint")
    found = docs.select(_id().alias("id"), tag.alias("tag"), "text").mapInArrow(select, "id bigint, place bigint, hash bigint")
    open_ids = F.when(F.col("place") >= 0, F.col("id"))  # a negative place is decided
    place = F.when(F.col("place") >= 0, F.col("place")).otherwise(F.bitwise_not("place"))
    return (found.withColumn("first", F.min(open_ids).over(Window.partitionBy("hash")))
            .where((F.col("place") < 0) | (F.col("id") > F.col("first")))
            .groupBy("id", (place % (1 << 16)).alias("tag"))
            .agg(F.collect_list(F.shiftright(place, 16).cast("int")).alias("starts")))


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))


def without_windows(text: Column, starts: Column, window: int = WINDOW) -> Column:
    """Struct of ``n_words``, ``n_removed`` and ``kept``: the words outside the windows that begin at ``starts``."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows: list[tuple[int, int, bytes]] = []
        for text, at in zip(texts, starts):
            words = (text.as_py() or "").encode().split()  # at ASCII white space only
            n = len(words)
            if at.is_valid:
                ends = np.zeros(n + 1, np.int64)
                first = at.values.to_numpy()
                np.add.at(ends, first, 1)
                np.add.at(ends, first + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
            rows.append((n, n - len(words), b" ".join(words)))
        n_words, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], fields=list(kind))

    return F.arrow_udf(cut, "n_words bigint, n_removed bigint, kept string")(text, starts)


def remove_repeated_passages(docs: DataFrame, into: str = "passages", window: int = WINDOW, bits: int = SKETCH_BITS) -> DataFrame:
    """Add each document's text without repeated passages as column ``into``,
    which replaces one of that name: a struct of ``n_words, n_removed, kept``.

    All rows and other columns stay. ``kept`` joins the remaining words by one
    space; a null text has none. Documents that share an id don't take words
    from each other. A null ``doc_id`` counts as the smallest.
    """
    key, tag, starts = unused(docs, "id", "tag", "starts")
    found = repeated_windows(docs, window, bits).toDF(key, tag, starts)
    same = (_id() == F.col(key)) & (F.pmod(F.hash("text"), F.lit(1 << 16)) == F.col(tag))
    return (docs.join(shuffled(found), same, "left").withColumn(into, without_windows(F.col("text"), F.col(starts), window))
            .drop(*{key, tag, starts} - {into}))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have, by digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.col("passages")
    return remove_repeated_passages(docs).select(
        "doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"),
        F.sha2(kept["kept"], 256).alias("kept_sha256"))
