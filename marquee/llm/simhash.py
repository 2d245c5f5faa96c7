"""Near-duplicate documents by SimHash and anchor points.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Documents whose fingerprints differ in few bits are linked,
and links are followed transitively.

Candidates meet at anchors. The fingerprint is cut into three segments; of up
to ``MAX_BITS`` differing bits, at least one segment has at most a third. The
anchors of a segment are the words of a covering code: a Hamming code over 15
of its bits beside all values of the others, so every value lies within one
bit of an anchor. A fingerprint is sent to each anchor within that radius plus
the segment's share of differing bits. The nearest anchor of one fingerprint
thus also has every other that could be linked to it, and fingerprints are
compared only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import extras_apart, shuffled
from marquee.operators.graph import component_edges
from marquee.sources.storage import materialize

SHINGLE = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
CODED = 15  # bits of a segment under the Hamming code
RADIUS = 1
#: Fingerprints at one anchor that one task compares with all others there.
CROWD = 20_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Majority vote, bit by bit, of the shingles' XXH64 hashes; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # both treat ASCII only
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    joined = b" ".join(words)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, its 64-bit ``fingerprint`` as a signed long, and ``content``, a hash of the text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64)), batch["content"]],
                                             ["doc_id", "fingerprint", "content"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("content")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint, content bigint")


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Which of the coded bits to flip to reach the code word next to a value, from 1; 0: none."""
    out = np.zeros(len(values), np.int64)
    for bit in range(CODED):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def _nearest(values: np.ndarray) -> np.ndarray:
    s = _syndrome(values)
    return values ^ np.where(s > 0, 1 << np.maximum(s - 1, 0), 0)


def _flips(width: int, reach: int) -> list[np.ndarray]:
    """By syndrome: the changes of at most ``reach`` bits that lead from a value to an anchor."""
    masks = np.array([sum(1 << b for b in bits) for n in range(reach + 1)
                      for bits in combinations(range(width), n)], np.int64)
    own = _syndrome(masks)
    return [masks[own == s] for s in range(CODED + 1)]


def _segment(fingerprints: np.ndarray, k: int) -> np.ndarray:
    first, width = SEGMENTS[k]
    return (fingerprints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)


def anchored(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint at every anchor within reach, as ``anchor, fingerprint``."""
    reach = RADIUS + max_bits // len(SEGMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = [_flips(width, reach) for _, width in SEGMENTS]
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for k in range(len(SEGMENTS)):
                part = _segment(values, k)
                own = _syndrome(part)
                for s in np.unique(own):
                    at = part[own == s][:, None] ^ flips[k][s][None, :]
                    who = np.repeat(values[own == s], at.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((at.ravel() << 2 | k).astype(np.int32)), pa.array(who)], ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "anchor int, fingerprint bigint")


def _links_at_anchor(k: int, anchor: int, part: int, parts: int, there: np.ndarray, max_bits: int
                     ) -> Iterator[tuple[int, int]]:
    """Links that connect all close fingerprints at an anchor: fewer than there are fingerprints."""
    group, bits = np.arange(len(there)), there.view(np.uint64)
    for i in np.flatnonzero((_nearest(_segment(there, k)) == anchor) & (bits % np.uint64(parts) == part)):
        close = np.bitwise_count(bits ^ bits[i]) <= max_bits
        if np.count_nonzero(close) > 1:
            groups = np.unique(group[close])
            if len(groups) > 1:
                yield from ((int(there[groups[0]]), int(there[g])) for g in groups[1:])
                group[np.isin(group, groups)] = groups[0]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that connect whatever ``max_bits`` or fewer bits connect.

    Where more than ``CROWD`` fingerprints meet at an anchor, several tasks
    each compare a share of them with all.
    """
    sent = anchored(distinct, max_bits)
    crowded = materialize(sent.groupBy("anchor").count().where(F.col("count") > CROWD).select(
        "anchor", F.ceil(F.col("count") / CROWD).cast("int").alias("parts")), "crowded-anchors")
    dealt = (sent.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            pairs = [pair for at, end in zip([0, *cuts], [*cuts, rows.shape[1]]) if end - at > 1
                     for pair in _links_at_anchor(int(rows[0, at]) & 3, int(rows[0, at]) >> 2, int(rows[1, at]),
                                                  int(rows[2, at]), rows[3, at:end], max_bits)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = np.empty((4, 0), np.int64)
        for batch in batches:
            new = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("anchor", "part", "parts", "fingerprint")])
            held = np.concatenate([held, new], axis=1)
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1])) if held.size else []
            if len(last):  # the last anchor may go on in the next batch
                yield found(held[:, :last[-1] + 1])
                held = held[:, last[-1] + 1:]
        if held.size:
            yield found(held)

    return (dealt.select("anchor", "part", "parts", "fingerprint").repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part").mapInArrow(run, "a bigint, b bigint"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of ``docs``, and each different one with ``first``, its smallest id, and the ``root`` of its group."""
    own = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    stars = component_edges(links(distinct, max_bits)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = materialize(distinct.join(stars, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    return own, rooted


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id reachable over links.

    One row per row of ``docs``. Equal fingerprints are compared once. Rows
    with a null id take part, but give no component their id.
    """
    own, rooted = _grouped(docs, shingle, max_bits)
    ids = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    labels = materialize(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return own.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def text_groups(docs: DataFrame) -> DataFrame:
    """``content, root``: every different text, by its hash, with the group of near duplicates it belongs to."""
    own, rooted = _grouped(docs, SHINGLE, MAX_BITS)
    return own.join(rooted, "fingerprint").select("content", "root").distinct()


@extras_apart("doc_id", "text")
def one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, all columns unchanged.

    Different documents that share an id stay apart. A group without any id
    leaves one document as well, and repeated rows leave one.
    """
    own, rooted = _grouped(docs, shingle, max_bits)
    heads = materialize(own.join(rooted.select("fingerprint", "root"), "fingerprint").groupBy("root").agg(
        F.min("doc_id").alias("_head"), F.coalesce(F.min_by("content", "doc_id"), F.min("content")).alias("_content"))
        .select("_head", "_content").distinct(), "group-heads")
    named = docs.withColumn("_text", F.xxhash64("text"))
    return (named.join(shuffled(heads), named["doc_id"].eqNullSafe(heads["_head"]) & (named["_text"] == heads["_content"]),
                       "left_semi").dropDuplicates(["doc_id", "_text"]).select(*[f"`{c}`" for c in docs.columns]))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
