"""Sharding by a hierarchical weighted hash tree.

A fleet is a tree: regions hold racks, racks hold shards, and each shard has a
weight. A document descends level by level. At each level every child draws an
exponential waiting time from the hash of (key, child), divided by the child's
weight, and the shortest draw wins. Raising a child's weight shortens only its
own draws, so documents move only into subtrees whose weight rose or out of
subtrees whose weight fell; all others stay where they are.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import extras_apart, let, running_total, text_or_empty

ROOT = "fleet"


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_fleet(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, numbered from 0 and filled rack by rack."""
    return [Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i) for i in range(shards)]


def with_new_region(fleet: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The fleet with one more shard, which opens a region of its own: every
    document that moves then moves into that shard."""
    number = max((s.shard for s in fleet), default=-1) + 1
    return [*fleet, Shard(f"grown{number}", f"grown{number}", number, weight)]


def _tree(fleet: list[Shard]) -> Column:
    """Map of node path to its children and their weights."""
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in fleet:
        if s.weight > 0:
            region, rack = f"{ROOT}/{s.region}", f"{ROOT}/{s.region}/{s.rack}"
            children[ROOT][region] += s.weight
            children[region][rack] += s.weight
            children[rack][f"{rack}/{s.shard}"] += s.weight
    if not children:
        raise ValueError("a fleet needs a shard of positive weight")
    entries = []
    for node, below in children.items():
        entries += [F.lit(node), F.array(*[
            F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in below.items()])]
    return F.create_map(*entries)


def place(key: Column, fleet: list[Shard]) -> Column:
    """The path ``fleet/region/rack/shard`` of the shard that ``key`` falls to.

    Equal keys fall to the same shard; null is a key like any other.
    """
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("wait"), child["node"].alias("node"))

    def descend(node: Column) -> Column:
        return F.array_min(F.transform(F.element_at(tree, node), draw))["node"]

    tree = _tree(fleet)
    return let(descend(F.lit(ROOT)), lambda region: let(descend(region), descend))


def shard_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1).cast("int")


@extras_apart("doc_id")
def shard_documents(docs: DataFrame, fleet: list[Shard], key: str = "doc_id") -> DataFrame:
    """Put every row on a shard, with a slot there that is gapless from 0.

    Adds ``region``, ``rack``, ``shard`` and ``slot`` to the columns of
    ``docs`` (columns of these names are replaced). Repeated rows get the same
    shard and slots of their own; a null key is placed like any other value.
    """
    parts = F.split("_path", "/")
    placed = (docs.drop("region", "rack", "shard", "slot")
              .withColumn("_path", place(F.col(key), fleet))
              .withColumns({"region": parts[1], "rack": parts[2], "shard": parts[3].cast("int"),
                            "_order": F.xxhash64(F.lit("slot"), key), "_one": F.lit(1).cast("long")})
              .drop("_path"))
    return running_total(placed, ["shard"], "_order", [key], "_one", "slot").drop("_order", "_one")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents on 24 equal shards, and where each would lie with a 25th.

    Size is the text's UTF-8 bytes plus 8; a null text counts as empty.
    """
    fleet = even_fleet(24)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text_or_empty()) + 8).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"))
    return shard_documents(docs, fleet).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(place(F.col("doc_id"), with_new_region(fleet))).alias("grown_shard"), "region", "rack")
