"""Mixing sources to target weights.

Sources form a tree: domains hold languages, languages hold sources. The token
budget goes down the tree by weight. A branch that can't use its share, because
it has too few tokens even when repeated, passes the rest to its siblings in
proportion to their weights; only what all of them can't use goes back up.
Each leaf then takes a prefix of its documents in a seeded order, and starts
over in a new order, an epoch, when it has been through all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.columns import running_total, text_or_empty
from marquee.operators.relational import unused
from marquee.sources.storage import materialize

LEVELS = ("domain", "lang", "source")
SEED = 11


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes a token, and one that ends the document."""
    return (F.ceil(F.octet_length(text_or_empty(text)) / 4) + 1).cast("bigint")


def text_form(text: str = "text") -> Column:
    """A document's domain by its form: a note, an article or a long read."""
    length = F.length(text_or_empty(text))
    return F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("long read")


def _weight(weights: dict[str, float], path: Column) -> Column:
    """The weight named for a path such as ``article/en``, else 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.element_at(table, path), F.lit(1.0))


def share_out(branches: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its branches by ``weight``, none above its ``capacity``.

    With the branches in order of capacity per weight, those that fill up come
    first; the others get what is left, by weight. Branches of weight 0 get nothing.
    """
    group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    fullest = group.orderBy(F.col("capacity") / F.col("weight"), "path")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    usable = branches.where(F.col("weight") > 0)
    rated = usable.withColumn("_rate", (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
                              / F.sum("weight").over(onward))
    fills = F.col("_rate") * F.col("weight") >= F.col("capacity")
    return (rated.withColumn("_open", F.min(F.when(~fills, F.struct(F.col("capacity") / F.col("weight"), "path", "_rate")))
                             .over(group)["_rate"])
            .withColumn("budget", F.when(fills, F.col("capacity")).otherwise(F.col("_open") * F.col("weight")))
            .drop("_rate", "_open"))


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[str, float], epochs: float) -> DataFrame:
    """Budget of every leaf. ``leaves`` has the levels and ``tokens``; a path's weight is relative to its siblings."""
    paths = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    shared: DataFrame | None = None
    for depth in range(1, len(LEVELS) + 1):
        own = list(LEVELS[:depth])
        branches = paths.groupBy(*own).agg(F.sum("capacity").alias("capacity")).withColumn("path", F.concat_ws("/", *own))
        branches = branches.withColumn("weight", _weight(weights, F.col("path")))
        above = own[:-1]
        branches = (branches.withColumn("budget", F.lit(float(budget))) if shared is None
                    else branches.join(shared.select(*above, "budget"), above))
        shared = share_out(branches, above)
    return shared.join(leaves, list(LEVELS)).select(*LEVELS, "tokens", "budget")


def full_epoch_budget(leaves: DataFrame, weights: dict[str, float], epochs: float) -> float:
    """The least budget that gives every leaf all its tokens once, unless its weight is 0.

    From the leaves up, each branch needs what its own branches take once the
    one shortest of weight has enough.
    """
    branches = leaves.select(*LEVELS, F.col("tokens").cast("double").alias("need"),
                             (F.col("tokens") * float(epochs)).alias("capacity"))
    for depth in range(len(LEVELS), 0, -1):
        own = list(LEVELS[:depth])
        weighed = branches.withColumn("weight", _weight(weights, F.concat_ws("/", *own)))
        used = F.col("weight") > 0
        group = Window.partitionBy(*own[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        level = F.max(F.when(used, F.col("need") / F.col("weight"))).over(group)
        branches = weighed.withColumn("taken", F.when(used, F.least(level * F.col("weight"), "capacity"))).groupBy(
            *own[:-1]).agg(F.coalesce(F.sum("taken"), F.lit(0.0)).alias("need"), F.sum("capacity").alias("capacity"))
    return branches.first()["need"]


def mix(docs: DataFrame, budget: float | None, weights: dict[str, float], epochs: float = 1.0,
        domain: Column | None = None, tokens: Column | None = None, seed: int = SEED) -> DataFrame:
    """Add ``form``, the document's domain, and ``copies``: how often the mix takes it; those it doesn't take are left out.

    ``docs`` has ``doc_id, text, lang, source``; null levels count as an empty
    name. ``budget`` is a share of all tokens; without one, the mix is as small
    as it can be with every document in it. ``epochs`` bounds how often a
    leaf is repeated. A leaf's last document may exceed its budget. Rows that
    share an id are taken or left together.
    """
    levels = {"domain": domain if domain is not None else text_form(), "lang": F.col("lang"), "source": F.col("source")}
    named = [F.coalesce(v.cast("string"), F.lit("")) for v in levels.values()]
    rows = materialize(docs.select(
        "doc_id", *[v.alias(k) for k, v in zip(LEVELS, named)],
        (tokens if tokens is not None else estimated_tokens()).alias("tokens")), "mix-rows")
    leaves = materialize(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    amount = (full_epoch_budget(leaves, weights, epochs) if budget is None
              else budget * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    budgets = materialize(leaf_budgets(leaves, amount, weights, epochs).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens")).alias("rounds"),
        (F.col("budget") % F.col("tokens")).alias("rest")), "mix-budgets")

    def order(rounds: str = "rounds") -> Column:
        return F.xxhash64(F.lit(seed), F.col(rounds), F.col("doc_id"))

    # The seeded order is that of a hash, so a prefix is all below the hash of its last document.
    ordered = rows.join(budgets, list(LEVELS)).withColumn("_order", order())
    taken = running_total(ordered, list(LEVELS), "_order", ["doc_id"], "tokens", "_before").where("_before < rest")
    cuts = materialize(budgets.join(taken.groupBy(*LEVELS).agg(F.max("_order").alias("cut")), list(LEVELS), "left")
                       .select(*LEVELS, "rounds", "cut"), "mix-cuts")
    *free, rounds, cut = unused(docs, *LEVELS, "rounds", "cut")
    copies = F.col(rounds) + F.coalesce(order(rounds) <= F.col(cut), F.lit(False)).cast("bigint")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("copies", "form")]
    return (docs.withColumns(dict(zip(free, named))).join(cuts.toDF(*free, rounds, cut), free)
            .select(*others, F.col(free[0]).alias("form"), copies.alias("copies")).where("copies > 0"))


#: Long reads and English count twice among their siblings; sources count alike.
DOCUMENT_WEIGHTS = {"long read": 2.0, "note/en": 2.0, "article/en": 2.0, "long read/en": 2.0}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training mix as large as the corpus: which documents it takes, and how many times."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix(docs, 1.0, DOCUMENT_WEIGHTS, epochs=4).select(
        "doc_id", F.col("form").alias("domain"), "lang", "source", estimated_tokens().alias("tokens"), "copies")
