"""Which source to believe for a film's runtime, budget and revenue."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.truth import agreement, believed, source_reliability
from marquee.plans import films
from marquee.sources.raw import read_catalog, read_records
from marquee.sources.sinks import publish_table
from marquee.sources.storage import materialize, output_root

SOURCES = ["first scrape", "later scrape", "catalog", "second listing"]
FIGURES = {"runtime": "running_time", "budget": "budget", "revenue": "box_office"}
#: Figures this close are the same one, rounded.
TOLERANCE = 0.01


def stated_figures(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``imdb_id, figure, stated``: what each source says, in the order of ``SOURCES``; zeros are unknown.

    A later scrape and a second listing count only where they are another record or film id.
    """
    def known(name: str) -> Column:
        return F.when(F.col(name) > 0, F.col(name))

    def figures(table: DataFrame, columns: list[str], place: str, name: str) -> DataFrame:
        return table.select("imdb_id", F.col(place).alias(f"{name} at"), F.struct(*[
            known(c).alias(figure) for figure, c in zip(FIGURES, columns)]).alias(name))

    first, later = (figures(films.clean_records(records, latest), list(FIGURES.values()), "rec_ord", name).where("imdb_id is not null")
                    for latest, name in ((False, SOURCES[0]), (True, SOURCES[1])))
    listed = figures(films.clean_catalog_rows(catalog).where("imdb_id rlike '^tt'"), list(FIGURES), "kaggle_id", "own")
    listings = listed.groupBy("imdb_id").agg(*[x.alias(n) for name, pick, by in (
        (SOURCES[2], F.min_by, F.min), (SOURCES[3], F.max_by, F.max)) for n, x in (
            (name, pick("own", "own at")), (f"{name} at", by("own at")))])
    rows = materialize(first.join(later, "imdb_id", "full").join(listings, "imdb_id", "full"), "stated-figures")
    own = [F.col(f"`{name}`") for name in SOURCES]
    for i in (1, 3):
        own[i] = F.when(F.col(f"`{SOURCES[i]} at`") != F.col(f"`{SOURCES[i - 1]} at`"), own[i])
    stated = F.array(*[F.struct(F.lit(f).alias("figure"), F.array(*[c[f] for c in own]).alias("stated")) for f in FIGURES])
    return rows.select("imdb_id", F.explode(stated).alias("x")).select("imdb_id", "x.*").where(F.size(F.array_compact("stated")) > 0)


def trusted_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every film and figure the value to believe, the sources that state it and how probable it is.

    How often each source is right is learned from the films with three or more
    sources and published as ``source_reliability``.
    """
    stated = stated_figures(read_records(spark, base_dir), read_catalog(spark, base_dir))
    rows = materialize(stated.withColumn("pattern", agreement(F.col("stated"), TOLERANCE)), "figure-patterns")
    counts = rows.groupBy("figure", "pattern").agg(F.count(F.lit(1)).alias("n")).collect()  # a few dozen patterns a figure
    verdicts, learned = [], []
    for figure in FIGURES:
        own = [r for r in counts if r["figure"] == figure]
        patterns = np.array([r["pattern"] for r in own], int).reshape(-1, len(SOURCES))
        n = np.array([r["n"] for r in own], float)
        reliability = source_reliability(patterns, n)
        learned += [(figure, source, float(share), int(n[patterns[:, i] >= 0].sum()))
                    for i, (source, share) in enumerate(zip(SOURCES, reliability))]
        verdicts += [(figure, p.tolist(), *believed(p, reliability)) for p in patterns]
    publish_table(spark.createDataFrame(learned, "figure string, source string, reliability double, figures bigint"),
                  output_root(spark), "source_reliability")
    chosen = spark.createDataFrame(verdicts, "figure string, pattern array<int>, best int, probability double")
    names = F.array(*map(F.lit, SOURCES))
    return rows.join(F.broadcast(chosen), ["figure", "pattern"]).select(
        "imdb_id", "figure", F.get("stated", F.col("best")).alias("value"),
        F.filter(names, lambda s, i: F.get("pattern", i) == F.col("best")).alias("sources"), "probability")
