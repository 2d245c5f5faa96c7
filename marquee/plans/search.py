"""Keyword search over the catalog's titles, taglines and plots.

The index holds one row per word and film with the word's weight for that film
(BM25): rare words weigh more, and so do words that a short text repeats. A
film's rank in a search is the sum of the weights of the words searched for.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import films
from marquee.sources.raw import read_catalog
from marquee.sources.sinks import publish_table
from marquee.sources.storage import materialize, output_root

SEARCHED = ["title", "original_title", "tagline", "overview"]
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon repeating a word stops to matter, and how much a long text lowers each word.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def _composed():
    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return composed


def words(text: Column) -> Column:
    """The runs of letters, marks and digits in a text, lower-cased, with accents in their composed form."""
    return F.regexp_extract_all(F.lower(_composed()(text)), F.lit(WORD), F.lit(0))


def word_weights(texts: DataFrame) -> DataFrame:
    """``term, kaggle_id, occurrences, score`` of films' texts ``kaggle_id, text``; equal texts of a film count once."""
    found = texts.where("kaggle_id is not null and text is not null").distinct().select(
        "kaggle_id", F.explode(words(F.col("text"))).alias("term"))
    counts = materialize(found.groupBy("kaggle_id", "term").agg(F.count(F.lit(1)).alias("occurrences")), "film-words")
    lengths = materialize(counts.groupBy("kaggle_id").agg(F.sum("occurrences").alias("length")), "film-lengths")
    # Stored, so that the join can split a word that nearly every film has.
    spread = materialize(counts.groupBy("term").agg(F.count(F.lit(1)).alias("films")), "word-films")
    total = lengths.agg(F.count(F.lit(1)).alias("films"), F.avg("length").alias("length")).first()
    rarity = F.log(1 + (F.lit(total["films"]) - F.col("films") + 0.5) / (F.col("films") + 0.5))
    relative = F.col("length") / F.lit(total["length"])
    damping = REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    score = rarity * (REPEATS + 1) * F.col("occurrences") / (F.col("occurrences") + damping)
    return counts.join(lengths, "kaggle_id").join(spread, "term").select(
        "term", "kaggle_id", "occurrences", score.alias("score"))


def best_matches(index: DataFrame, query: str, most: int = 10) -> DataFrame:
    """The ``most`` films that match the words of ``query`` best: ``kaggle_id, score``."""
    spark = index.sparkSession
    wanted = spark.range(1).select(words(F.lit(query)).alias("words")).first()["words"]
    return (index.where(F.col("term").isin(wanted)).groupBy("kaggle_id").agg(F.sum("score").alias("score"))
            .orderBy(F.desc("score"), "kaggle_id").limit(most))


def film_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace table ``film_search_index`` and return it.

    Its files are sorted by word, so a search reads only those that can hold
    its words; a very common word spans several.
    """
    catalog = films.clean_catalog_rows(read_catalog(spark, base_dir))
    texts = catalog.select("kaggle_id", F.explode(F.array(*SEARCHED)).alias("text"))
    index = word_weights(texts).repartitionByRange("term", "kaggle_id").sortWithinPartitions("term", "kaggle_id")
    return spark.read.parquet(publish_table(index, output_root(spark), "film_search_index"))


FILM_SEARCH_INDEX_SQL = f"""
WITH texts AS (
    SELECT DISTINCT kaggle_id, unnest([{', '.join(SEARCHED)}]) AS text
    FROM ({films.CLEAN_CATALOG_SQL}) WHERE kaggle_id IS NOT NULL),
words AS (
    SELECT kaggle_id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS term
    FROM texts WHERE text IS NOT NULL),
counts AS (SELECT term, kaggle_id, count(*) AS f FROM words GROUP BY ALL),
sized AS (SELECT *, sum(f) OVER (PARTITION BY kaggle_id) AS l, count(*) OVER (PARTITION BY term) AS n FROM counts),
total AS (SELECT count(DISTINCT kaggle_id) AS films, sum(f) / count(DISTINCT kaggle_id) AS length FROM counts)
SELECT term, kaggle_id, f AS occurrences,
       ln(1 + (films - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / length)) AS score
FROM sized, total
"""
