"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the source tables. It returns the documents it keeps; the last
stage returns pieces of training sequences. Between stages the documents are
stored, so a lost executor or a failed stage doesn't repeat the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import without_repeated_lines
from marquee.llm.mixing import DOCUMENT_WEIGHTS, mix
from marquee.llm.packing import default_tokenizer, packed_sequences
from marquee.llm.quality_rules import usable_documents
from marquee.llm.simhash import one_per_group
from marquee.sources.storage import materialize

#: How often the mix may repeat a source to reach its weight.
MIX_EPOCHS = 4


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of use, without the lines their host repeats everywhere. Null and empty texts go."""
    return usable_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document already has; null and empty texts stay as they are."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; all null and empty texts are one group."""
    return one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and repeated as the target weights ask. Null languages and sources are mixed like any other."""
    mixed = mix(docs, None, DOCUMENT_WEIGHTS, MIX_EPOCHS)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and its offset there; a null text is an end mark alone."""
    return packed_sequences(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
