"""Continuous first-record-per-film dedup of scraped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.records import film_records, parse_records, with_film_id
from marquee.sources.raw import RECORDS_SCHEMA
from marquee.streaming.arrivals import arrived
from marquee.streaming.sink import BatchTable, file_stream, latest_per_key

DEDUP_SCHEMA = "imdb_id STRING, rec_ord BIGINT, group_size BIGINT"


def run_record_dedup(spark: SparkSession, source: str, state: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Keep, per film id, the eligible record with the smallest ``rec_ord``
    seen so far and the group size, from record files arriving under
    ``source`` in any order.

    Spark keeps the per-film minimum and count as streaming state; a record
    arriving after a later-ordered one of its film replaces it.
    """
    stream = file_stream(spark, source, RECORDS_SCHEMA, files_per_batch)
    recs = with_film_id(film_records(parse_records(stream)))
    firsts = recs.groupBy("imdb_id").agg(
        F.min("rec_ord").alias("rec_ord"), F.count(F.lit(1)).alias("group_size"))
    table = BatchTable(f"{state}/table", DEDUP_SCHEMA, latest_per_key(["imdb_id"]))
    query = (firsts.writeStream.outputMode("update")
             .foreachBatch(table.writer())
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read(spark)


def stream_record_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First record per film id, maintained from the records read as a stream."""
    source = f"{base_dir.rstrip('/')}/film_records.parquet"
    return run_record_dedup(spark, source, arrived(spark, "record_dedup", [source])[0])
