"""Exactly-once file sinks for streaming jobs.

Each micro-batch is written by ``foreachBatch`` into its own folder named by
the batch id, overwriting it. Spark replays an unfinished batch after a
restart with the same id and the same input (the offsets are logged in the
checkpoint before the batch runs), so a replay rewrites the same folder and
nothing is lost or counted twice.

A ``BatchTable`` reads those folders back through a ``combine`` function:
the latest row per key for update-mode aggregations (``latest_per_key``), or
a sum or union of per-batch partial results. Every ``SNAPSHOT_EVERY`` batches
the combined table is written as a snapshot, and readers start from the
newest complete snapshot, so reading stays bounded as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Input that one micro-batch takes in, so that a long backlog is worked off in steps.
BYTES_PER_BATCH = 256 << 30


def file_stream(spark: SparkSession, path: str, schema: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` as a stream.

    ``path`` is a folder whose new files are new arrivals, or a single file
    (read as the one file matching its name in its folder).
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        return reader.parquet(hpath.getParent().toString())
    return reader.parquet(path)


# A compacted snapshot of a batch table is written every this many batches,
# so reading the table touches one snapshot plus fewer batches than this.
SNAPSHOT_EVERY = 50


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete snapshots under ``path``_snapshots."""
    fs, hpath = _fs_path(spark, path + "_snapshots")
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    return ids


class BatchTable:
    """A table kept as one folder per micro-batch plus periodic snapshots.

    ``combine`` reduces rows of several batches (with their ``batch_id``) to
    the table's current rows (without it); it must give the same result when
    applied to a snapshot plus later batches as to all batches.
    """

    def __init__(self, path: str, schema: str, combine):
        self.path, self.schema, self.combine = path, schema, combine

    def writer(self, prepare=None):
        """A ``foreachBatch`` function writing each batch to
        ``path/batch_id=N`` (overwritten on replay) and a snapshot every
        ``SNAPSHOT_EVERY`` batches."""
        def write(batch: DataFrame, batch_id: int) -> None:
            out = batch if prepare is None else prepare(batch)
            out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
            if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
                spark = batch.sparkSession
                snap = self.read(spark, upto=batch_id)
                snap.write.mode("overwrite").parquet(
                    f"{self.path}_snapshots/upto={batch_id}")
        return write

    def _rows(self, spark: SparkSession, upto: int | None) -> DataFrame:
        rows = all_batches(spark, self.path, self.schema)
        snaps = [i for i in _snapshot_ids(spark, self.path) if upto is None or i <= upto]
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        if snaps:
            last = max(snaps)
            snap = (spark.read.schema(self.schema)
                    .parquet(f"{self.path}_snapshots/upto={last}")
                    .withColumn("batch_id", F.lit(last).cast("bigint")))
            rows = rows.where(F.col("batch_id") > last).unionByName(snap)
        return rows

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (default: the latest)."""
        return self.combine(self._rows(spark, upto))


def all_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written under ``path`` by batch, with ``batch_id``."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    return spark.read.schema(schema + ", batch_id BIGINT").parquet(path)


def latest_per_key(keys: list[str]):
    """``combine`` for update-mode results: the latest batch's row per key."""
    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
        return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    return combine
