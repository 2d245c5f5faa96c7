"""Shared storage locations taken from the Spark session.

Jobs that keep state (stream checkpoints, published tables, lineage cuts) put it
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that
any executor and any later run can reach it. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.marquee.output.dir"

# Layout version of kept job state (stream checkpoints, incremental tables).
# A change to a job's state schema takes a new version, so a restart never
# resumes from state written by an incompatible release.
STATE_VERSION = "v2"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, stable across runs.

    ``spark.checkpoint.dir`` from the configuration when set; else the folder
    given to ``SparkContext.setCheckpointDir`` (Spark checkpoints RDDs into a
    per-application folder below it, but state that must survive a restart,
    such as stream checkpoints, lives directly under it); else a folder in the
    session's SQL warehouse, which every executor shares as well. The
    SparkContext is given the folder for its own checkpoints when it has none.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if conf:
        root = conf.rstrip("/")
    elif current.isDefined():
        path = sc._jvm.org.apache.hadoop.fs.Path(current.get())
        root = path.getParent().toString().rstrip("/")
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs a re-read,
    an expensive scan runs once, and the planner knows the table's size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/marquee-steps/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder that holds published tables.

    ``spark.marquee.output.dir`` when set, else ``tables`` under the shared
    checkpoint folder.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_root(spark) + "/tables"


def state_dir(spark: SparkSession, job: str, key: str) -> str:
    """Stable per-job state folder (stream checkpoints and sinks) for an input."""
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/marquee-state/{STATE_VERSION}/{job}/{digest}"
