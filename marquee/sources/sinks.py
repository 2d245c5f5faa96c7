"""Atomic table publishing.

``publish_table`` replaces a table so that readers only ever see one complete
copy: each run writes a fresh version folder, and only after Spark has
committed every file does a small pointer file switch to it. The pointer is
written beside the table and moved into place with one file-system rename,
which is atomic on HDFS-compatible stores and local disks. A run that fails or
is stopped before the switch leaves the previous version published. Version
folders are hidden (their names start with ``_``), so reading the table folder
itself as Parquet can never mix versions; ``read_published`` follows the
pointer, and the session also gets a temporary view of the table's name.
Version folders of earlier runs are left in place for the operator's own
retention.

``replace_jdbc_table`` does the same against a database: it loads a staging
table and swaps it in with one transaction.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` by writing a temporary file and renaming it."""
    jvm = spark._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # FileSystem.rename does not replace an existing file on every store, so
    # use FileContext.rename with OVERWRITE, which is atomic for one file.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(tmp, target, arr)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else line.strip()


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Replace table ``name`` under ``root`` with ``df``; return the new version path."""
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"_v-{stamp}-{uuid.uuid4().hex[:12]}"
    table_dir = f"{root.rstrip('/')}/{name}"
    target = f"{table_dir}/{version}"
    df.write.mode("errorifexists").parquet(target)
    _write_text(spark, f"{table_dir}/{POINTER}", version + "\n")
    spark.read.parquet(target).createOrReplaceTempView(name)
    return target


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the published version of table ``name``, or None."""
    table_dir = f"{root.rstrip('/')}/{name}"
    version = _read_text(spark, f"{table_dir}/{POINTER}")
    return None if not version else f"{table_dir}/{version}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the published version of table ``name``."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(path)


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df`` in one transaction.

    Rows are loaded in parallel into a fresh staging table; the old table is
    then dropped and the staging table renamed in a single transaction, so a
    failed load never touches the published table. List columns are stored as
    JSON text, which every database can hold.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    props = dict(properties or {})
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    df.select(*cols).write.mode("errorifexists").jdbc(url, staging, properties=props)
    spark = df.sparkSession
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        exists = False
        for cand in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, cand, None)
            if rs.next():
                exists = True
            rs.close()
            if exists:
                break
        if exists:
            stmt.executeUpdate(f"DROP TABLE {table}")
        stmt.executeUpdate(f"RENAME TABLE {staging} TO {table}"
                           if url.startswith("jdbc:derby")
                           else f"ALTER TABLE {staging} RENAME TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
