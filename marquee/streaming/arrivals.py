"""Which input files a job has seen, so that new and replaced files are told apart.

A new file continues the job's state. A file that was replaced or removed makes
that state wrong, so the job starts over in a fresh one.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marquee.sources.sinks import _read_text, _write_text
from marquee.sources.storage import state_dir


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of every data file at ``path``, by file."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", F.unix_micros("modificationTime").alias("modified")))
    return {r["path"]: f"{r['length']}:{r['modified']}" for r in files.collect()}


def arrived(spark: SparkSession, job: str, sources: list[str]) -> tuple[str, dict[int, list[str]]]:
    """The job's state folder for these sources, and its files by the batch they arrived in.

    The batches are stored before they are returned: a job that stops halfway
    finds its files in the same batches when it runs again.
    """
    root = state_dir(spark, job, "\n".join(sources))
    kept = json.loads(_read_text(spark, f"{root}/_FILES") or '{"run": 0, "files": {}}')
    found = {file: sign for source in sources for file, sign in input_files(spark, source).items()}
    if any(found.get(file) != sign for file, (sign, _) in kept["files"].items()):
        kept = {"run": kept["run"] + 1, "files": {}}
    batch = max((b for _, b in kept["files"].values()), default=-1) + 1
    new = {file: [sign, batch] for file, sign in found.items() if file not in kept["files"]}
    if new:
        kept["files"] |= new
        _write_text(spark, f"{root}/_FILES", json.dumps(kept))
    batches: dict[int, list[str]] = {}
    for file, (_, b) in sorted(kept["files"].items()):
        batches.setdefault(b, []).append(file)
    return f"{root}/run-{kept['run']}", batches
