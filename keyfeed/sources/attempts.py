"""Per-batch output folders that are written once and never replaced.

A streaming micro-batch may run more than once (a restart replays the batch that
was written but not committed).  Each run writes a new folder
``<base>/batch=<id>/attempt=<uuid>``; Spark's commit protocol marks a finished
write with ``_SUCCESS``, and readers take one finished attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from keyfeed.operators.tables import batch_name


def attempt_path(base: str, batch_id) -> str:
    return f"{base.rstrip('/')}/batch={batch_name(batch_id)}/attempt={uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jvm = _fs(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def _finished(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


def finished_attempts(spark: SparkSession, base: str) -> list[str]:
    """One finished attempt folder per batch, in batch order."""
    out = []
    for b in _children(spark, base):
        done = [a for a in _children(spark, b) if _finished(spark, a)]
        if done:
            out.append(done[0])
    return out


def latest_finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The finished attempt of the latest batch that has one."""
    for b in reversed(_children(spark, base)):
        done = [a for a in _children(spark, b) if _finished(spark, a)]
        if done:
            return done[0]
    return None
