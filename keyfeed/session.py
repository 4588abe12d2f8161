"""Session helpers: shared work folder, JSON parsing setting, size-checked broadcast."""

from __future__ import annotations

import contextlib
import gc
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DUP_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextlib.contextmanager
def last_duplicate_key_wins(spark: SparkSession, allow: bool = True):
    """Build JSON-parsing expressions under which a repeated object name keeps its last value.

    Spark reads this setting when an expression is analysed, so a DataFrame built
    inside the block keeps the behaviour after the block restores the old value.
    With ``allow=False`` a repeated name makes the parse fail instead.
    """
    old = spark.conf.get(_DUP_KEYS_CONF, None)
    spark.conf.set(_DUP_KEYS_CONF, "true" if allow else "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_DUP_KEYS_CONF)
        else:
            spark.conf.set(_DUP_KEYS_CONF, old)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).  Only
    a local-mode session without one gets a fresh temporary folder, set as its
    checkpoint directory so later jobs of the same session share it.  On a cluster
    a missing setting is an error: a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyfeed-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The folder for tables and stream checkpoints that a later application continues.

    This is ``spark.checkpoint.dir`` itself: below it, Spark gives every application a
    checkpoint folder of its own.  Without the setting it is that folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{configured.rstrip('/')}/keyfeed" if configured else shared_dir(spark)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one job's staged output."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the join is left
    to Spark's shuffle joins.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, keep, **exprs) -> DataFrame:
    """Add columns computed once per row, which later filters read instead of recompute.

    Catalyst pushes a filter below a projection by substituting the projected
    expression into the condition, so a filter on a field of a parsed document would
    parse the document again.  Columns produced by a one-row generator cannot be
    substituted, which keeps an expensive expression (a JSON parse) evaluated once.
    The generator stays inside whole-stage code generation.
    """
    row = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the session's cores when its scan yields fewer splits.

    Parsing is CPU-bound.  A large input already arrives in many splits and is left
    alone (no shuffle); a small input stored as one row group would otherwise be
    parsed by a single task.  Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Folders written by ``stage`` inside each open ``settle``, innermost last.
_staged: list[list[str]] = []


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    Later actions read the written files instead of recomputing the plan, and the
    lineage is cut, so a lost executor does not send the job back to the sources.
    """
    path = fresh_dir(df.sparkSession, purpose)
    if _staged:
        _staged[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this module has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def staged(df: DataFrame, purpose: str, by: str | None = None):
    """``df`` written to the shared folder for the time of the block, then removed.

    With ``by``, rows of one value of that column have files of their own.
    """
    path = fresh_dir(df.sparkSession, purpose)
    try:
        if by:
            df.hint("rebalance", by).write.partitionBy(by).parquet(path)
        else:
            df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _remove(df.sparkSession, path)


def settle(spark: SparkSession, purpose: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage what ``build`` returns, then free the disk that its steps took.

    Tables that ``build`` staged on the way are removed.  Spark drops shuffle files once the
    driver's garbage collector finds their plans unused, so a collection is asked for.
    """
    _staged.append([])
    try:
        path = fresh_dir(spark, purpose)
        build().write.parquet(path)
    finally:
        for old in _staged.pop():
            _remove(spark, old)
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()
    if _staged:
        _staged[-1].append(path)
    return spark.read.parquet(path)


_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session
    names a state store already.

    Deduplication state grows with the number of distinct keys seen; the default
    provider holds all of it on the JVM heap.  The provider is fixed for a query when
    its checkpoint is created.
    """
    current = spark.conf.get(_STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        if spark.sparkContext.getConf().get(_STATE_STORE_CONF, None) is None:
            spark.conf.set(_STATE_STORE_CONF, _ROCKSDB)


_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Send rows to Python in record batches of some 4 MB, unless the session names a size.

    By default a batch has up to 10,000 rows or 64 MB.  Spark and Python each hold several
    copies of it for every running task, so long texts would take much of an executor's memory.
    """
    if spark.conf.get(_BATCH_CONF, None) is None:
        spark.conf.set(_BATCH_CONF, "4m")


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


@contextlib.contextmanager
def state_partitions_for(spark: SparkSession, size_bytes: int, bytes_per_partition: int = 64 << 20):
    """Run a stream whose state is partitioned in proportion to its input.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created.  Inside this block
    that setting is lowered to one partition per ``bytes_per_partition`` of input (at
    least the number of cores, at most the session's own setting), so a small input
    does not open hundreds of state stores.  Start and await the query inside the block.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    cores = spark.sparkContext.defaultParallelism
    wanted = max(cores, -(-size_bytes // bytes_per_partition))
    spark.conf.set(key, str(min(int(old), wanted)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
