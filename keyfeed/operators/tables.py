"""The keyed users table on files: DDL, replay-safe batch upserts and the resolved read.

The table is an append-only log of upsert batches, partitioned by ``load`` (one per
stream), ``batch`` (its micro-batch id) and ``attempt`` (one per write).  A batch
replayed after a failure is written again as a new attempt; its rows are the same
as the first attempt's, and reading resolves the latest row per key, so copies
change nothing.  Nothing is ever overwritten or deleted.  Rows keep their order
columns; reading resolves the latest row per key with one partial-then-final
aggregate.

Compaction writes the resolved rows as a snapshot partition and takes the partitions
that it covers out of the catalog, leaving their files.  Reads then see the snapshot and
what was written since, whatever the batches are called, so the cost of a read follows
the number of keys rather than the length of the history.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed import schemas
from keyfeed.operators.keys import conform_columns, latest_by_key
from keyfeed.session import input_bytes, stage

# Columns of the stored log: the 11 table columns and the order of the write.
LOG_ORDER = ["timestamp", "partition", "offset"]
LOG_SCHEMA = T.StructType(
    list(schemas.TABLE_SCHEMA.fields)
    + [T.StructField("timestamp", T.TimestampType()),
       T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType())]
)

# Columns of a quarantine table of refused messages.
REJECTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
# Reason of a quarantine row that gives a message back.
RELEASED = "released"

PARTITION_COLUMNS = ["load", "batch", "attempt"]


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is absent; an existing one is left as it is."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{loc}")


def ensure_table(spark: SparkSession, name: str, location: str, schema: T.StructType = LOG_SCHEMA,
                 key: str | None = "id") -> None:
    """Create a batch-log table if it is absent; never alter an existing one.

    ``CREATE TABLE IF NOT EXISTS`` accepts a different existing schema silently, so
    the schema is compared afterwards and a mismatch raises.  A new catalog entry over
    files of an earlier application takes up their partitions.
    """
    known = spark.catalog.tableExists(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}` string" for p in PARTITION_COLUMNS)
    props = f" TBLPROPERTIES ('primary_key' = '{key}')" if key else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}, {parts}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{p}`' for p in PARTITION_COLUMNS)}) "
        f"LOCATION '{location}'{props}")
    got = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields] + [
        (p, T.StringType()) for p in PARTITION_COLUMNS]
    if got != want:
        raise ValueError(f"table {name} exists with another schema: {got}")
    if not known and input_bytes(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
        if input_bytes(spark, f"{location}_retired"):
            retired = spark.read.parquet(f"{location}_retired").distinct().collect()
            _drop_partitions(spark, name, [p.asDict() for p in retired])


def _drop_partitions(spark: SparkSession, table: str, partitions: list[dict[str, str]]) -> None:
    """Take partitions out of the catalog, some at a time; their files stay."""
    specs = ["PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in p.items()) + ")" for p in partitions]
    for i in range(0, len(specs), 100):
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS {', '.join(specs[i:i + 100])}")


def ensure_view(spark: SparkSession, name: str, log: str, load: str) -> None:
    """A view of the current rows of one load, in the 11 table columns, for plain SQL."""
    order = ", ".join(f"`{c}`" for c in LOG_ORDER)
    values = ", ".join(f"`{c}`" for c in schemas.VALUE_COLUMNS)
    columns = ", ".join(f"_row.`{c}`" for c in schemas.VALUE_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT id, {columns} FROM (SELECT id, "
              f"max_by(struct({values}), struct({order})) AS _row FROM {_quote(log)} WHERE `load` = '{load}' GROUP BY id)")


def batch_name(batch_id) -> str:
    """Partition name of a micro-batch: ``b`` and the zero-padded id, so names sort by id."""
    return f"b{int(batch_id):012d}" if str(batch_id).isdigit() else str(batch_id)


def _snapshot_name(last_batch: int) -> str:
    return f"s{last_batch:012d}"


def append_batch(rows: DataFrame, table: str, load: str, batch_id,
                 schema: T.StructType = LOG_SCHEMA) -> str:
    """Append one batch as a new attempt partition; returns the attempt id.

    Missing columns become nulls and extra ones are dropped before the write, so a
    write error is a real one.
    """
    attempt = uuid.uuid4().hex
    conformed = conform_columns(rows, schema)
    view = f"_batch_{attempt}"
    conformed.createOrReplaceTempView(view)
    try:
        rows.sparkSession.sql(
            f"INSERT INTO TABLE {_quote(table)} PARTITION (`load` = '{load}', "
            f"`batch` = '{batch_name(batch_id)}', `attempt` = '{attempt}') SELECT * FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)
    return attempt


def upsert_batch(rows: DataFrame, table: str, load: str, batch_id) -> str:
    """Write one batch of keyed rows (11 table columns and the order columns).

    Replaying the batch appends an identical attempt, which the keyed read absorbs.
    """
    return append_batch(rows, table, load, batch_id, LOG_SCHEMA)


def resolved(log: DataFrame, key: str = "id", with_time: bool = False) -> DataFrame:
    """Current table: the latest row per key of a log, in the 11 table columns
    (and ``written_at``, the winning row's time, when ``with_time``)."""
    cur = latest_by_key(log, key, LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=with_time)
    if with_time:
        return cur.select(*schemas.TABLE_COLUMNS, F.col("timestamp").alias("written_at"))
    return cur.select(*schemas.TABLE_COLUMNS)


def _partitions(spark: SparkSession, table: str, load: str) -> list[dict[str, str]]:
    """The live partitions of one load, from the catalog (metadata only)."""
    rows = spark.sql(f"SHOW PARTITIONS {_quote(table)} PARTITION (`load` = '{load}')").collect()
    return [dict(part.split("=", 1) for part in r[0].split("/")) for r in rows]


def live_log(spark: SparkSession, table: str, load: str) -> DataFrame:
    """The log rows a read needs: the latest snapshot and what was written since."""
    return spark.table(table).filter(F.col("load") == load)


def scan_table(spark: SparkSession, table: str, load: str | None = None,
               with_time: bool = False) -> DataFrame:
    """Every current row of the keyed table, unordered."""
    if load is None:
        return resolved(spark.table(table), with_time=with_time)
    return resolved(live_log(spark, table, load), with_time=with_time)


def stored_rows_as_batch(stored: DataFrame) -> DataFrame:
    """Rows of an existing keyed table as log rows: ids lower-cased, ordered by their
    write time, and placed before any message of the same time (partition -1)."""
    return stored.select(F.lower("id").alias("id"), *schemas.VALUE_COLUMNS,
                         F.col("written_at").alias("timestamp"),
                         F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"))


def read_rejects(spark: SparkSession, table: str, load: str | None = None) -> DataFrame:
    """Refused messages in quarantine, one row per message: replays and released ones are left out."""
    q = spark.table(table)
    if load is not None:
        q = q.filter(F.col("load") == load)
    newest = F.max(F.struct((F.col("reason") == RELEASED).alias("released"), "timestamp", "reason", "value")).alias("m")
    return q.groupBy("partition", "offset").agg(newest).where("not m.released").select("partition", "offset", "m.timestamp", "m.reason", "m.value")


def release(messages: DataFrame, quarantine: str, load: str) -> None:
    """Take messages out of quarantine: a released row outweighs the refused one."""
    append_batch(messages.select("partition", "offset", "timestamp", F.lit(RELEASED).alias("reason")),
                 quarantine, load, uuid.uuid4().hex, REJECTS_SCHEMA)


def changes(rows: DataFrame, table: str, load: str) -> DataFrame:
    """Of ``rows``, one per id, those that would change the current rows of a load.

    Returns ``is_new`` (the load has no row of that id) and the 11 table columns.  Rows that lose
    to a later write or equal the current row are left out.
    """
    held = live_log(rows.sparkSession, table, load).join(rows.select("id"), "id", "left_semi")
    now = latest_by_key(held, "id", LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True).select("id", F.struct("*").alias("_now"))
    later = F.struct(*LOG_ORDER) > F.struct(*[f"_now.{c}" for c in LOG_ORDER])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_now.{c}")) for c in schemas.VALUE_COLUMNS])
    return (rows.join(now, "id", "left").where(F.col("_now").isNull() | (later & ~same))
            .select(F.col("_now").isNull().alias("is_new"), *schemas.TABLE_COLUMNS))


def changes_by_batch(rows: DataFrame, table: str, load: str) -> DataFrame:
    """What each batch of ``rows`` would change if those with a smaller ``batch_id`` were upserted before it.

    Returns ``batch_id`` and the columns of ``changes``, for all batches in one pass.
    """
    row, order = F.struct(*schemas.VALUE_COLUMNS), F.struct(*LOG_ORDER)
    latest = [F.max_by(row, order).alias("_row"), F.max(order).alias("_order")]
    held = live_log(rows.sparkSession, table, load).join(rows.select("id"), "id", "left_semi").groupBy("id").agg(*latest)
    states = rows.groupBy("id", "batch_id").agg(*latest).unionByName(held.withColumn("batch_id", F.lit(None).cast("long")))
    batches = Window.partitionBy("id").orderBy(F.col("batch_id").asc_nulls_first())
    newest = F.max("_order").over(batches.rowsBetween(Window.unboundedPreceding, -1))
    won = states.withColumn("_newest", newest).where("_newest is null or _order > _newest").withColumn("_now", F.lag("_row").over(batches))
    return (won.where(F.col("batch_id").isNotNull() & ~F.col("_row").eqNullSafe(F.col("_now")))
            .select("batch_id", F.col("_newest").isNull().alias("is_new"), "id", "_row.*"))


def compact(spark: SparkSession, table: str, load: str) -> str | None:
    """Write the current rows of a load, with their order columns, as a snapshot partition.

    The partitions it covers leave the catalog; their files stay, and a list beside the table
    keeps a later catalog from taking them up again.  Returns the snapshot's name, or None when nothing was written since the last one.
    """
    covered = _partitions(spark, table, load)
    last = max((int(p["batch"][1:]) for p in covered if p["batch"].startswith("b") and p["batch"][1:].isdigit()), default=None)
    if last is None:
        return None
    current = latest_by_key(live_log(spark, table, load), "id", LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True)
    upsert_batch(stage(current, f"compaction/{load}"), table, load, _snapshot_name(last))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").first().data_type
    retired = spark.createDataFrame([[p[c] for c in PARTITION_COLUMNS] for p in covered], ", ".join(f"`{c}` string" for c in PARTITION_COLUMNS))
    retired.coalesce(1).write.mode("append").parquet(f"{location}_retired")
    _drop_partitions(spark, table, covered)
    return _snapshot_name(last)
