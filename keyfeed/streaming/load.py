"""The streaming load: topic messages upserted by id into the keyed table.

Each micro-batch is decoded once for its two writes: accepted rows
go to the keyed log and refused ones to the quarantine table, each as a new
partition of that batch.  A batch replayed after a failure (Spark reruns it under
the same id, over the same offsets) appends an identical copy, which the keyed
read and the quarantine read absorb; nothing is overwritten.  The checkpoint
records read offsets, so a restart continues where the previous run stopped and
a restart without new input changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.operators import tables
from keyfeed.operators.keys import latest_by_key
from keyfeed.session import staged

log = logging.getLogger(__name__)


def decoded_for_table(topic_rows: DataFrame, keep=()) -> DataFrame:
    """Decode topic rows into table columns, order columns and the refusal reason; the value and ``keep`` stay."""
    return msg.decode_json(topic_rows, fields=schemas.WIRE_FIELDS,
                           keep=("partition", "offset", "timestamp", "value", *keep))


def write_batch(decoded: DataFrame, table: str, load: str, batch_id, quarantine: str, store=None) -> dict:
    """Upsert one decoded batch and quarantine its refused rows; returns per-outcome counts.

    The batch is decoded once, into a folder that lasts until its writes are done.  The table
    gets one row per id, the latest.  ``store(rows, batch_id)`` is an external keyed store, which
    gets the rows that change there before the table does: if it fails, the batch is repeated
    with the same rows, and a batch repeated after that has none left.
    """
    from pyspark.sql import Observation

    obs = Observation(f"load_{uuid.uuid4().hex}")
    decoded = decoded.observe(
        obs, F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in msg.TOPIC_REASONS])
    with staged(decoded, "micro_batch") as rows:
        latest = latest_by_key(msg.accepted(rows), "id", tables.LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True)
        if store is not None:
            store(tables.changes(latest, table, load), batch_id)
        tables.upsert_batch(latest, table, load, batch_id)
        tables.append_batch(rows.filter(F.col("reason").isNotNull()), quarantine, load, batch_id, tables.REJECTS_SCHEMA)
        log.info("load %s batch %s: %s", load, batch_id, obs.get)
        return obs.get


def write_batches(decoded: DataFrame, table: str, load: str, quarantine: str, store) -> None:
    """Write a backlog of decoded batches, told apart by ``batch_id``, as ``write_batch`` would one after another.

    What each batch changes is found for all of them at once, so that a long backlog does not read
    the table again for every batch.  The store gets these rows batch by batch, then the table
    gets the latest row of each id: if the store fails, the backlog is repeated with the same
    rows, and one repeated after that has none left.
    """
    with staged(decoded, "backlog") as rows:
        good = msg.accepted(rows)
        last = rows.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        with staged(tables.changes_by_batch(good, table, load), "changes", by="batch_id") as changed:
            for batch in [r.batch_id for r in changed.select("batch_id").distinct().orderBy("batch_id").collect()]:
                store(changed.where(F.col("batch_id") == batch).drop("batch_id"), batch)
        tables.upsert_batch(latest_by_key(good, "id", tables.LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True), table, load, last)
        tables.append_batch(rows.filter(F.col("reason").isNotNull()), quarantine, load, last, tables.REJECTS_SCHEMA)
        log.info("load %s: batches up to %s", load, last)


def upsert_stream(topic_stream: DataFrame, table: str, load: str, checkpoint: str,
                  quarantine: str, drain: bool = True,
                  processing_time: str | None = None, on_batch=None,
                  compact_every: int | None = None, store=None) -> StreamingQuery:
    """Start the load of a topic stream into ``table``, and into an external ``store`` if given.

    ``drain=True`` reads the backlog that exists now and stops (``availableNow``);
    otherwise the query runs until stopped, on Spark's default trigger or every
    ``processing_time``.  ``on_batch(batch_id, counts)`` is called after a batch is
    written and before Spark commits it, for metrics or alerts.  With ``compact_every``
    the table is compacted after every that many batches, so reads stay proportional
    to the number of keys.
    """
    raw = topic_stream.select("partition", "offset", "timestamp", "value")

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Decoding runs on the micro-batch as a batch DataFrame, which Spark can spread
        # over all cores even when the batch arrived as a single split.
        counts = write_batch(decoded_for_table(batch_df), table, load, batch_id, quarantine, store)
        if compact_every and (batch_id + 1) % compact_every == 0:
            tables.compact(batch_df.sparkSession, table, load)
        if on_batch is not None:
            on_batch(batch_id, counts)

    writer = (raw.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"load_{load}"))
    if drain:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Block until the query stops (a drained backlog, or a stop); re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def prepare_table(spark: SparkSession, namespace: str, table: str, location: str) -> tuple[str, str]:
    """Create the namespace, the keyed table and its quarantine table if absent.

    The keyed table is the log ``<table>_log`` and the quarantine ``<table>_rejects``;
    ``<table>`` itself is left to a view of the current rows.  Returns the qualified
    names of the log and of the quarantine.
    """
    parent = location.rstrip("/").rsplit("/", 1)[0]
    tables.ensure_namespace(spark, namespace, f"{parent}/{namespace}.db")
    name = f"{namespace}.{table}_log"
    tables.ensure_table(spark, name, location)
    rejects = f"{namespace}.{table}_rejects"
    tables.ensure_table(spark, rejects, f"{location.rstrip('/')}_rejects", tables.REJECTS_SCHEMA,
                        key=None)
    return name, rejects


def resume_stream(topic_rows: DataFrame, topic_stream: DataFrame, resume_offsets: DataFrame,
                  table: str, load: str, checkpoint: str, quarantine: str,
                  drain: bool = True) -> StreamingQuery:
    """Finish a load that stopped, from the offsets it had committed.

    ``resume_offsets`` holds one row per partition (``partition``, ``resume_offset``):
    the end of the last committed batch.  What the committed batches had written is
    written again first (from ``topic_rows``, a batch read of the topic), then
    ``topic_stream`` is loaded from each partition's resume offset onward (from the
    start where a partition has none), which re-reads an uncommitted batch.  The
    append-only table makes the repeated rows harmless.  With a live Kafka source
    the checkpoint itself holds these offsets and a plain ``upsert_stream`` resumes.
    """
    from keyfeed.session import broadcast_if_small

    side = broadcast_if_small(resume_offsets.select("partition", "resume_offset"), 1_000_000)

    def split(rows: DataFrame, before: bool) -> DataFrame:
        j = rows.join(side, "partition", "left")
        start = F.coalesce(F.col("resume_offset"), F.lit(0))
        cond = F.col("offset") < start if before else F.col("offset") >= start
        return j.filter(cond).drop("resume_offset")

    write_batch(decoded_for_table(split(topic_rows, True)), table, load, "a-committed", quarantine)
    return upsert_stream(split(topic_stream, False), table, load, checkpoint, quarantine, drain=drain)
