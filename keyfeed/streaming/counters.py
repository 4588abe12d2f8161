"""Streaming monitors over the topic: hourly counts, outcome counts, replay removal.

Every query keeps its progress and aggregation state in a checkpoint, so a
replayed micro-batch is neither counted twice nor lost.  Result tables that are
small by construction (one row per hour or per outcome) are written whole by each
micro-batch into a new folder (``keyfeed.sources.attempts``), and readers take the
latest finished one; large outputs are appended through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfeed.functions.time import utc_hour
from keyfeed.operators import messages as msg


def _rewrite(path: str):
    from keyfeed.sources.attempts import attempt_path

    def each_batch(df: DataFrame, batch_id: int) -> None:
        df.write.parquet(attempt_path(path, batch_id))
    return each_batch


def read_latest(spark, path: str, schema: str):
    """The latest finished result written by ``_rewrite``; empty when there is none."""
    from keyfeed.sources.attempts import latest_finished_attempt

    latest = latest_finished_attempt(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def _start(df: DataFrame, checkpoint: str, mode: str, sink_batch=None, sink_path=None,
           drain: bool = True) -> StreamingQuery:
    from keyfeed.session import prefer_disk_state

    prefer_disk_state(df.sparkSession)
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if sink_batch is not None:
        w = w.foreachBatch(sink_batch)
    else:
        w = w.format("parquet").option("path", sink_path)
    if drain:
        w = w.trigger(availableNow=True)
    return w.start()


def hourly_accepted_counts(topic_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           drain: bool = True) -> list[StreamingQuery]:
    """Start the two queries behind hourly accepted messages and distinct ids.

    Messages per hour are one running count per hour.  Distinct ids per hour come
    from a streaming deduplication on (hour, id), whose state is spread over tasks by
    key, followed by a running count per hour.  Both rewrite their small result
    table each micro-batch; late messages update their own hour.
    """
    acc = msg.accepted(msg.decode_json(topic_stream, fields=["id"], keep=("timestamp",))) \
        .select(utc_hour("timestamp").alias("window_start"), "id")
    counts = acc.groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"))
    ids = acc.dropDuplicates(["window_start", "id"]).groupBy("window_start") \
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    return [
        _start(counts, f"{checkpoint_dir}/messages", "complete", _rewrite(f"{out_dir}/messages"),
               drain=drain),
        _start(ids, f"{checkpoint_dir}/ids", "complete", _rewrite(f"{out_dir}/ids"), drain=drain),
    ]


def watermarked_hourly_counts(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                              delay: str = "2 hours", drain: bool = True) -> StreamingQuery:
    """Hourly accepted-message counts, each hour written once when the watermark passes it.

    Messages more than ``delay`` behind the greatest timestamp seen are dropped, which
    bounds the state to the open hours.
    """
    acc = msg.accepted(msg.decode_json(topic_stream, fields=["id"], keep=("timestamp",)))
    counts = acc.withWatermark("timestamp", delay) \
        .groupBy(F.window("timestamp", "1 hour")).agg(F.count(F.lit(1)).alias("messages")) \
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "messages")
    return _start(counts, checkpoint, "append", sink_path=out_dir, drain=drain)


def outcome_counts(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                   drain: bool = True) -> StreamingQuery:
    """Running count of accepted and refused messages per reason."""
    d = msg.decode_json(topic_stream, fields=["id"], keep=())
    counts = d.groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("messages"))
    return _start(counts, checkpoint, "complete", _rewrite(out_dir), drain=drain)


def dedup_replays(topic_stream: DataFrame, out_dir: str, checkpoint: str,
                  drain: bool = True) -> StreamingQuery:
    """Forward each distinct value once; later byte-identical copies are dropped.

    The state remembers the SHA-256 digest of every value seen, across micro-batches
    and restarts, rather than the values themselves.
    """
    distinct = topic_stream.filter(F.col("value").isNotNull()) \
        .withColumn("_digest", F.sha2(F.col("value"), 256)).dropDuplicates(["_digest"])
    d = msg.decode_json(distinct, fields=["id"], keep=("value", "partition", "offset"))
    out = d.select("value", F.when(F.col("reason").isNull(), F.col("id")).alias("id"),
                   "partition", "offset")
    return _start(out, checkpoint, "append", sink_path=out_dir, drain=drain)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
