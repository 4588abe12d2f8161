"""Streaming jobs over the landed tables, each drained once and returned as a batch read.

Each job reads its table as a file stream with a checkpoint below the session's
checkpoint directory, runs until the backlog is drained, and returns the state of
its output.  The same functions in ``keyfeed.streaming`` run continuously when
started with ``drain=False`` over a live source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.plans import ingest
from keyfeed.session import fresh_dir, input_bytes, state_partitions_for
from keyfeed.sources import landed
from keyfeed.sources.batch_log import BatchLog
from keyfeed.streaming import counters
from keyfeed.streaming import ingest as stream_ingest


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return landed.stream_table(spark, folder, "topic_messages", schemas.TOPIC_SCHEMA)


def _sized(spark: SparkSession, folder: str, table: str):
    return state_partitions_for(spark, input_bytes(spark, landed.table_path(folder, table)))


def stream_hourly_accepted_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly accepted messages and distinct ids after the topic has been streamed."""
    base = fresh_dir(spark, "hourly_counts")
    with _sized(spark, folder, "topic_messages"):
        counters.await_all(counters.hourly_accepted_counts(_topic_stream(spark, folder),
                                                           f"{base}/out", f"{base}/checkpoints"))
    m = counters.read_latest(spark, f"{base}/out/messages", "window_start timestamp, messages bigint")
    i = counters.read_latest(spark, f"{base}/out/ids", "window_start timestamp, distinct_ids bigint")
    return m.join(i, "window_start").select("window_start", "messages", "distinct_ids")


def stream_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly accepted-message counts emitted once per closed hour, 2-hour watermark."""
    base = fresh_dir(spark, "watermark_counts")
    with _sized(spark, folder, "topic_messages"):
        q = counters.watermarked_hourly_counts(_topic_stream(spark, folder), f"{base}/out",
                                               f"{base}/checkpoint")
        counters.await_all([q])
    return spark.read.schema("window_start timestamp, window_end timestamp, messages bigint") \
        .parquet(f"{base}/out")


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and refused messages per outcome after the topic has been streamed."""
    base = fresh_dir(spark, "outcome_counts")
    with _sized(spark, folder, "topic_messages"):
        counters.await_all([counters.outcome_counts(_topic_stream(spark, folder), f"{base}/out",
                                                    f"{base}/checkpoint")])
    return counters.read_latest(spark, f"{base}/out", "outcome string, messages bigint")


def stream_dedup_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The topic forwarded with byte-identical repeats removed."""
    base = fresh_dir(spark, "dedup_replays")
    with _sized(spark, folder, "topic_messages"):
        counters.await_all([counters.dedup_replays(_topic_stream(spark, folder), f"{base}/out",
                                                   f"{base}/checkpoint")])
    return spark.read.schema("value binary, id string, partition int, offset bigint") \
        .parquet(f"{base}/out")


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest run as a stream over landed responses; returns the accepted records.

    The records are read back from the topic, where the message offset is the fetch_seq.
    """
    base = fresh_dir(spark, "stream_ingest")
    topic = BatchLog(spark, f"{base}/{schemas.DEFAULT_TOPIC}", schemas.TOPIC_SCHEMA)
    quarantine = BatchLog(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA)
    responses = landed.stream_table(spark, folder, "api_responses", schemas.RESPONSES_SCHEMA)
    with _sized(spark, folder, "api_responses"):
        q = stream_ingest.ingest_stream(responses, landed.read_runs(spark, folder), topic, quarantine, f"{base}/checkpoint")
        counters.await_all([q])
    records = msg.accepted(msg.decode_json(topic.read())).withColumnRenamed("offset", "fetch_seq")
    runs = landed.read_responses(spark, folder).select("fetch_seq", "run_id").distinct()
    return records.join(runs, "fetch_seq").select(*ingest.RECORD_COLUMNS)
