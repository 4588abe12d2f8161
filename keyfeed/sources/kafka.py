"""Live topic connectors: option mappings for Spark's Kafka source and sink.

These need the ``spark-sql-kafka`` package on the session's classpath and a
reachable broker.  The offline jobs use ``keyfeed.sources.topic_files`` instead.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from keyfeed import schemas


def read_options(servers: str, topic: str = schemas.DEFAULT_TOPIC,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka read of one topic; ``starting_offsets`` applies to a new checkpoint."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic_stream(spark: SparkSession, servers: str, topic: str = schemas.DEFAULT_TOPIC,
                      **kwargs) -> DataFrame:
    """The topic as a stream with Kafka's seven columns."""
    return spark.readStream.format("kafka").options(**read_options(servers, topic, **kwargs)).load()


def write_options(servers: str, topic: str = schemas.DEFAULT_TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_topic(df: DataFrame, servers: str, topic: str = schemas.DEFAULT_TOPIC) -> None:
    """Append one message per row of ``df`` (a binary ``value``, optional ``key``)."""
    cols = [c for c in ("key", "value") if c in df.columns]
    df.select(*cols).write.format("kafka").options(**write_options(servers, topic)).save()


def starting_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """``startingOffsets`` JSON that resumes each partition at the given offset."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


class KafkaTopic:
    """A live topic, for jobs that publish to or load from a ``BatchLog``.

    Kafka keeps no batches, so one that is repeated after a failure is sent again; its messages
    carry the same ids, and the keyed load takes them for copies.
    """

    def __init__(self, spark: SparkSession, servers: str, topic: str = schemas.DEFAULT_TOPIC):
        self.spark, self.servers, self.topic = spark, servers, topic

    def add(self, rows: DataFrame, batch: str | None = None, once: str | None = None) -> bool:
        """Send one message per row; returns when all are delivered."""
        write_topic(rows, self.servers, self.topic)
        return True

    def read(self) -> DataFrame:
        return self.spark.read.format("kafka").options(**read_options(self.servers, self.topic)).load()

    def stream(self, max_offsets: int | None = None) -> DataFrame:
        return read_topic_stream(self.spark, self.servers, self.topic, max_offsets_per_trigger=max_offsets)
