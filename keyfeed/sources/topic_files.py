"""An offline topic: a folder of Parquet files with the seven Kafka columns.

Each publishing job appends to its own sub-folder named by the job.  A rerun adds
its messages again, as a producer retry does; the messages are byte-identical and
at the same offsets, so the keyed load treats them as copies.  Offsets are the
sparse, per-record sequence numbers of the input; numbering rows densely would need
a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed import schemas


def as_topic_rows(df: DataFrame, topic: str, value: str = "value", seq: str = "fetch_seq",
                  timestamp: str = "fetched_at", partitions: int = 4,
                  key: Column | None = None, offset: Column | None = None) -> DataFrame:
    """Kafka-shaped rows: keyless unless ``key`` is given; partition from a hash of ``seq``.

    The offset is ``seq`` itself unless another ``offset`` column is given.
    """
    return df.select(
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.col(value).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.col(seq)), F.lit(partitions)).cast("int").alias("partition"),
        (offset if offset is not None else F.col(seq).cast("long")).alias("offset"),
        F.col(timestamp).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def append_to_topic(rows: DataFrame, topic_dir: str, job: str) -> str:
    """Append the rows to the job's part of the topic folder; returns the folder written."""
    target = f"{topic_dir.rstrip('/')}/job={job}"
    rows.write.mode("append").parquet(target)
    return target


def read_topic_dir(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All messages of an offline topic folder, as a batch, in Kafka's seven columns."""
    with_job = T.StructType(schemas.TOPIC_SCHEMA.fields + [T.StructField("job", T.StringType())])
    return (spark.read.schema(with_job).parquet(topic_dir)
            .select(*schemas.TOPIC_SCHEMA.fieldNames()))
