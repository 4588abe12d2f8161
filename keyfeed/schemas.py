"""Declared schemas and field lists shared by the ingest and the load."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed tables, read with these schemas rather than inferred ones.
RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("window_s", T.IntegerType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("state", T.StringType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The seven columns of a Kafka topic as Spark's Kafka source exposes them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

COMMITS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Wire record field names, in publishing order (12 fields, dob included).
WIRE_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture",
]

# Keyed table columns: the wire fields without dob (11 columns).
TABLE_COLUMNS = [f for f in WIRE_FIELDS if f != "dob"]

# The ten table columns that are not the key.
VALUE_COLUMNS = TABLE_COLUMNS[1:]

STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TABLE_COLUMNS]
    + [T.StructField("written_at", T.TimestampType())]
)

TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TABLE_COLUMNS])

# Order of a message on the topic: later (timestamp, partition, offset) wins.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]

DEFAULT_TOPIC = "users_created"
