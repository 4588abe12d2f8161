"""Load jobs: the users topic decoded, key-checked and upserted into the keyed table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.operators import keys
from keyfeed.operators import messages as msg
from keyfeed.operators import tables
from keyfeed.session import fresh_dir, lasting_dir, stage
from keyfeed.sources import landed
from keyfeed.streaming import load as stream_load

NAMESPACE = "spark_streams"
TABLE = "created_users"
DECODED_COLUMNS = ["partition", "offset", "timestamp"] + schemas.WIRE_FIELDS + ["reason"]


def decoded(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Every topic message decoded into the wire fields with its first refusal reason."""
    return msg.decode_json(landed.read_topic(spark, folder), extra=extra)


def accepted_messages(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Decoded messages without a refusal reason (lower-cased, valid ids)."""
    return msg.accepted(decoded(spark, folder, extra))


def staged_accepted(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Accepted messages decoded once and written to the shared folder, for jobs that
    read them along several branches (each branch would otherwise parse again)."""
    return stage(accepted_messages(spark, folder).select(*columns), "accepted_messages")


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table the load produces, computed as a batch: latest row per id."""
    return keys.latest_by_key(accepted_messages(spark, folder), "id", schemas.MESSAGE_ORDER,
                              schemas.VALUE_COLUMNS).select(*schemas.TABLE_COLUMNS)


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message: (partition, offset, timestamp), the 12 fields and the reason."""
    return decoded(spark, folder).select(*DECODED_COLUMNS)


def topic_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows of the load: each refused message with its first reason."""
    return decoded(spark, folder).filter(F.col("reason").isNotNull()) \
        .select("partition", "offset", "timestamp", "reason")


def _load_name(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def load_topic(spark: SparkSession, topic_stream: DataFrame, source_id: str,
               namespace: str = NAMESPACE, table: str = TABLE, store=None) -> tuple[str, str]:
    """Drain a topic stream into the keyed table; returns (table name, load name).

    The table and the checkpoint outlive the application, and the checkpoint is named by
    ``source_id``, so running again over the same source, in this session or a later
    one, resumes from its saved offsets and changes nothing without new input.  ``store`` is an
    external keyed store that gets the changed rows too; see ``keyfeed.sources.stores``.
    """
    base = lasting_dir(spark)
    name, rejects = stream_load.prepare_table(spark, namespace, table,
                                              f"{base}/tables/{namespace}/{table}")
    load = _load_name(source_id, name)
    tables.ensure_view(spark, f"{namespace}.{table}", name, load)
    q = stream_load.upsert_stream(topic_stream, name, load, f"{base}/checkpoints/{load}",
                                  rejects, drain=True, store=store)
    stream_load.run_stream(q)
    return name, load


def load_topic_to_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole topic into the keyed table and return the table's current rows."""
    stream = landed.stream_table(spark, folder, "topic_messages", schemas.TOPIC_SCHEMA)
    name, load = load_topic(spark, stream, landed.table_path(folder, "topic_messages"))
    return tables.scan_table(spark, name, load)


def serve_created_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic in two steps and answer the plain SQL query for all users after each.

    The first step has the messages that an earlier load had committed, the second all
    others; it continues from the first one's checkpoint.  Returns ``load`` (1 or 2) and the
    table's 11 columns.
    """
    progress = committed_offsets(landed.read_commits(spark, folder))
    topic = landed.read_topic(spark, folder)
    messages = topic.join(progress, "partition", "left")
    committed = F.col("offset") < F.coalesce("resume_offset", F.lit(0))
    base, answers = fresh_dir(spark, "successive_loads"), []
    for step, part in enumerate((messages.filter(committed), messages.filter(~committed)), start=1):
        part.select(topic.columns).write.mode("append").parquet(landed.table_path(base, "topic_messages"))
        load_topic_to_users(spark, base)
        answer = spark.sql(f"SELECT * FROM {NAMESPACE}.{TABLE}")
        answers.append(stage(answer.select(F.lit(step).alias("load"), "*"), "answers"))
    return answers[0].unionByName(answers[1])


def load_live_topic(spark: SparkSession, servers: str, topic: str = schemas.DEFAULT_TOPIC,
                    namespace: str = NAMESPACE, table: str = TABLE, drain: bool = False,
                    max_offsets_per_trigger: int | None = None):
    """Run the load against a live Kafka topic (needs the Kafka connector on the classpath).

    The checkpoint holds the consumer offsets, so ``startingOffsets=earliest`` applies
    only to the first run and a restart continues where the last one stopped.
    Returns the running query (``drain=False``) or the table name after draining.
    """
    from keyfeed.sources import kafka

    base = lasting_dir(spark)
    name, rejects = stream_load.prepare_table(spark, namespace, table,
                                              f"{base}/tables/{namespace}/{table}")
    load = _load_name("kafka", servers, topic, name)
    tables.ensure_view(spark, f"{namespace}.{table}", name, load)
    stream = kafka.read_topic_stream(spark, servers, topic,
                                     max_offsets_per_trigger=max_offsets_per_trigger)
    q = stream_load.upsert_stream(stream, name, load, f"{base}/checkpoints/{load}", rejects,
                                  drain=drain, compact_every=100)
    if drain:
        stream_load.run_stream(q)
        return name
    return q


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Per partition, the greatest end_offset of a committed batch (start of a restart)."""
    return commits.filter(F.col("committed_at").isNotNull()).groupBy("partition") \
        .agg(F.max("end_offset").alias("resume_offset"))


def resume_load_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a stopped load from its saved progress; return the final table.

    The committed batches of the earlier load are replayed into the table first (as
    that load had written them); the restart then streams every message at or after
    each partition's last committed offset, the uncommitted batch included, and the
    replay-safe upsert makes re-reading it harmless.
    """
    base = lasting_dir(spark)
    name, rejects = stream_load.prepare_table(spark, NAMESPACE, TABLE,
                                              f"{base}/tables/{NAMESPACE}/{TABLE}")
    load = _load_name("resume", landed.table_path(folder, "topic_messages"), name)
    q = stream_load.resume_stream(
        landed.read_topic(spark, folder),
        landed.stream_table(spark, folder, "topic_messages", schemas.TOPIC_SCHEMA),
        committed_offsets(landed.read_commits(spark, folder)),
        name, load, f"{base}/checkpoints/{load}", rejects)
    stream_load.run_stream(q)
    return tables.scan_table(spark, name, load)


def scan_created_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the keyed table as stored, in its 11 columns, unordered."""
    return landed.read_stored_users(spark, folder).select(*schemas.TABLE_COLUMNS)


def merge_candidates(stored: DataFrame, accepted: DataFrame, keep=()) -> DataFrame:
    """Stored rows and accepted messages as one set of candidates with a common order.

    Order: (time, source, partition, offset) where a message outranks a stored row of
    the same time; stored rows carry no partition or offset, nor the messages' ``keep`` columns.
    """
    s = stored.select(F.lower("id").alias("id"), *schemas.VALUE_COLUMNS,
                      F.col("written_at").alias("_t"), F.lit(0).alias("_src"),
                      F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"))
    m = accepted.select("id", *schemas.VALUE_COLUMNS, F.col("timestamp").alias("_t"),
                        F.lit(1).alias("_src"), F.col("partition").alias("_p"),
                        F.col("offset").alias("_o"), *keep)
    return s.unionByName(m, allowMissingColumns=True)


def merged_users(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """stored_users with the topic upserted: one row per lower-cased id, written_at its time.

    With ``since``, only rows written at or after that time: the last write of an id is
    as late as asked for exactly if it wins among the writes that are.
    """
    cands = merge_candidates(landed.read_stored_users(spark, folder),
                             accepted_messages(spark, folder))
    if since is not None:
        cands = cands.filter(F.col("_t") >= F.lit(since))
    win = F.max_by(F.struct(*schemas.VALUE_COLUMNS, "_t"), F.struct("_t", "_src", "_p", "_o"))
    return cands.groupBy("id").agg(win.alias("_w")).select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in schemas.VALUE_COLUMNS],
        F.col("_w._t").alias("written_at"))


def merge_topic_into_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic into the existing stored_users table; return its new state.

    The merged rows become the users table: plain SQL on it returns them.  Only rows that it
    does not hold yet are written, so merging again writes nothing.  ``written_at`` is the
    winning row's time; a message wins over a stored row of the same time.
    """
    base = lasting_dir(spark)
    name, _ = stream_load.prepare_table(spark, NAMESPACE, TABLE,
                                        f"{base}/tables/{NAMESPACE}/{TABLE}")
    load = _load_name("merge", landed.table_path(folder, "stored_users"),
                      landed.table_path(folder, "topic_messages"), name)
    stored = tables.stored_rows_as_batch(landed.read_stored_users(spark, folder))
    return serve_rows(spark, stored.unionByName(accepted_messages(spark, folder).select(stored.columns)), name, load)


def serve_rows(spark: SparkSession, rows: DataFrame, log_table: str, load: str, view: str = f"{NAMESPACE}.{TABLE}") -> DataFrame:
    """Upsert ``rows`` into a load of the keyed log and let ``view`` answer from it; returns its current rows."""
    latest = keys.latest_by_key(rows, "id", tables.LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True)
    held = tables.live_log(spark, log_table, load).select("id", *tables.LOG_ORDER)
    tables.upsert_batch(stage(latest.join(held, held.columns, "left_anti"), "changed"), log_table, load, uuid.uuid4().hex)
    tables.ensure_view(spark, view, log_table, load)
    return tables.scan_table(spark, log_table, load, with_time=True)


def users_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses through the wire format into the keyed table, as one batch.

    Accepted records are encoded exactly as the ingest publishes them, decoded as the
    load decodes them, and resolved to the latest row per id.
    """
    from keyfeed.plans import ingest

    topic, quarantine = ingest.topic_and_quarantine(spark, folder)
    ingest.ingest(ingest.classified(spark, folder), topic, quarantine)
    good = msg.accepted(msg.decode_json(topic.read()))
    return keys.latest_by_key(good, "id", schemas.MESSAGE_ORDER, schemas.VALUE_COLUMNS) \
        .select(*schemas.TABLE_COLUMNS)


def republish_users_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row as one JSON wire message of its 11 columns, nulls as JSON null.

    The messages are appended to an offline topic folder; the rows are returned.
    """
    from keyfeed.sources import topic_files

    users = landed.read_stored_users(spark, folder)
    out = users.select("id", msg.encode_value(
        {c: F.col(c) for c in schemas.TABLE_COLUMNS}).alias("value"))
    topic_dir = f"{fresh_dir(spark, 'republish')}/topic/{schemas.DEFAULT_TOPIC}"
    rows = topic_files.as_topic_rows(out.withColumn("_t", F.current_timestamp()),
                                     schemas.DEFAULT_TOPIC, seq="id", timestamp="_t",
                                     offset=F.lit(None).cast("long"))
    topic_files.append_to_topic(rows, topic_dir, "republish")
    return out


def latest_message_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid id: the winning message's position and time, and how many messages share it."""
    acc = msg.accepted(msg.decode_json(landed.read_topic(spark, folder),
                                       keep=("partition", "offset", "timestamp", "value"),
                                       fields=["id"]))
    per_value = acc.groupBy("id", F.sha2("value", 256)).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("timestamp", "partition", "offset")).alias("w"))
    return per_value.groupBy("id").agg(
        F.max("w").alias("w"), F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_values")).select(
        "id", F.col("w.partition").alias("win_partition"), F.col("w.offset").alias("win_offset"),
        F.col("w.timestamp").alias("win_timestamp"), "messages", "distinct_values")


# DuckDB SQL over the landed tables (as views named after them) that states what
# the jobs above return; the tests compare each job with its statement.
DECODED_TOPIC_SQL = """WITH m AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS t
  FROM topic_messages
), o AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS obj FROM m
), w AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(t, '$.id') END AS written_id FROM o
), decoded AS (
  SELECT "partition", "offset", "timestamp", value, written_id,
    lower(written_id) AS id,
    CASE WHEN obj THEN json_extract_string(t, '$.first_name') END AS first_name,
    CASE WHEN obj THEN json_extract_string(t, '$.last_name') END AS last_name,
    CASE WHEN obj THEN json_extract_string(t, '$.gender') END AS gender,
    CASE WHEN obj THEN json_extract_string(t, '$.address') END AS address,
    CASE WHEN obj THEN json_extract_string(t, '$.post_code') END AS post_code,
    CASE WHEN obj THEN json_extract_string(t, '$.email') END AS email,
    CASE WHEN obj THEN json_extract_string(t, '$.username') END AS username,
    CASE WHEN obj THEN json_extract_string(t, '$.dob') END AS dob,
    CASE WHEN obj THEN json_extract_string(t, '$.registered_date') END AS registered_date,
    CASE WHEN obj THEN json_extract_string(t, '$.phone') END AS phone,
    CASE WHEN obj THEN json_extract_string(t, '$.picture') END AS picture,
    CASE WHEN value IS NULL THEN 'null_value' WHEN NOT obj THEN 'malformed'
         WHEN written_id IS NULL THEN 'null_key'
         WHEN NOT regexp_matches(lower(written_id), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN 'bad_key' END AS reason
  FROM w
), accepted AS (SELECT * FROM decoded WHERE reason IS NULL
), users AS (
  SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM accepted) WHERE rn = 1
)
"""
MERGED_USERS_CTE_SQL = DECODED_TOPIC_SQL + """, cand AS (
  SELECT lower(id) AS id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, written_at AS t, 0 AS src, NULL::INT AS p, NULL::BIGINT AS o FROM stored_users
  UNION ALL
  SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, "timestamp", 1, "partition", "offset" FROM accepted
), merged AS (
  SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, t AS written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t DESC, src DESC, p DESC NULLS LAST, o DESC NULLS LAST) AS rn FROM cand)
  WHERE rn = 1)
"""
DECODE_TOPIC_MESSAGES_SQL = DECODED_TOPIC_SQL + """SELECT "partition", "offset", "timestamp", id, first_name, last_name, gender, address,
  post_code, email, username, dob, registered_date, phone, picture, reason FROM decoded
"""
TOPIC_LOAD_REJECTS_SQL = DECODED_TOPIC_SQL + """SELECT "partition", "offset", "timestamp", reason FROM decoded WHERE reason IS NOT NULL
"""
LOADED_USERS_SQL = DECODED_TOPIC_SQL + """SELECT * FROM users
"""
LATEST_MESSAGE_PER_ID_SQL = DECODED_TOPIC_SQL + """SELECT id,
  arg_max("partition", ("timestamp", "partition", "offset")) AS win_partition,
  arg_max("offset", ("timestamp", "partition", "offset")) AS win_offset,
  max("timestamp") AS win_timestamp, count(*) AS messages, count(DISTINCT value) AS distinct_values
  FROM accepted GROUP BY id
"""
MERGED_USERS_SQL = MERGED_USERS_CTE_SQL + """SELECT * FROM merged
"""
STORED_USERS_SCAN_SQL = """SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture FROM stored_users
"""
