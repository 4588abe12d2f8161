"""Repairs of the users table and the topic: release, erasure, undoing a backfill, new keys.

Each job writes the repaired tables as new ones below the shared folder and leaves the given
ones as they are.  What it returns lists what was changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.functions.contact import email_domain
from keyfeed.operators import messages as msg
from keyfeed.operators import tables
from keyfeed.operators.keys import latest_by_key
from keyfeed.operators.sequence import rank_in_group, time_bucket
from keyfeed.plans import load
from keyfeed.session import fresh_dir, stage
from keyfeed.sources import landed
from keyfeed.sources.batch_log import BatchLog
from keyfeed.streaming import load as stream_load

POSITION = ["partition", "offset"]
# Width of the blocks of offsets in which messages meet the batches that cover them.
OFFSET_BLOCK = 4096


def repaired_id(written: Column) -> Column:
    """A UUID in the usual notation from one with other spaces, hyphens or braces; null for other text."""
    digits = F.regexp_replace(F.lower(written), r"[ \t\n\r{}-]", "")
    parts = [F.substring(digits, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(digits.rlike(r"^[0-9a-f]{32}\z"), F.concat_ws("-", *parts))


def replay_quarantine(spark: SparkSession, table: str, quarantine: str, name: str) -> DataFrame:
    """Repair the ids of refused messages of load ``name``, upsert these and release them.

    A message keeps its time, so it does not undo a later write.  Returns partition, offset,
    timestamp, id, is_new (no accepted message had that id) and applied (it is now the id's row).
    """
    refused = tables.read_rejects(spark, quarantine, name).where("reason = 'bad_key'").drop("reason")
    rows = msg.decode_json(refused, keep=["timestamp", *POSITION]).withColumn("id", repaired_id(F.col("id"))).where("id is not null")
    rows = stage(rows.select("id", *schemas.VALUE_COLUMNS, *tables.LOG_ORDER), "repaired")
    known = stage(tables.live_log(spark, table, name).join(rows, "id", "left_semi").select("id").distinct(), "known_ids")
    tables.upsert_batch(latest_by_key(rows, "id", tables.LOG_ORDER, schemas.VALUE_COLUMNS, keep_order=True), table, name, uuid.uuid4().hex)
    tables.release(rows, quarantine, name)
    winners = tables.live_log(spark, table, name).groupBy("id").agg(F.max(F.struct(*tables.LOG_ORDER)).alias("_last"))
    found = rows.join(known.withColumn("_known", F.lit(True)), "id", "left").join(winners, "id")
    return stage(found.select(*POSITION, "timestamp", "id", F.col("_known").isNull().alias("is_new"),
                              (F.struct(*tables.LOG_ORDER) == F.col("_last")).alias("applied")), "replayed")


def replay_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic into a new table, then replay what its quarantine can give back."""
    topic = landed.stream_table(spark, folder, "topic_messages", schemas.TOPIC_SCHEMA)
    table, name = load.load_topic(spark, topic, fresh_dir(spark, "replay"))
    return replay_quarantine(spark, table, f"{load.NAMESPACE}.{load.TABLE}_rejects", name)


def erase_domain(spark: SparkSession, folder: str, domain: str, out: str) -> DataFrame:
    """Write users table, topic and responses without the users of a mail domain to folder ``out``.

    A user belongs to the domain if any stored row or accepted message of the id, an old one
    included, has such an e-mail.  Refused messages and responses go if they mention it.
    Returns store, id, partition and position of each erased item.
    """
    stored, topic, responses = landed.read_stored_users(spark, folder), landed.read_topic(spark, folder), landed.read_responses(spark, folder)

    def mentions(text: Column) -> Column:
        return F.coalesce(text.rlike(rf"(?i)@\Q{domain}\E"), F.lit(False))

    decoded = stage(msg.decode_json(topic, fields=["id", "email"], keep=[*POSITION, "value"]).select(
        *POSITION, "id", "email", "reason", mentions(F.col("value").cast("string")).alias("mentioned")), "decoded")
    good, refused = msg.accepted(decoded), decoded.where("reason is not null and mentioned")
    theirs = email_domain("email") == domain.lower()
    users = stage(stored.where(theirs).select(F.lower("id").alias("id")).union(good.where(theirs).select("id")).distinct(), "users")
    none = F.lit(None)
    messages = good.join(users, "id", "left_semi").select("id", *POSITION).union(refused.select(none.cast("string"), *POSITION))
    gone = stage(
        stored.join(users.withColumnRenamed("id", "_id"), F.lower("id") == F.col("_id"), "left_semi")
        .select(F.lit("stored_users").alias("store"), "id", none.cast("int").alias("partition"), none.cast("long").alias("position"))
        .union(messages.select(F.lit("topic_messages"), "id", *POSITION))
        .union(responses.where(mentions(F.col("body"))).select(F.lit("api_responses"), none.cast("string"), none.cast("int"), "fetch_seq").distinct()), "erased")

    def write(table: DataFrame, name: str, keys: dict[str, str]) -> None:
        items = gone.where(F.col("store") == name).select(*[F.col(c).alias(k) for k, c in keys.items()])
        table.join(items, list(keys), "left_anti").select(table.columns).write.parquet(landed.table_path(out, name))

    write(stored, "stored_users", {"id": "id"})
    write(topic, "topic_messages", {"partition": "partition", "offset": "position"})
    write(responses, "api_responses", {"fetch_seq": "position"})
    return gone


def erase_mail_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the users of example.org from the users table, the topic and the landed responses."""
    return erase_domain(spark, folder, "example.org", fresh_dir(spark, "erased_domain"))


def undo_source(spark: SparkSession, folder: str, source: str, out: str) -> DataFrame:
    """Undo what messages of one ``source`` did to the users table.

    Writes the repaired table, the topic without these messages and the messages themselves to
    folder ``out``.  Returns each id whose row came from such a message: ``restored`` with the row
    that it has without them, or ``removed``.
    """
    good = msg.accepted(msg.decode_json(landed.read_topic(spark, folder), fields=[*schemas.WIRE_FIELDS, "source"]))
    marked = stage(good.withColumn("undone", F.coalesce(F.col("source") == source, F.lit(False))), "marked")
    candidates = load.merge_candidates(landed.read_stored_users(spark, folder), marked, ["undone"])
    order, undone = F.struct("_t", "_src", "_p", "_o"), F.coalesce("undone", F.lit(False))
    merged = stage(candidates.groupBy("id").agg(
        F.max_by(undone, order).alias("came_from_it"),
        F.max_by(F.struct(*schemas.VALUE_COLUMNS, F.col("_t").alias("written_at")), F.when(~undone, order)).alias("row")), "merged")
    merged.where("row is not null").select("id", "row.*").write.parquet(landed.table_path(out, "stored_users"))
    topic, aside = landed.read_topic(spark, folder), marked.where("undone").select(*POSITION)
    topic.join(aside, POSITION, "left_anti").select(topic.columns).write.parquet(landed.table_path(out, "topic_messages"))
    topic.join(aside, POSITION, "left_semi").select(topic.columns).write.parquet(landed.table_path(out, "undone_messages"))
    return merged.where("came_from_it").select("id", F.when(F.col("row").isNull(), "removed").otherwise("restored").alias("action"), "row.*")


def undo_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the messages whose source is ``backfill``."""
    return undo_source(spark, folder, "backfill", fresh_dir(spark, "undone_backfill"))


def rekey_topic(messages: DataFrame, partitions: int, superseded_until: str, out: BatchLog) -> DataFrame:
    """Write accepted messages to ``out`` under their user's id, each user's in order in one partition.

    A message is dropped if its id has a later one up to ``superseded_until``.  Returns
    old_partition, old_offset, id, timestamp, partition and offset.
    """
    rows = msg.accepted(msg.decode_json(messages, fields=["id"], keep=["timestamp", *POSITION, "value"]))
    rows = stage(rows.select("id", *tables.LOG_ORDER, "value"), "keyed")
    old = F.col("timestamp") <= F.lit(superseded_until).cast("timestamp")
    kept = rows.where(~old).unionByName(latest_by_key(rows.where(old), "id", tables.LOG_ORDER, ["value"], keep_order=True))
    placed = kept.select("id", "timestamp", "value", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
                         F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"))
    placed = stage(rank_in_group(placed, "partition", ["timestamp", "old_partition", "old_offset"], time_bucket(), "_place")
                   .withColumn("offset", (F.col("_place") - 1).cast("long")), "placed")
    out.add(placed.select(F.col("id").cast("binary").alias("key"), "value", F.lit(schemas.DEFAULT_TOPIC).alias("topic"), "partition", "offset",
                          "timestamp", F.lit(0).alias("timestampType")))
    return placed.select("old_partition", "old_offset", "id", "timestamp", "partition", "offset")


def rekey_topic_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the topic keyed by user id, without messages superseded by 15 April 2025 (UTC)."""
    topic = landed.read_topic(spark, folder)
    out = BatchLog(spark, f"{fresh_dir(spark, 'rekeyed')}/{schemas.DEFAULT_TOPIC}", schemas.TOPIC_SCHEMA)
    return rekey_topic(topic, max(topic.select("partition").distinct().count(), 1), "2025-04-15T00:00:00Z", out)


def feed_store(spark: SparkSession, messages: DataFrame, store, name: str) -> None:
    """Load ``messages`` into the keyed table and an external ``store``, one ``batch_id`` after another."""
    table, quarantine = stream_load.prepare_table(spark, load.NAMESPACE, load.TABLE, f"{load.lasting_dir(spark)}/tables/{load.NAMESPACE}/{load.TABLE}")
    stream_load.write_batches(stream_load.decoded_for_table(messages, keep=["batch_id"]), table, name, quarantine, store)


def batch_numbers(topic: DataFrame, commits: DataFrame, other: int) -> DataFrame:
    """(partition, offset, batch_id): the smallest batch that covers each message, or ``other``.

    Messages meet only the batches of their own block of offsets.
    """
    end = topic.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] + 1
    blocks = F.sequence(F.floor(F.col("start_offset") / OFFSET_BLOCK), F.floor((F.col("end_offset") - 1) / OFFSET_BLOCK))
    spans = (commits.select("batch_id", "partition", "start_offset", F.least("end_offset", F.lit(end)).alias("end_offset"))
             .where("start_offset < end_offset").withColumn("_block", F.explode(blocks)))
    within = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    found = topic.select(*POSITION, F.floor(F.col("offset") / OFFSET_BLOCK).alias("_block")).join(spans, ["partition", "_block"], "left")
    return found.groupBy(*POSITION).agg(F.coalesce(F.min(F.when(within, F.col("batch_id"))), F.lit(other)).alias("batch_id"))


def feed_external_store(spark: SparkSession, folder: str) -> DataFrame:
    """Feed a keyed store with the topic in the batches of an earlier load; returns every row written.

    Messages outside that load's batches form the last one.  A log of batches stands in for the
    store, so that each write can be seen.
    """
    topic, commits = landed.read_topic(spark, folder), landed.read_commits(spark, folder)
    last = commits.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    written = BatchLog(spark, fresh_dir(spark, "fed_store"), spark.createDataFrame([], "batch_id long, is_new boolean, " + ", ".join(f"{c} string" for c in schemas.TABLE_COLUMNS)).schema)

    def store(rows: DataFrame, batch_id) -> None:
        written.add(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), str(batch_id))

    feed_store(spark, topic.join(batch_numbers(topic, commits, last), POSITION), store, uuid.uuid4().hex)
    return written.read()


# DuckDB SQL over the landed tables that states what the jobs above return.
REPLAYED_MESSAGES_SQL = load.DECODED_TOPIC_SQL + r""", bare AS (
  SELECT "partition", "offset", "timestamp", regexp_replace(lower(written_id), '[ \t\n\r{}-]', '', 'g') AS d FROM decoded WHERE reason = 'bad_key'
), fixed AS (
  SELECT "partition", "offset", "timestamp", concat_ws('-', d[1:8], d[9:12], d[13:16], d[17:20], d[21:32]) AS id
  FROM bare WHERE regexp_full_match(d, '[0-9a-f]{32}')
), last AS (
  SELECT id, max(("timestamp", "partition", "offset")) AS w
  FROM (SELECT id, "timestamp", "partition", "offset" FROM accepted UNION ALL SELECT id, "timestamp", "partition", "offset" FROM fixed) GROUP BY id
) SELECT "partition", "offset", "timestamp", id, id NOT IN (SELECT id FROM accepted) AS is_new, ("timestamp", "partition", "offset") = w AS applied
  FROM fixed JOIN last USING (id)
"""
ERASED_ITEMS_SQL = load.DECODED_TOPIC_SQL + r""", theirs AS (
  SELECT lower(id) AS id FROM stored_users WHERE email LIKE '%@%' AND lower(trim(regexp_extract(email, '@([^@]*)$', 1))) = 'example.org'
  UNION SELECT id FROM accepted WHERE email LIKE '%@%' AND lower(trim(regexp_extract(email, '@([^@]*)$', 1))) = 'example.org'
) SELECT 'stored_users' AS store, id, NULL::INT AS "partition", NULL::BIGINT AS position FROM stored_users WHERE lower(id) IN (SELECT id FROM theirs)
  UNION ALL SELECT 'topic_messages', id, "partition", "offset" FROM accepted WHERE id IN (SELECT id FROM theirs)
  UNION ALL SELECT 'topic_messages', NULL, "partition", "offset" FROM decoded WHERE reason IS NOT NULL AND value IS NOT NULL AND lower(decode(value)) LIKE '%@example.org%'
  UNION ALL SELECT DISTINCT 'api_responses', NULL, NULL::INT, fetch_seq FROM api_responses WHERE lower(body) LIKE '%@example.org%'
"""
UNDONE_BACKFILL_SQL = load.DECODED_TOPIC_SQL + """, cand AS (
  SELECT lower(id) AS id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, written_at AS t, 0 AS src, -1 AS p, -1 AS o, false AS bf FROM stored_users
  UNION ALL
  SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, "timestamp", 1, "partition", "offset",
    coalesce(json_extract(decode(value), '$.source')::VARCHAR = '"backfill"', false) FROM accepted
), before AS (SELECT id, arg_max(bf, (t, src, p, o)) AS bf FROM cand GROUP BY id
), after AS (SELECT * FROM cand WHERE NOT bf QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, src DESC, p DESC, o DESC) = 1
) SELECT before.id, CASE WHEN after.id IS NULL THEN 'removed' ELSE 'restored' END AS action,
    first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture, t AS written_at
  FROM before LEFT JOIN after USING (id) WHERE before.bf
"""
