"""Monitoring jobs over the users topic: progress, holes, replays, late data and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.functions.time import utc_date
from keyfeed.operators import messages as msg
from keyfeed.operators import sequence as seq
from keyfeed.plans import load as load_sql
from keyfeed.plans.load import accepted_messages
from keyfeed.session import stage
from keyfeed.sources import landed


def _progress(commits: DataFrame) -> DataFrame:
    """Per partition of the stopped load: committed end offset (null when none), last commit time."""
    return commits.groupBy("partition").agg(
        F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))).alias("committed"),
        F.max("committed_at").alias("last_commit"))


def _open_ranges(commits: DataFrame) -> DataFrame:
    """Per partition: the offset ranges written but not committed, touching ones merged."""
    in_order = Window.partitionBy("partition").orderBy("start_offset", "end_offset")
    apart = F.coalesce(F.col("start_offset") > F.max("end_offset").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (commits.filter(F.col("committed_at").isNull()).withColumn("_apart", apart.cast("int"))
            .withColumn("_range", F.sum("_apart").over(in_order))
            .groupBy("partition", "_range").agg(F.min("start_offset").alias("start_offset"),
                                                F.max("end_offset").alias("end_offset"))
            .groupBy("partition").agg(F.collect_list(F.struct("start_offset", "end_offset")).alias("open_ranges")))


def pending_after_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a restarted load still has to read: offset >= last committed end offset.

    The topic is scanned once against the per-partition progress; whether a message lies
    in an uncommitted batch is a test over that partition's merged ranges.
    """
    commits = landed.read_commits(spark, folder)
    progress = _progress(commits).join(_open_ranges(commits), "partition", "left")
    topic = landed.read_topic(spark, folder).select("partition", "offset", "timestamp")
    j = topic.join(progress, "partition", "left")
    in_open = F.coalesce(F.exists(
        F.col("open_ranges"),
        lambda r: (F.col("offset") >= r["start_offset"]) & (F.col("offset") < r["end_offset"])),
        F.lit(False))
    return j.filter(F.col("offset") >= F.coalesce(F.col("committed"), F.lit(0))).select(
        "partition", "offset", "timestamp", in_open.alias("in_uncommitted_batch"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: end of the topic, committed progress, lag in offsets and messages.

    Partitions known only from the topic or only from the progress are listed too.
    """
    progress = _progress(landed.read_commits(spark, folder))
    committed = F.coalesce(F.col("committed"), F.lit(0)).cast("long")
    offsets = landed.read_topic(spark, folder).select("partition", "offset").join(progress, "partition", "left")
    topic = offsets.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count_if(F.col("offset") >= committed).alias("lag_messages"))
    both = topic.join(progress, "partition", "full_outer").select(
        "partition", F.coalesce("end_offset", F.lit(0)).cast("long").alias("end_offset"),
        committed.alias("committed_offset"), F.coalesce("lag_messages", F.lit(0)).cast("long").alias("lag_messages"), "last_commit")
    return both.select("partition", "end_offset", "committed_offset",
                       (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
                       "lag_messages", "last_commit")


def _messages_below(topic: DataFrame, points: DataFrame) -> DataFrame:
    """(partition, offset, below): how many of a partition's messages come before each of ``points``.

    Whole slices of offsets are counted once; only the slice of a point is compared with it.
    """
    slices = (F.floor(F.col("offset") / 10_000)).alias("_slice")
    topic = topic.select("partition", "offset", slices)
    points = points.distinct().select("partition", "offset", slices)
    sizes = topic.withColumn("_n", F.lit(1)).unionByName(points.withColumn("_n", F.lit(0))) \
        .groupBy("partition", "_slice").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = points.join(topic.withColumnRenamed("offset", "_message"), ["partition", "_slice"], "left") \
        .groupBy("partition", "_slice", "offset").agg(F.count_if(F.col("_message") < F.col("offset")).alias("_inside"))
    return inside.join(before, ["partition", "_slice"]).select("partition", "offset", (F.col("_before") + F.col("_inside")).alias("below"))


def stream_lag_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and partition of the load: offsets and messages read, and the lag left after it.

    Uncommitted batches are listed too.  The lag is negative when a batch ran past the topic.
    """
    commits = landed.read_commits(spark, folder)
    topic = landed.read_topic(spark, folder).select("partition", "offset")
    below = _messages_below(topic, commits.select("partition", F.explode(F.array("start_offset", "end_offset")).alias("offset")))
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("_end"), F.count(F.lit(1)).alias("_messages"))
    read = commits.join(below.select("partition", F.col("offset").alias("start_offset"), F.col("below").alias("_start")), ["partition", "start_offset"]) \
        .join(below.select("partition", F.col("offset").alias("end_offset"), F.col("below").alias("_stop")), ["partition", "end_offset"]) \
        .join(ends, "partition", "left")
    return read.select(
        "batch_id", "partition", F.col("committed_at").isNotNull().alias("committed"),
        (F.col("end_offset") - F.col("start_offset")).alias("offsets_read"),
        F.greatest(F.col("_stop") - F.col("_start"), F.lit(0)).cast("long").alias("messages_read"),
        (F.coalesce("_end", F.lit(0)) - F.col("end_offset")).cast("long").alias("lag_offsets"),
        (F.coalesce("_messages", F.lit(0)) - F.col("_stop")).cast("long").alias("lag_messages"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes between consecutive present offsets of each partition."""
    offsets = landed.read_topic(spark, folder).select("partition", "offset").distinct()
    prev = seq.with_previous(offsets, "partition", ["offset"], seq.offset_bucket(), ["offset"])
    return prev.filter(F.col("offset") > F.col("prev_offset") + 1).select(
        "partition", (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value repeats an earlier message byte for byte, with their original.

    Values are grouped by their SHA-256 digest.  The position of a copy in its group
    is counted per hour slice, so a value sent very often is spread over many tasks.
    """
    topic = landed.read_topic(spark, folder).filter(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", F.sha2(F.col("value"), 256).alias("digest"))
    ranked = seq.rank_in_group(topic, "digest", schemas.MESSAGE_ORDER, seq.hour_bucket())
    originals = topic.groupBy("digest").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("o"),
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return ranked.filter(F.col("rank") > 1).join(originals, "digest").select(
        "partition", "offset", "timestamp",
        F.col("o.partition").alias("orig_partition"), F.col("o.offset").alias("orig_offset"),
        F.col("o.timestamp").alias("orig_timestamp"),
        (F.col("rank") - 1).cast("long").alias("copy_no"))


def late_messages(spark: SparkSession, folder: str, lateness_s: int = 3600) -> DataFrame:
    """Messages more than ``lateness_s`` behind the greatest earlier timestamp of their partition."""
    topic = landed.read_topic(spark, folder).select("partition", "offset", "timestamp")
    hw = seq.running_max_before(topic, "partition", ["offset"], seq.offset_bucket(),
                                "timestamp", "high_water")
    behind = (F.unix_micros("high_water") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return hw.filter(F.unix_micros("high_water") - F.unix_micros("timestamp") > lateness_s * 1_000_000) \
        .select("partition", "offset", "timestamp", "high_water", behind.alias("behind_seconds"))


def _outcome() -> F.Column:
    return F.coalesce(F.col("reason"), F.lit("accepted"))


def message_outcomes_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and refused messages per partition and outcome."""
    d = msg.decode_json(landed.read_topic(spark, folder), fields=["id"], keep=("partition",))
    return d.groupBy("partition", _outcome().alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("messages"))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level name in messages that are one JSON object: how many carry it, how
    many with null, how many lack it.  The 12 wire names are always listed."""
    from keyfeed.functions import json as js
    from keyfeed.session import last_duplicate_key_wins, materialize, spread

    topic = spread(landed.read_topic(spark, folder).select("value"))
    with last_duplicate_key_wins(spark):
        parsed = materialize(topic, [], _v=js.parse_variant(F.col("value").cast("string")))
    # Each object's names with a null flag, parsed once and staged; the object count
    # is then read from the staged rows.
    names = F.transform(F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>")),
                        lambda e: F.struct(e["key"].alias("key"),
                                           F.is_variant_null(e["value"]).alias("is_null")))
    objects = stage(parsed.filter(js.is_object("_v")).select(names.alias("names")), "schema_drift")
    total = objects.count()
    entries = objects.select(F.inline("names"))
    seen = entries.groupBy(F.col("key").alias("name")).agg(
        F.count(F.lit(1)).alias("present"), F.count_if("is_null").alias("null_valued"))
    expected = spark.createDataFrame([(n,) for n in schemas.WIRE_FIELDS], "name string")
    names = seen.select("name").unionByName(expected).distinct()
    return names.join(seen, "name", "left").select(
        "name", F.col("name").isin(*schemas.WIRE_FIELDS).alias("expected"),
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.coalesce("null_valued", F.lit(0)).cast("long").alias("null_valued"),
        (F.lit(total) - F.coalesce("present", F.lit(0))).cast("long").alias("absent"))


def _per_id(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_messages(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("messages"))


def hot_ids(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of the accepted messages."""
    per_id = stage(_per_id(spark, folder), "hot_ids")
    total = per_id.agg(F.sum("messages")).first()[0] or 0
    return per_id.filter(F.col("messages") >= F.lit(total * min_share)).select(
        "id", "messages", (F.col("messages") / F.lit(float(total or 1))).alias("share"))


def id_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ids written in more than one letter case."""
    acc = accepted_messages(spark, folder, extra=("written_id",))
    per_spelling = acc.groupBy("id", "written_id").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("messages"),
        F.sum(F.when(F.col("written_id") != F.col("id"), F.col("n")).otherwise(0)).alias("not_lower")
    ).filter(F.col("spellings") >= 2).select(
        "id", "spellings", "messages", F.col("not_lower").cast("long").alias("not_lower"))


def messages_per_id_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids have exactly c accepted messages, for each c that occurs."""
    return _per_id(spark, folder).groupBy("messages").agg(F.count(F.lit(1)).alias("ids"))


def id_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: accepted messages, first and last time, partitions seen, span in hours."""
    acc = accepted_messages(spark, folder)
    per_part = acc.groupBy("id", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("f"), F.max("timestamp").alias("l"))
    g = per_part.groupBy("id").agg(
        F.sum("n").alias("messages"), F.min("f").alias("first_ts"), F.max("l").alias("last_ts"),
        F.count(F.lit(1)).alias("partitions"))
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(3_600_000_000.0)
    return g.select("id", F.col("messages").cast("long").alias("messages"), "first_ts", "last_ts",
                    "partitions", span.alias("span_hours"))


def exact_distinct_ids_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: distinct valid ids and accepted messages."""
    acc = accepted_messages(spark, folder).withColumn("day", utc_date("timestamp"))
    per_id = acc.groupBy("day", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("day").agg(F.count(F.lit(1)).alias("ids"),
                                     F.sum("n").cast("long").alias("messages"))


def approx_distinct_ids_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog++ estimate of distinct ids and the exact message count.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the error
    well inside 5%.  The sketch is merged partially before the shuffle, so its cost
    does not grow with the number of ids.
    """
    acc = accepted_messages(spark, folder).withColumn("day", utc_date("timestamp"))
    return acc.groupBy("day").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("messages"))


def approx_top_ids(spark: SparkSession, folder: str, k: int = 10,
                   min_share: float = 0.005) -> DataFrame:
    """Up to ``k`` heaviest ids holding at least ``min_share`` of accepted messages, ranked.

    Counts are aggregated partially on each task before one shuffle of partial
    counts, so memory per task stays bounded; only the top ``k`` of each task reach
    the final ranking.  The counts are exact, which meets any error bound.
    """
    per_id = stage(_per_id(spark, folder), "top_ids")
    total = per_id.agg(F.sum("messages")).first()[0] or 0
    top = per_id.filter(F.col("messages") >= F.lit(total * min_share)) \
        .orderBy(F.col("messages").desc(), F.col("id")).limit(k)
    return top.select("id", F.col("messages").cast("double").alias("est_messages"),
                      F.row_number().over(Window.orderBy(F.col("messages").desc(), "id"))
                      .cast("int").alias("rank"))


def daily_new_updated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: ids seen for the first time, earlier ids updated, accepted messages."""
    acc = accepted_messages(spark, folder).withColumn("day", utc_date("timestamp"))
    per = stage(acc.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n")), "id_days")
    first = per.groupBy("id").agg(F.min("day").alias("first_day"))
    j = per.join(first, "id")
    return j.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_ids"),
        F.count_if(F.col("day") > F.col("first_day")).alias("updated_ids"),
        F.sum("n").cast("long").alias("messages"))


# DuckDB SQL over the landed tables (as views named after them) that states what
# the jobs above return; the tests compare each job with its statement.
OUTCOMES_BY_PARTITION_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT "partition", coalesce(reason, 'accepted') AS outcome, count(*) AS messages
  FROM decoded GROUP BY ALL
"""
HOT_IDS_SQL = load_sql.DECODED_TOPIC_SQL + """, c AS (SELECT id, count(*) AS messages FROM accepted GROUP BY id),
  t AS (SELECT sum(messages) AS total FROM c)
  SELECT id, messages, messages / total AS share FROM c, t WHERE messages >= 0.01 * total
"""
ID_CASE_CONFLICTS_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT id, count(DISTINCT written_id) AS spellings, count(*) AS messages,
  count(*) FILTER (WHERE written_id <> id) AS not_lower FROM accepted GROUP BY id HAVING count(DISTINCT written_id) >= 2
"""
MESSAGES_PER_ID_HISTOGRAM_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT messages, count(*) AS ids FROM
  (SELECT id, count(*) AS messages FROM accepted GROUP BY id) GROUP BY messages
"""
ID_ACTIVITY_SPAN_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT id, count(*) AS messages, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(DISTINCT "partition") AS partitions,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 3600000000.0 AS span_hours
  FROM accepted GROUP BY id
"""
DISTINCT_IDS_DAILY_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT id) AS ids, count(*) AS messages
  FROM accepted GROUP BY 1
"""
NEW_UPDATED_IDS_DAILY_SQL = load_sql.DECODED_TOPIC_SQL + """, a AS (SELECT id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM accepted),
  f AS (SELECT id, min(day) AS first_day FROM a GROUP BY id)
  SELECT day, count(DISTINCT CASE WHEN day = first_day THEN a.id END) AS new_ids,
    count(DISTINCT CASE WHEN day > first_day THEN a.id END) AS updated_ids, count(*) AS messages
  FROM a JOIN f USING (id) GROUP BY day
"""
PENDING_MESSAGES_SQL = """WITH c AS (SELECT "partition", max(end_offset) AS c FROM stream_commits WHERE committed_at IS NOT NULL GROUP BY 1)
  SELECT m."partition", m."offset", m."timestamp",
    EXISTS (SELECT 1 FROM stream_commits u WHERE u.committed_at IS NULL AND u."partition" = m."partition"
            AND u.start_offset <= m."offset" AND m."offset" < u.end_offset) AS in_uncommitted_batch
  FROM topic_messages m LEFT JOIN c USING ("partition") WHERE m."offset" >= coalesce(c.c, 0)
"""
CONSUMER_LAG_SQL = """WITH p AS (SELECT "partition" FROM topic_messages UNION SELECT "partition" FROM stream_commits),
  e AS (SELECT "partition", max("offset") + 1 AS e FROM topic_messages GROUP BY 1),
  c AS (SELECT "partition", max(end_offset) FILTER (WHERE committed_at IS NOT NULL) AS c, max(committed_at) AS lc FROM stream_commits GROUP BY 1)
  SELECT p."partition", coalesce(e.e, 0) AS end_offset, coalesce(c.c, 0) AS committed_offset,
    coalesce(e.e, 0) - coalesce(c.c, 0) AS lag_offsets,
    (SELECT count(*) FROM topic_messages m WHERE m."partition" = p."partition" AND m."offset" >= coalesce(c.c, 0)) AS lag_messages,
    c.lc AS last_commit
  FROM p LEFT JOIN e USING ("partition") LEFT JOIN c USING ("partition")
"""
OFFSET_GAPS_SQL = """WITH o AS (SELECT DISTINCT "partition", "offset" FROM topic_messages),
  l AS (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
  SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
  FROM l WHERE "offset" > prev + 1
"""
REPLAYED_MESSAGES_SQL = """WITH r AS (SELECT "partition", "offset", "timestamp", value,
    row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rk,
    first_value("partition") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS op,
    first_value("offset") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS oo,
    first_value("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS ot
  FROM topic_messages WHERE value IS NOT NULL)
  SELECT "partition", "offset", "timestamp", op AS orig_partition, oo AS orig_offset, ot AS orig_timestamp, rk - 1 AS copy_no
  FROM r WHERE rk > 1
"""
LATE_MESSAGES_SQL = """WITH h AS (SELECT "partition", "offset", "timestamp",
    max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM topic_messages)
  SELECT "partition", "offset", "timestamp", high_water,
    (epoch_us(high_water) - epoch_us("timestamp")) / 1000000.0 AS behind_seconds
  FROM h WHERE epoch_us(high_water) - epoch_us("timestamp") > 3600000000
"""
