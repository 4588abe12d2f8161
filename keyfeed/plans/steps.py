"""One job per transform step, each applied to the whole landed tables.

These expose the intermediate state of the ingest and the load one step at a time
(what survives the status check, what the flattened records look like, what the
decoder makes of the topic), which is how a failing run is usually debugged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.functions import json as js
from keyfeed.operators import keys
from keyfeed.operators import messages as msg
from keyfeed.operators import responses as resp
from keyfeed.operators import tables
from keyfeed.plans import ingest as ingest_jobs
from keyfeed.plans import load as load_jobs
from keyfeed.session import fresh_dir, last_duplicate_key_wins, materialize, shared_dir, spread
from keyfeed.sources import landed
from keyfeed.sources import topic_files


def _parsed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that pass the status check, with body and first result as variants."""
    r = spread(resp.drop_failed_responses(landed.read_responses(spark, folder)))
    with last_duplicate_key_wins(spark):
        p = materialize(r, ["fetch_seq", "run_id", "fetched_at", "status"],
                        parsed=js.exact_variant("body"))
        p = materialize(p, ["fetch_seq", "run_id", "fetched_at", "status", "parsed"],
                        profile=resp.first_result_of("parsed"))
    return p


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic from its earliest offset, all partitions, in Kafka's seven columns."""
    return landed.read_topic(spark, folder)


def drop_failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose request completed with a status outside 400-599."""
    return resp.drop_failed_responses(landed.read_responses(spark, folder)).drop("body")


def bounded_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of known runs fetched within their run's window."""
    return resp.bounded_ingest(landed.read_responses(spark, folder),
                               landed.read_runs(spark, folder)).drop("body")


def parse_response(spark: SparkSession, folder: str) -> DataFrame:
    """Good-status responses whose body is exactly one JSON value, as compact JSON text."""
    p = _parsed_profiles(spark, folder)
    return p.filter(F.col("parsed").isNotNull()).select(
        "fetch_seq", "status", F.to_json("parsed").alias("parsed_json"))


def first_result(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed responses with a non-empty first result, as compact JSON text."""
    p = _parsed_profiles(spark, folder)
    return p.filter(~resp.empty_results("parsed", "profile")).select(
        "fetch_seq", F.to_json("profile").alias("profile_json"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """First results in which every required leaf is present (null leaves kept)."""
    p = _parsed_profiles(spark, folder).filter(~resp.empty_results("parsed", "profile"))
    return p.filter(resp.has_leaves("profile")).select("fetch_seq", F.to_json("profile").alias("profile_json"))


def flatten_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Complete profiles flattened into the record fields (without the id)."""
    p = _parsed_profiles(spark, folder).filter(~resp.empty_results("parsed", "profile")
                                               & resp.has_leaves("profile"))
    return resp.flatten_profile(p, "profile", keep=("fetch_seq",))


def assign_id(spark: SparkSession, folder: str) -> DataFrame:
    """A replay-safe id for every distinct fetch_seq."""
    r = landed.read_responses(spark, folder).select("fetch_seq").distinct()
    return resp.assign_id(r)


def format_address(spark: SparkSession, folder: str) -> DataFrame:
    """The composed address of every complete profile."""
    return flatten_profile(spark, folder).select("fetch_seq", "address")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of accepted responses and of each refusal reason, gathered while the
    accepted rows are written."""
    accepted, _, obs = resp.split_rejects(ingest_jobs.classified(spark, folder))
    accepted.write.parquet(fresh_dir(spark, "split_rejects"))
    counts = obs.get
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "outcome string, rows bigint")


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records encoded as UTF-8 JSON wire messages, one per fetch_seq."""
    acc = ingest_jobs.classified(spark, folder).filter(F.col("reason").isNull())
    return ingest_jobs.wire_messages(acc).select("offset", "value") \
        .withColumnRenamed("offset", "fetch_seq")


def write_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records appended to an offline topic folder; returns the topic as read back."""
    acc = ingest_jobs.classified(spark, folder).filter(F.col("reason").isNull())
    topic_dir = f"{fresh_dir(spark, 'topic')}/{schemas.DEFAULT_TOPIC}"
    topic_files.append_to_topic(ingest_jobs.wire_messages(acc), topic_dir, "write_topic")
    return topic_files.read_topic_dir(spark, topic_dir)


def decode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every message value as UTF-8 text, with its position and time."""
    return msg.decode_text(landed.read_topic(spark, folder))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the 12 wire fields with its first refusal reason."""
    return load_jobs.decode_topic_messages(spark, folder)


def expand_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded fields packed into one struct and promoted back to columns."""
    d = load_jobs.decoded(spark, folder).select(
        "partition", "offset", F.struct(*schemas.WIRE_FIELDS).alias("record"))
    return msg.expand_struct(d, "record", keep=("partition", "offset"))


def validate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages with their id lower-cased and checked (null_key, bad_key)."""
    d = load_jobs.decoded(spark, folder).filter(~F.col("reason").isin("null_value", "malformed")
                                                 | F.col("reason").isNull())
    return keys.validate_key(d.select("partition", "offset", "id", F.lit(None).cast("string")
                                      .alias("reason")))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages bound by name to the table's 11 columns (dob and extras dropped)."""
    return keys.conform_columns(load_jobs.accepted_messages(spark, folder), schemas.TABLE_SCHEMA)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest accepted row per id: the load's table, computed as a batch."""
    return load_jobs.current_users(spark, folder)


def _catalog_round_trip(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Create namespace and table twice, upsert the decoded topic as one batch twice,
    and read the table back: the DDL and the batch write are safe to repeat."""
    base = shared_dir(spark)
    for _ in range(2):
        tables.ensure_namespace(spark, load_jobs.NAMESPACE,
                                f"{base}/tables/{load_jobs.NAMESPACE}.db")
        tables.ensure_table(spark, f"{load_jobs.NAMESPACE}.{table}",
                            f"{base}/tables/{load_jobs.NAMESPACE}/{table}")
    name = f"{load_jobs.NAMESPACE}.{table}"
    load = load_jobs._load_name(table, landed.table_path(folder, "topic_messages"))
    good = load_jobs.accepted_messages(spark, folder)
    for _ in range(2):
        tables.upsert_batch(good, name, load, 0)
    return tables.scan_table(spark, name, load)


def ensure_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespace (and table) twice, load the topic, read the table back:
    repeating the DDL changes nothing."""
    return _catalog_round_trip(spark, folder, "created_users_ddl_check")


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the keyed table twice (the second time finds it and leaves it), load the
    topic, read the table back."""
    return _catalog_round_trip(spark, folder, "created_users_ddl_check")


def upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decoded topic as one batch twice and read the table back: the repeat
    leaves the current rows unchanged."""
    return _catalog_round_trip(spark, folder, "created_users_batch_check")


def upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic streamed into the keyed table, drained once."""
    return load_jobs.load_topic_to_users(spark, folder)


def run_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming load started, run until the backlog is drained, and stopped."""
    return load_jobs.load_topic_to_users(spark, folder)


def resume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stopped load resumed from its saved progress."""
    return load_jobs.resume_load_after_stop(spark, folder)
