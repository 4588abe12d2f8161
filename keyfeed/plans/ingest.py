"""Ingest jobs: landed profile-API responses to wire records on the users topic.

``ingest`` is the job a scheduler calls: it stages the classified responses once in the
shared folder (so parsing and ids are computed once and survive lost executors), publishes
the accepted records to the lasting topic and adds the refused ones with their reason to
the quarantine.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.operators import responses as resp
from keyfeed.session import fresh_dir, lasting_dir, stage
from keyfeed.sources import landed
from keyfeed.sources import topic_files
from keyfeed.sources.batch_log import BatchLog

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["fetch_seq", "run_id"] + schemas.WIRE_FIELDS
REJECT_COLUMNS = ["fetch_seq", "run_id", "fetched_at", "status", "reason"]
QUARANTINE_SCHEMA = T.StructType([f for f in schemas.RESPONSES_SCHEMA if f.name in REJECT_COLUMNS]
                                 + [T.StructField("reason", T.StringType())])


def classified(spark: SparkSession, folder: str, runs: DataFrame | None = None,
               namespace: str = resp.DEFAULT_NAMESPACE, columns: list[str] | None = None) -> DataFrame:
    """Every distinct landed response with its reason and, when accepted, its record.

    With ``columns``, only those columns (and fetch_seq) are kept before copies are
    removed, so fields a caller does not need are never computed.
    """
    runs = landed.read_runs(spark, folder) if runs is None else runs
    responses = landed.read_responses(spark, folder)
    if columns is None:
        return resp.classify_responses(responses, runs, namespace)
    keep = ["fetch_seq"] + [c for c in columns if c != "fetch_seq"]
    return resp.classify_responses(responses, runs, namespace, dedupe=False).select(*keep).distinct()


def topic_and_quarantine(spark: SparkSession, source: str) -> tuple[BatchLog, BatchLog]:
    """The lasting topic and quarantine of the responses landed at ``source``."""
    base = f"{lasting_dir(spark)}/ingest/{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    return (BatchLog(spark, f"{base}/{schemas.DEFAULT_TOPIC}", schemas.TOPIC_SCHEMA),
            BatchLog(spark, f"{base}/quarantine", QUARANTINE_SCHEMA))


def ingest(classified_df: DataFrame, topic, quarantine: BatchLog, batch: str | None = None) -> DataFrame:
    """Publish accepted records and quarantine refused responses; returns the classified rows.

    ``topic`` is a ``BatchLog`` or a ``KafkaTopic``.  The classification is staged once and
    feeds both writes.  Each fetch_seq is published or refused once, however often it lands and
    however often a batch is repeated: a named batch that is there already is not added again,
    and neither is a fetch_seq of another batch.
    """
    from pyspark.sql import Observation

    obs = Observation(f"ingest_{uuid.uuid4().hex}")
    staged = stage(classified_df.observe(
        obs, F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in resp.INGEST_REASONS]), "classified")
    topic.add(wire_messages(staged.filter(F.col("reason").isNull())), batch, once="offset")
    quarantine.add(staged.filter(F.col("reason").isNotNull()), batch, once="fetch_seq")
    log.info("ingest %s: %s", batch or "", obs.get)
    return staged


def accepted_records(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def ingest_responses_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed response; return one row per accepted fetch_seq.

    Columns: fetch_seq, run_id and the 12 wire fields.  Topic and quarantine last: a later run
    adds what has landed since.
    """
    return accepted_records(ingest(classified(spark, folder), *topic_and_quarantine(spark, folder)))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows: each refused distinct fetch_seq with its first reason."""
    return classified(spark, folder).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def latest_scheduled_date(runs: DataFrame):
    """The greatest logical_date of a scheduled run (a one-row aggregate)."""
    row = runs.filter(F.col("trigger") == "scheduled").agg(F.max("logical_date")).first()
    return row[0]


def ingest_for_date(spark: SparkSession, folder: str, logical_date: dt.date | None = None) -> DataFrame:
    """The daily scheduled ingest without catch-up: only runs of one logical date.

    ``logical_date`` defaults to the latest date of a scheduled run.  Runs of that
    date of any trigger and state are processed; earlier dates are never caught up.
    Returns the accepted records, the same rows the full ingest gives for them.
    """
    runs = landed.read_runs(spark, folder)
    day = logical_date or latest_scheduled_date(runs)
    from keyfeed.session import broadcast_if_small

    day_runs = runs.filter(F.col("logical_date") == F.lit(day))
    responses = landed.read_responses(spark, folder).join(
        broadcast_if_small(day_runs.select("run_id")), "run_id", "left_semi")
    cls = resp.classify_responses(responses, day_runs)
    return accepted_records(ingest(cls, *topic_and_quarantine(spark, folder)))


def ingest_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled ingest for the latest scheduled logical date."""
    return ingest_for_date(spark, folder)


def wire_messages(accepted: DataFrame, topic: str = schemas.DEFAULT_TOPIC) -> DataFrame:
    """Accepted records as topic rows, as the ingest publishes them."""
    fields = {c: (F.try_parse_json(F.col("post_code_json")) if c == "post_code" else F.col(c))
              for c in schemas.WIRE_FIELDS}
    value = msg.encode_value(fields)
    # A parsed number keeps 38 digits; longer ones are put back as they came.
    exact = F.regexp_replace(value.cast("string"), '"post_code":[^,}]*', F.concat(F.lit('"post_code":'), "post_code_json"))
    value = F.when(F.col("post_code_json").rlike(r"^-?[0-9]{39,}\z"), exact.cast("binary")).otherwise(value)
    wire = accepted.select("fetch_seq", "fetched_at", value.alias("value"))
    return topic_files.as_topic_rows(wire, topic)


def _compact_first_result():
    """Arrow-batched helper: ``results[0]`` of a JSON body re-serialised compactly.

    Used only for bodies with repeated names, where the last value of a name must be
    kept at the name's first position.  Defined in a closure so that it ships to the
    Python workers by value.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def compact(bodies: pd.Series) -> pd.Series:
        import json

        def one(b):
            r = json.loads(b)["results"][0]
            return None if r is None else json.dumps(r, separators=(",", ":"), ensure_ascii=False)
        return bodies.map(one, na_action="ignore")
    return compact


def parse_response_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct fetch_seq: whether the body is one JSON value, its result count and
    its first result as compact JSON text with names in their original order.

    The first result is copied from the original text, which keeps name order; a
    body with a repeated name (found by a strict parse that refuses them) is
    re-serialised so that the name keeps its last value.
    """
    from keyfeed.functions import json as js
    from keyfeed.session import last_duplicate_key_wins, materialize, spread

    r = spread(landed.read_responses(spark, folder).select("fetch_seq", "status", "body").distinct())
    with last_duplicate_key_wins(spark, allow=False):
        p0 = materialize(r, ["fetch_seq", "status", "body"],
                         _strict_ok=js.parse_variant("body").isNotNull())
    with last_duplicate_key_wins(spark):
        p = materialize(p0, ["fetch_seq", "status", "body", "_strict_ok"],
                        _v=js.exact_variant("body"))
    first = js.get_variant("_v", "$.results[0]")
    has_first = first.isNotNull() & ~js.is_json_null(first)
    dup = F.col("_v").isNotNull() & ~F.col("_strict_ok")
    p2 = materialize(p, ["fetch_seq", "status", "body", "_v"], _has_first=has_first, _dup=dup)
    fixed = _compact_first_result()(F.when(F.col("_dup") & F.col("_has_first"), F.col("body")))
    return p2.select(
        "fetch_seq", "status", F.col("_v").isNotNull().alias("parsed"),
        F.size(F.try_variant_get("_v", "$.results", "array<variant>")).alias("_n"),
        F.when(F.col("_has_first"), F.when(F.col("_dup"), fixed)
               .when(js.type_name(first) == "string", F.to_json(first))  # keeps its quotes
               .otherwise(F.get_json_object("body", "$.results[0]"))).alias("first_result"),
    ).select("fetch_seq", "status", "parsed",
             F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("n_results"), "first_result")


def fetch_profiles_live(spark: SparkSession, folder: str, url: str | None = None,
                        per_run: int = 1, timeout_s: float = 5.0) -> DataFrame:
    """Fetch profiles from the live API for each ingest run and land them as response rows.

    The landed rows are written once below the checkpoint directory and returned from
    there, so later reads do not fetch again.  Every core has requests of its own.
    """
    from keyfeed.session import spread
    from keyfeed.sources import http

    reqs = spread(http.requests_for_runs(landed.read_runs(spark, folder), per_run))
    out = fresh_dir(spark, "fetched")
    http.fetch_responses(reqs, url or http.DEFAULT_URL, timeout_s).write.parquet(out)
    return spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(out)
