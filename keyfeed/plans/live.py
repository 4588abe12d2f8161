"""The live ingest, and the way of its records from the API to the users table.

An API is a function of the runs that returns their answers, so the same job asks the real one
(``keyfeed.sources.http.live_api``) or answers from responses landed before (``landed_api``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.operators import responses as resp
from keyfeed.operators.sequence import offset_bucket, running_sums_before
from keyfeed.plans import ingest, load
from keyfeed.session import fresh_dir, stage
from keyfeed.sources import landed
from keyfeed.sources.batch_log import BatchLog


def landed_api(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An API that answers request k of a run with the run's k-th landed response.

    The clock is the responses' own: each takes ``elapsed_ms`` (null or negative: no time), so a
    request starts at the sum of the run's earlier durations.
    """

    def answers(runs: DataFrame) -> DataFrame:
        asked = responses.select("run_id", "fetch_seq", "elapsed_ms").distinct().join(runs.select("run_id", "window_s"), "run_id")
        duration = F.greatest(F.coalesce("elapsed_ms", F.lit(0)), F.lit(0)).cast("long")
        timed = running_sums_before(asked, "run_id", ["fetch_seq"], offset_bucket("fetch_seq", 1 << 16),
                                    {"started_ms": duration, "earlier": F.lit(1)})
        made = (timed.where(F.col("started_ms") < F.col("window_s").cast("long") * 1000)
                .select("run_id", "fetch_seq", "started_ms", (F.col("earlier") + 1).cast("int").alias("request_no")))
        return responses.select("run_id", "fetch_seq", "status", "body").join(made, ["run_id", "fetch_seq"])

    return answers


def live_ingest(runs: DataFrame, api: Callable[[DataFrame], DataFrame], topic, quarantine: BatchLog,
                batch: str | None = None) -> DataFrame:
    """Ask ``api`` until each run's window ends, and publish every good profile to ``topic``.

    Returns run_id, request_no, fetch_seq, started_ms and reason (null when published), one row
    per request made.  The answers are landed first, as asking again would give others.  Failed
    requests and refused profiles go to the quarantine and never end a run.
    """
    answers = stage(api(runs), "answers")
    timed = answers.join(runs.select("run_id", "started_at"), "run_id").withColumn(
        "fetched_at", F.timestamp_micros(F.unix_micros("started_at") + F.col("started_ms") * 1000)).drop("started_at")
    done = ingest.ingest(resp.classify_responses(timed, runs, keep=["request_no", "started_ms"]), topic, quarantine, batch)
    return done.select("run_id", "request_no", "fetch_seq", "started_ms", "reason")


def run_live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The live ingest of every run, answered from the landed responses."""
    base = fresh_dir(spark, "live_ingest")
    return live_ingest(landed.read_runs(spark, folder), landed_api(landed.read_responses(spark, folder)),
                       BatchLog(spark, f"{base}/{schemas.DEFAULT_TOPIC}", schemas.TOPIC_SCHEMA),
                       BatchLog(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA))


def ingest_then_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the responses in three batches, each repeated, and load the users from the topic alone.

    Returns fetch_seq, run_id, the 11 table columns and how many messages of the topic carry the
    user's id.  A batch repeated after it has published adds nothing, and the load reads each
    message once, from its checkpoint.
    """
    base = fresh_dir(spark, "ingest_then_load")
    topic = BatchLog(spark, f"{base}/{schemas.DEFAULT_TOPIC}", schemas.TOPIC_SCHEMA)
    quarantine = BatchLog(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA)
    runs, responses = landed.read_runs(spark, folder), landed.read_responses(spark, folder)
    part = F.pmod(F.xxhash64("fetch_seq", "fetched_at"), F.lit(3))
    for k in range(3):
        own = resp.classify_responses(responses.where(part == k), runs)
        for _ in range(2):
            ingest.ingest(own, topic, quarantine, f"part-{k}")
        load.load_topic(spark, topic.stream(), topic.path)
    users = spark.table(f"{load.NAMESPACE}.{load.TABLE}")
    sent = msg.decode_json(topic.read(), fields=["id"]).groupBy("id").agg(F.min("offset").alias("fetch_seq"), F.count("*").alias("messages"))
    origin = responses.select("fetch_seq", "run_id").distinct()
    return stage(users.join(sent, "id").join(origin, "fetch_seq").select("fetch_seq", "run_id", *schemas.TABLE_COLUMNS, "messages"), "loaded")
