"""Monitoring jobs over ingest runs and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.functions.time import utc_date
from keyfeed.operators.responses import INGEST_REASONS
from keyfeed.plans.ingest import classified
from keyfeed.session import broadcast_if_small
from keyfeed.sources import landed

MAX_RUNS = 1_000_000


def distinct_responses(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Landed responses with copies of a fetch_seq removed (copies are equal rows)."""
    return landed.read_responses(spark, folder).select("fetch_seq", *cols).distinct()


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """fetch_seqs landed more than once, with their copy count and whether copies agree."""
    r = landed.read_responses(spark, folder)
    cols = ["run_id", "fetched_at", "status", "body", "elapsed_ms"]
    per_row = r.groupBy("fetch_seq", *cols).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("fetch_seq").agg(
        F.min("run_id").alias("run_id"), F.sum("n").cast("long").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical")).filter(F.col("copies") > 1)


def _reason_counts(cls: DataFrame, by: list[str]) -> DataFrame:
    return cls.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in INGEST_REASONS])


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: fetches, accepted, each refusal reason, and accepted per second of window."""
    runs = landed.read_runs(spark, folder)
    counts = _reason_counts(classified(spark, folder, runs, columns=["run_id", "reason"]), ["run_id"])
    j = runs.join(counts, "run_id", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["fetches", "accepted"] + INGEST_REASONS]
    return j.select("run_id", "producer", "logical_date", "state", *zero, "window_s").withColumn(
        "per_second", F.col("accepted") / F.col("window_s").cast("double")).drop("window_s")


def http_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and status (null for transport errors): responses and share of the day."""
    r = distinct_responses(spark, folder, "fetched_at", "status") \
        .withColumn("day", utc_date("fetched_at"))
    per = r.groupBy("day", "status").agg(F.count(F.lit(1)).alias("responses"))
    # A day holds one row per status, so the day total is a small window.
    from pyspark.sql import Window
    day_total = F.sum("responses").over(Window.partitionBy("day"))
    return per.select("day", "status", "responses", (F.col("responses") / day_total).alias("share"))


def _latencies(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_responses(spark, folder, "run_id", "elapsed_ms") \
        .filter(F.col("elapsed_ms").isNotNull())


def response_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank latency percentiles per run: p50, p95, p99 and max.

    Values are first counted per (run, latency), so a run with many requests is
    reduced to its distinct latencies before they are ordered; the percentile is the
    first latency whose running count reaches ceil(q * n).
    """
    from pyspark.sql import Window

    lat = _latencies(spark, folder)
    per_value = lat.groupBy("run_id", "elapsed_ms").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("run_id").orderBy("elapsed_ms").rowsBetween(Window.unboundedPreceding, 0)
    wn = Window.partitionBy("run_id")
    cum = per_value.select("run_id", "elapsed_ms", F.sum("c").over(w).alias("cum"),
                           F.sum("c").over(wn).alias("n"))

    def pick(q):
        need = F.ceil(F.col("n") * F.lit(q))
        return F.min(F.when(F.col("cum") >= need, F.col("elapsed_ms"))).cast("int")

    return cum.groupBy("run_id").agg(
        F.max("n").cast("long").alias("n"), pick(0.50).alias("p50"), pick(0.95).alias("p95"),
        pick(0.99).alias("p99"), F.max("elapsed_ms").cast("int").alias("max"))


def approx_latency_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Latency percentiles per run from a mergeable quantile sketch (rank error 1/accuracy)."""
    lat = _latencies(spark, folder)
    pct = F.percentile_approx("elapsed_ms", [0.50, 0.95, 0.99], accuracy)
    return lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "run_id", "n", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p95"),
        F.col("p")[2].cast("int").alias("p99"))


def missing_run_days(spark: SparkSession, folder: str) -> DataFrame:
    """Logical dates of the run span without a successful scheduled run."""
    runs = landed.read_runs(spark, folder)
    span = runs.agg(F.min("logical_date").alias("a"), F.max("logical_date").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    per_day = runs.groupBy(F.col("logical_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") != "success").alias("not_success"),
        F.count_if((F.col("trigger") == "scheduled") & (F.col("state") == "success")).alias("_ok"))
    j = days.join(per_day, "day", "left")
    return j.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "day", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("not_success", F.lit(0)).cast("long").alias("not_success"))


def producer_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer: runs by state, accepted and refused records, first and last dates."""
    runs = landed.read_runs(spark, folder)
    per_run = classified(spark, folder, runs, columns=["run_id", "reason"]).groupBy("run_id").agg(
        F.count_if(F.col("reason").isNull()).alias("a"), F.count_if(F.col("reason").isNotNull()).alias("r"))
    side = broadcast_if_small(runs.select("run_id", "producer"), MAX_RUNS)
    recs = per_run.join(side, "run_id").groupBy("producer").agg(
        F.sum("a").alias("accepted"), F.sum("r").alias("refused"))
    st = runs.groupBy("producer").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") == "success").alias("succeeded"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "running").alias("running"),
        F.min("logical_date").alias("first_day"), F.max("logical_date").alias("last_day"))
    return st.join(recs, "producer", "left").select(
        "producer", "runs", "succeeded", "failed", "running",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("refused", F.lit(0)).cast("long").alias("refused"), "first_day", "last_day")


def failed_runs_with_output(spark: SparkSession, folder: str) -> DataFrame:
    """Runs not marked successful that still got records accepted."""
    runs = landed.read_runs(spark, folder)
    acc = classified(spark, folder, runs, columns=["run_id", "fetched_at", "reason"]) \
        .filter(F.col("reason").isNull()) \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("accepted"),
                               F.max("fetched_at").alias("last_accepted_at"))
    bad = runs.filter(F.col("state") != "success").select("run_id", "state")
    return bad.join(acc, "run_id").select("run_id", "state", "accepted", "last_accepted_at")


def profiles_fetched_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames the API returned in two or more fetches, which the ingest stores twice."""
    acc = classified(spark, folder, columns=["run_id", "fetched_at", "reason", "username"]) \
        .filter(F.col("reason").isNull() & F.col("username").isNotNull())
    per_run = acc.groupBy("username", "run_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("f"), F.max("fetched_at").alias("l"))
    return per_run.groupBy("username").agg(
        F.sum("n").cast("long").alias("fetches"), F.count(F.lit(1)).alias("runs"),
        F.min("f").alias("first_fetched_at"), F.max("l").alias("last_fetched_at")) \
        .filter(F.col("fetches") >= 2)


def post_code_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per country of accepted profiles: post codes sent as number, text, leading-zero text, null."""
    acc = classified(spark, folder, columns=["reason", "post_code", "_country", "_post_code_type"]) \
        .filter(F.col("reason").isNull())
    t = F.col("_post_code_type")
    return acc.groupBy(F.col("_country").alias("country")).agg(
        F.count_if(t == "number").alias("as_number"), F.count_if(t == "string").alias("as_text"),
        F.count_if((t == "string") & F.col("post_code").rlike(r"^0[0-9]*\z")).alias("leading_zero"),
        F.count_if(t == "null").alias("as_null"),
        F.count_if(~t.isin("number", "string", "null")).alias("other"))


# DuckDB SQL over the landed tables (as views named after them) that states what
# the jobs above return; the tests compare each job with its statement.
DUPLICATE_LANDINGS_SQL = """SELECT fetch_seq, min(run_id) AS run_id, count(*) AS copies,
  count(DISTINCT (run_id, fetched_at, status, body, elapsed_ms)) = 1 AS identical
  FROM api_responses GROUP BY fetch_seq HAVING count(*) > 1
"""
HTTP_STATUS_DAILY_SQL = """WITH r AS (SELECT DISTINCT fetch_seq, fetched_at, status FROM api_responses),
  d AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status FROM r)
  SELECT day, status, count(*) AS responses, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
  FROM d GROUP BY day, status
"""
LATENCY_PERCENTILES_SQL = """WITH r AS (SELECT DISTINCT fetch_seq, run_id, elapsed_ms FROM api_responses WHERE elapsed_ms IS NOT NULL),
  k AS (SELECT run_id, elapsed_ms, row_number() OVER (PARTITION BY run_id ORDER BY elapsed_ms) AS rk,
        count(*) OVER (PARTITION BY run_id) AS n FROM r)
  SELECT run_id, max(n) AS n,
    min(elapsed_ms) FILTER (WHERE rk >= ceil(0.50 * n)) AS p50,
    min(elapsed_ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95,
    min(elapsed_ms) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99, max(elapsed_ms) AS max
  FROM k GROUP BY run_id
"""
MISSING_RUN_DAYS_SQL = """WITH s AS (SELECT min(logical_date) AS a, max(logical_date) AS b FROM ingest_runs),
  days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
  SELECT day, count(r.run_id) AS runs, count(r.run_id) FILTER (WHERE r.state <> 'success') AS not_success
  FROM days LEFT JOIN ingest_runs r ON r.logical_date = days.day GROUP BY day
  HAVING count(*) FILTER (WHERE r.trigger = 'scheduled' AND r.state = 'success') = 0
"""


def ingest_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of fetch and outcome (a refusal reason, or accepted): responses and
    their share of the day, to see an upstream start failing."""
    from pyspark.sql import Window

    cls = classified(spark, folder, columns=["fetched_at", "reason"]).select(
        utc_date("fetched_at").alias("day"), F.coalesce("reason", F.lit("accepted")).alias("outcome"))
    per = cls.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("responses"))
    return per.select("day", "outcome", "responses",
                      (F.col("responses") / F.sum("responses").over(Window.partitionBy("day")))
                      .alias("share"))
