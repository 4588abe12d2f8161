"""The single-step jobs against brute-force counts and against the full jobs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

import brute_force as bf
from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.plans import ingest, load, steps
from keyfeed.streaming import counters


def test_response_steps(spark, sf001):
    resp_rows = bf.rows(sf001, "api_responses")
    ok = [r for r in resp_rows if r["status"] is not None and not 400 <= r["status"] <= 599]
    assert steps.drop_failed_responses(spark, sf001).count() == len(ok)
    want = bf.ingest(sf001)
    late = {s for s, v in want.items() if v["reason"] == "late"}
    in_window = {r["fetch_seq"] for r in steps.bounded_ingest(spark, sf001).collect()}
    assert in_window == {s for s in want if s not in late}
    ids = steps.assign_id(spark, sf001)
    assert ids.count() == ids.select("id").distinct().count() == len(want)
    counts = {r["outcome"]: r["rows"] for r in steps.split_rejects(spark, sf001).collect()}
    assert counts["rows"] == len(want)
    assert counts["accepted"] == sum(v["reason"] is None for v in want.values())
    for reason in ["late", "http_error", "malformed_body", "empty_results", "missing_field"]:
        assert counts[reason] == sum(v["reason"] == reason for v in want.values())


def test_profile_steps_agree_with_the_ingest(spark, sf001):
    accepted = {r["fetch_seq"]: r for r in ingest.ingest_responses_to_topic(spark, sf001).collect()}
    flat = {r["fetch_seq"]: r for r in steps.flatten_profile(spark, sf001).collect()}
    for seq, r in accepted.items():
        for c in ["first_name", "address", "post_code", "dob", "picture"]:
            assert flat[seq][c] == r[c]
    addresses = {r["fetch_seq"]: r["address"] for r in steps.format_address(spark, sf001).collect()}
    assert all(addresses[s] == r["address"] for s, r in accepted.items())
    assert steps.drop_incomplete(spark, sf001).count() == steps.flatten_profile(spark, sf001).count()
    assert steps.first_result(spark, sf001).count() >= steps.drop_incomplete(spark, sf001).count()


def test_wire_steps_round_trip(spark, sf001):
    accepted = {r["fetch_seq"]: r for r in ingest.ingest_responses_to_topic(spark, sf001).collect()}
    enc = steps.encode_json(spark, sf001)
    dec = msg.decode_json(enc.select("value", F.lit(0).alias("partition"),
                                     F.col("fetch_seq").alias("offset"),
                                     F.current_timestamp().alias("timestamp"))).collect()
    assert len(dec) == len(accepted)
    for r in dec:
        a = accepted[r["offset"]]
        assert r["reason"] is None
        assert all(r[c] == a[c] for c in schemas.WIRE_FIELDS)
    topic = steps.write_topic(spark, sf001)
    assert topic.count() == len(accepted)
    assert topic.columns == schemas.TOPIC_SCHEMA.fieldNames()


def test_decode_steps(spark, sf001):
    full = sorted(tuple(r) for r in load.decode_topic_messages(spark, sf001).collect())
    expanded = steps.expand_struct(spark, sf001)
    assert expanded.count() == len(full)
    assert steps.decode_text(spark, sf001).count() == len(full)
    conformed = steps.conform_columns(spark, sf001)
    assert conformed.columns == schemas.TABLE_COLUMNS
    assert conformed.count() == load.accepted_messages(spark, sf001).count()
    reasons = {r[0] for r in steps.validate_key(spark, sf001).select("reason").distinct().collect()}
    assert reasons <= {None, "null_key", "bad_key"}


def test_watermark_drops_messages_behind_it(spark):
    # Made-up messages in two files: the second holds one message far behind the first.
    base = tempfile.mkdtemp(prefix="watermark-")
    a = "0f8fad5b-d9cb-469f-a165-70867728950e"
    t0 = dt.datetime(2025, 4, 1, 10, 0)

    def rows(ts_list):
        return [(None, ('{"id":"%s"}' % a).encode(), "users_created", 0, i, t, 0)
                for i, t in enumerate(ts_list)]
    first = [t0 + dt.timedelta(minutes=m) for m in (0, 30, 90, 150, 170)]
    second = [t0 - dt.timedelta(hours=5), t0 + dt.timedelta(hours=6)]
    spark.createDataFrame(rows(first), schemas.TOPIC_SCHEMA).write.parquet(f"{base}/in/f1")
    spark.createDataFrame(rows(second), schemas.TOPIC_SCHEMA).write.parquet(f"{base}/in/f2")
    stream = (spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{base}/in"))
    q = counters.watermarked_hourly_counts(stream, f"{base}/out", f"{base}/ckpt")
    counters.await_all([q])
    got = {r["window_start"]: r["messages"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert t0 - dt.timedelta(hours=5) not in got
    assert got.get(t0) == 2 and got.get(t0 + dt.timedelta(hours=1)) == 1


def test_days_and_hours_are_utc_in_any_session_time_zone(spark, sf001):
    from keyfeed.plans import run_health, topic_health

    def snapshot():
        return [sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr)
                for job in (topic_health.exact_distinct_ids_daily, run_health.http_status_daily,
                            topic_health.daily_new_updated_ids)]
    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
