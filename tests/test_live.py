"""The live ingest and the lasting topic, against plain versions."""

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from keyfeed import schemas
from keyfeed.operators import tables
from keyfeed.plans import ingest, live, load
from keyfeed.session import fresh_dir
from keyfeed.sources import http, landed
from keyfeed.sources.batch_log import BatchLog


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_requests_stop_at_the_deadline(spark, name, request):
    folder = request.getfixturevalue(name)
    verdicts = bf.ingest(folder)
    windows = {r.run_id: r.window_s for r in landed.read_runs(spark, folder).collect()}
    took = {}
    for r in landed.read_responses(spark, folder).select("run_id", "fetch_seq", "elapsed_ms").collect():
        took.setdefault(r.run_id, {})[r.fetch_seq] = max(r.elapsed_ms or 0, 0)
    want = {}
    for run, answers in took.items():
        clock = 0
        for number, seq in enumerate(sorted(answers), start=1):
            if run not in windows or clock >= windows[run] * 1000:
                break
            want[run, number] = (seq, clock)
            clock += answers[seq]
    got = live.run_live_ingest(spark, folder).collect()
    assert {(r.run_id, r.request_no): (r.fetch_seq, r.started_ms) for r in got} == want and len(got) == len(want)
    for r in got:
        if verdicts[r.fetch_seq]["reason"] != "late":
            assert r.reason == verdicts[r.fetch_seq]["reason"]
        assert r.reason != "late"


def new_logs(spark):
    base = fresh_dir(spark, "test_logs")
    return BatchLog(spark, f"{base}/topic", schemas.TOPIC_SCHEMA), BatchLog(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA)


def test_the_same_job_asks_a_live_api(spark):
    # The answers and the clock are made up for the test: 0.5 s a request, every third one fails.
    body = """{"results": [{"gender": "x", "name": {"first": "A", "last": "B"}, "location": {"street": {"number": 1, "name": "S"},
        "city": "C", "state": "T", "country": "U", "postcode": 7}, "email": "e", "login": {"username": "u"}, "dob": {"date": "d"},
        "registered": {"date": "r"}, "phone": "p", "picture": {"medium": "m"}}]}"""
    state = {"now": 0.0, "asked": 0}

    def transport(url, timeout_s):
        assert timeout_s == 3
        state["now"] += 0.5
        state["asked"] += 1
        return (None, None) if state["asked"] % 3 == 0 else (200, body)

    runs = spark.createDataFrame([(1, 1), (2, 2)], "run_id long, window_s int").withColumn("started_at", F.lit("2025-03-03").cast("timestamp"))
    topic, quarantine = new_logs(spark)
    api = http.live_api("http://api.test/", 3, transport, clock=lambda: state["now"], concurrency=1)
    got = live.live_ingest(runs, api, topic, quarantine).orderBy("run_id", "request_no").collect()
    assert [(r.run_id, r.started_ms) for r in got] == [(1, 0), (1, 500), (2, 0), (2, 500), (2, 1000), (2, 1500)]
    assert topic.read().count() == sum(r.reason is None for r in got) == 4
    assert [r.reason for r in quarantine.read().collect()] == ["http_error"] * 2


def test_a_batch_that_fails_after_publishing_is_replayed_once(spark, tiny):
    topic, quarantine = new_logs(spark)
    rows = ingest.classified(spark, tiny)
    want = {r.fetch_seq: r.reason for r in rows.collect()}

    class Failing:
        def add(self, *args, **kwargs):
            raise OSError("made up for the test")

    with pytest.raises(OSError):
        ingest.ingest(rows, topic, Failing(), "day-1")
    ingest.ingest(rows, topic, quarantine, "day-1")
    ingest.ingest(rows, topic, quarantine, "day-2")  # everything lands again
    assert sorted(r.offset for r in topic.read().collect()) == sorted(s for s, reason in want.items() if reason is None)
    assert {r.fetch_seq: r.reason for r in quarantine.read().collect()} == {s: reason for s, reason in want.items() if reason}
    assert quarantine.read().count() == sum(reason is not None for reason in want.values())


def test_records_reach_the_table_once(spark, tiny):
    got = {r.fetch_seq: r for r in live.ingest_then_load(spark, tiny).collect()}
    want = {r.fetch_seq: r for r in ingest.ingest_responses_to_topic(spark, tiny).collect()}
    assert got.keys() == want.keys()
    for seq, r in got.items():
        assert r.messages == 1
        assert [r[c] for c in ["run_id", *schemas.TABLE_COLUMNS]] == [want[seq][c] for c in ["run_id", *schemas.TABLE_COLUMNS]]


def test_plain_sql_returns_merged_users_and_merging_again_writes_nothing(spark, tiny):
    merged = {r.id: r for r in load.merge_topic_into_stored_users(spark, tiny).collect()}
    log = f"{load.NAMESPACE}.{load.TABLE}_log"
    before = spark.table(log).count()
    load.merge_topic_into_stored_users(spark, tiny)
    assert spark.table(log).count() == before
    assert {r.id: tuple(r) for r in spark.sql(f"SELECT * FROM {load.NAMESPACE}.{load.TABLE}").collect()} == {
        i: tuple(r)[:-1] for i, r in merged.items()}


def test_a_new_catalog_keeps_to_the_compacted_partitions(spark, tiny):
    location = fresh_dir(spark, "compacted")
    tables.ensure_namespace(spark, "compaction_check")
    name = "compaction_check.log"
    tables.ensure_table(spark, name, location)
    rows = load.accepted_messages(spark, tiny)
    for k in range(3):
        tables.upsert_batch(rows.where(F.col("offset") % 3 == k), name, "x", k)
    want = sorted(tables.scan_table(spark, name, "x").collect())
    tables.compact(spark, name, "x")
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    tables.ensure_table(spark, name, location)
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 1
    assert sorted(tables.scan_table(spark, name, "x").collect()) == want
