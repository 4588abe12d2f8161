"""Properties of the codec and the keyed upsert, and the shape of the hot-path plans."""

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.operators import keys
from keyfeed.operators import messages as msg
from keyfeed.operators import tables
from keyfeed.plans import ingest, load
from keyfeed.sources import landed
from keyfeed.streaming import load as stream_load

texts = st.one_of(st.none(), st.text(max_size=40))
hexes = st.text(alphabet="0123456789abcdefABCDEF", min_size=32, max_size=32)
uuids = hexes.map(lambda h: f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}")
records = st.fixed_dictionaries({"id": uuids, **{c: texts for c in schemas.VALUE_COLUMNS}})
SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(records, min_size=1, max_size=30))
def test_encode_then_decode_keeps_the_fields(spark, recs):
    df = spark.createDataFrame([tuple(r[c] for c in schemas.TABLE_COLUMNS) for r in recs],
                               schemas.TABLE_SCHEMA)
    enc = df.select(msg.encode_value({c: F.col(c) for c in schemas.TABLE_COLUMNS}).alias("value"),
                    F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                    F.current_timestamp().alias("timestamp"))
    dec = msg.decode_json(enc).collect()
    assert len(dec) == len(recs)
    got = sorted((tuple(r[c] for c in schemas.TABLE_COLUMNS) for r in dec), key=repr)
    want = sorted((tuple(r["id"].lower() if c == "id" else r[c] for c in schemas.TABLE_COLUMNS)
                   for r in recs), key=repr)
    assert got == want
    assert all(r["reason"] is None for r in dec)


def test_partitioning_never_changes_the_table(spark, sf001):
    topic = landed.read_topic(spark, sf001)
    results = []
    for n in (1, 3, 11):
        good = msg.accepted(msg.decode_json(topic.repartition(n)))
        cur = keys.latest_by_key(good, "id", schemas.MESSAGE_ORDER, schemas.VALUE_COLUMNS)
        results.append(sorted(tuple(r) for r in cur.collect()))
    assert results[0] == results[1] == results[2]


def test_accepted_plus_rejected_is_the_input(spark, odd):
    d = load.decoded(spark, odd)
    assert d.filter("reason is null").count() + d.filter("reason is not null").count() \
        == landed.read_topic(spark, odd).count()


def test_upsert_twice_equals_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="upsert-")
    tables.ensure_namespace(spark, "prop_ns", f"{base}/prop_ns.db")
    tables.ensure_table(spark, "prop_ns.users_log", f"{base}/log")
    tables.ensure_table(spark, "prop_ns.users_log", f"{base}/log")
    good = load.accepted_messages(spark, sf001)
    tables.upsert_batch(good, "prop_ns.users_log", "once", 0)
    one = sorted(tuple(r) for r in tables.scan_table(spark, "prop_ns.users_log", "once").collect())
    tables.upsert_batch(good, "prop_ns.users_log", "once", 0)
    two = sorted(tuple(r) for r in tables.scan_table(spark, "prop_ns.users_log", "once").collect())
    assert one == two
    # The log keeps both attempts; they are identical, and nothing was overwritten.
    log = spark.table("prop_ns.users_log").filter("load = 'once'")
    assert log.count() == 2 * good.count()
    assert log.select("attempt").distinct().count() == 2


def test_existing_table_with_other_schema_is_refused(spark):
    base = tempfile.mkdtemp(prefix="ddl-")
    tables.ensure_namespace(spark, "prop_ns", f"{base}/prop_ns.db")
    spark.sql(f"CREATE TABLE IF NOT EXISTS prop_ns.other (a int) USING parquet LOCATION '{base}/o'")
    with pytest.raises(ValueError):
        tables.ensure_table(spark, "prop_ns.other", f"{base}/o")


def test_failure_after_write_before_commit_replays_to_same_table(spark, sf001):
    base = tempfile.mkdtemp(prefix="recovery-")
    name, rejects = stream_load.prepare_table(spark, "prop_ns", "recovered", f"{base}/table")
    topic_dir = f"{base}/topic"
    rows = landed.read_topic(spark, sf001)
    # Three files so the stream runs three micro-batches.
    for i in range(3):
        rows.filter(F.pmod("offset", F.lit(3)) == i).write.parquet(f"{topic_dir}/part{i}")
    src = lambda: (spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
                   .option("recursiveFileLookup", "true").parquet(topic_dir))
    calls = []

    def fail_once(batch_id, counts):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("made-up failure between write and commit")

    q = stream_load.upsert_stream(src(), name, "rec", f"{base}/ckpt", rejects, on_batch=fail_once)
    with pytest.raises(Exception):
        stream_load.run_stream(q)
    q = stream_load.upsert_stream(src(), name, "rec", f"{base}/ckpt", rejects, on_batch=fail_once)
    stream_load.run_stream(q)
    assert calls.count(1) == 2
    got = sorted(tuple(r) for r in tables.scan_table(spark, name, "rec").collect())
    want = sorted(tuple(r) for r in load.current_users(spark, sf001).collect())
    assert got == want
    q = stream_load.upsert_stream(src(), name, "rec", f"{base}/ckpt", rejects, on_batch=fail_once)
    stream_load.run_stream(q)
    assert sorted(tuple(r) for r in tables.scan_table(spark, name, "rec").collect()) == want
    refused = tables.read_rejects(spark, rejects, "rec")
    assert refused.count() == load.topic_load_rejects(spark, sf001).count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_paths_stay_in_the_jvm(spark, sf001):
    topic = landed.read_topic(spark, sf001).repartition(16)
    decode_plan = _plan(msg.decode_json(topic))
    classify_plan = _plan(ingest.classified(spark, sf001))
    for p in (decode_plan, classify_plan):
        assert "EvalPython" not in p and "PythonUDF" not in p
    assert decode_plan.count("Exchange") == 1  # only the test's own repartition
    cur = _plan(load.current_users(spark, sf001))
    assert "SortAggregate" in cur or "HashAggregate" in cur


def test_compaction_keeps_the_table_and_prunes_reads(spark, sf001):
    base = tempfile.mkdtemp(prefix="compact-")
    tables.ensure_namespace(spark, "prop_ns", f"{base}/prop_ns.db")
    tables.ensure_table(spark, "prop_ns.compacted", f"{base}/log")
    good = load.accepted_messages(spark, sf001)
    parts = [good.filter(F.pmod("offset", F.lit(3)) == i) for i in range(3)]
    want = sorted(tuple(r) for r in load.current_users(spark, sf001).collect())
    tables.upsert_batch(parts[0], "prop_ns.compacted", "c", 0)
    tables.upsert_batch(parts[1], "prop_ns.compacted", "c", 1)
    before = sorted(tuple(r) for r in tables.scan_table(spark, "prop_ns.compacted", "c").collect())
    assert tables.compact(spark, "prop_ns.compacted", "c") == "s000000000001"
    after = sorted(tuple(r) for r in tables.scan_table(spark, "prop_ns.compacted", "c").collect())
    assert before == after
    tables.upsert_batch(parts[2], "prop_ns.compacted", "c", 2)
    assert sorted(tuple(r) for r in tables.scan_table(spark, "prop_ns.compacted", "c").collect()) == want
    read = tables.live_log(spark, "prop_ns.compacted", "c")
    assert {r[0] for r in read.select("batch").distinct().collect()} == {"s000000000001", "b000000000002"}


def test_stream_compacts_every_n_batches(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-compact-")
    name, rejects = stream_load.prepare_table(spark, "prop_ns", "compacting", f"{base}/table")
    rows = landed.read_topic(spark, sf001)
    for i in range(4):
        rows.filter(F.pmod("offset", F.lit(4)) == i).write.parquet(f"{base}/topic/part{i}")
    src = (spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
           .option("recursiveFileLookup", "true").parquet(f"{base}/topic"))
    q = stream_load.upsert_stream(src, name, "cmp", f"{base}/ckpt", rejects, compact_every=2)
    stream_load.run_stream(q)
    read = tables.live_log(spark, name, "cmp")
    batches = {r[0] for r in read.select("batch").distinct().collect()}
    assert batches == {"s000000000003"}
    got = sorted(tuple(r) for r in tables.scan_table(spark, name, "cmp").collect())
    assert got == sorted(tuple(r) for r in load.current_users(spark, sf001).collect())
