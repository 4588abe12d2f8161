import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from keyfeed import schemas
from keyfeed.operators import messages as msg
from keyfeed.plans import load

TABLE = schemas.TABLE_COLUMNS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bf.decode(folder)
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in load.decode_topic_messages(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        if w["open"]:
            continue
        g = got[k]
        assert g["reason"] == w["reason"], (k, g["reason"], w["reason"])
        for f in bf.WIRE:
            assert g[f] == w[f], (k, f, g[f], w[f])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_current_users_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bf.latest(bf.decode(folder))
    got = {r["id"]: r.asDict() for r in load.current_users(spark, folder).collect()}
    assert set(got) == set(want)
    for i, w in want.items():
        assert {c: got[i][c] for c in TABLE} == {c: w[c] for c in TABLE}


def test_rejects_and_accepted_cover_topic(spark, sf001):
    rej = load.topic_load_rejects(spark, sf001)
    acc = load.accepted_messages(spark, sf001)
    assert rej.count() + acc.count() == len(bf.rows(sf001, "topic_messages"))
    assert {r[0] for r in rej.select("reason").distinct().collect()} <= set(msg.TOPIC_REASONS)


def test_stream_resume_and_batch_agree(spark, sf001):
    batch = load.current_users(spark, sf001)
    stream = load.load_topic_to_users(spark, sf001)
    again = load.load_topic_to_users(spark, sf001)
    resumed = load.resume_load_after_stop(spark, sf001)
    for other in (stream, again, resumed):
        assert batch.exceptAll(other).count() == 0
        assert other.exceptAll(batch).count() == 0


def _messages(spark, rows):
    return spark.createDataFrame(
        [(None, None if v is None else v.encode(), "users_created", p, o, t, 0) for v, p, o, t in rows],
        schemas.TOPIC_SCHEMA)


def test_upsert_semantics(spark):
    # Messages below are made up for the test.
    t = dt.datetime(2025, 4, 1, 12, 0, 0)
    a = "0f8fad5b-d9cb-469f-a165-70867728950e"
    rows = [
        ('{"id":"%s","first_name":"Ann","phone":"1"}' % a, 0, 1, t),
        ('{"id":"%s","first_name":"Ann","phone":null}' % a.upper(), 1, 1, t + dt.timedelta(seconds=1)),
        ('{"id":"%s","first_name":"Ann","phone":"1"}' % a, 0, 1, t),
        (None, 0, 2, t),
        ('{"id":"%s",' % a, 0, 3, t),
        ('{"first_name":"x"}', 0, 4, t),
        ('{"id":"not-a-uuid"}', 0, 5, t),
        ('{"id":" %s"}' % a, 0, 6, t),
        ('{"id":"%s","post_code":1234,"gender":true,"address":{"b":1,"a":[1, 2]}}' % a.replace("0f", "1f"), 0, 7, t),
    ]
    msgs = _messages(spark, rows)
    dec = {r["offset"]: r for r in msg.decode_json(msgs).collect()}
    assert dec[2]["reason"] == "null_value"
    assert dec[3]["reason"] == "malformed" and dec[3]["first_name"] is None
    assert dec[4]["reason"] == "null_key"
    assert dec[5]["reason"] == "bad_key" and dec[6]["reason"] == "bad_key"
    assert dec[7]["post_code"] == "1234" and dec[7]["gender"] == "true"
    assert dec[7]["address"] == '{"b":1,"a":[1,2]}'
    from keyfeed.operators.keys import latest_by_key
    cur = latest_by_key(msg.accepted(msg.decode_json(msgs)), "id", schemas.MESSAGE_ORDER,
                        schemas.VALUE_COLUMNS).collect()
    byid = {r["id"]: r for r in cur}
    assert len(byid) == 2
    assert byid[a]["phone"] is None


def test_merge_prefers_message_on_tie(spark, tmp_path):
    t = dt.datetime(2025, 4, 1, 12, 0, 0)
    a = "0f8fad5b-d9cb-469f-a165-70867728950e"
    stored = spark.createDataFrame(
        [(a.upper(), "Old", None, None, None, None, None, None, None, "9", None, t),
         ("1f8fad5b-d9cb-469f-a165-70867728950e", "Keep", None, None, None, None, None, None, None,
          None, None, t)], schemas.STORED_SCHEMA)
    acc = msg.accepted(msg.decode_json(_messages(spark, [
        ('{"id":"%s","first_name":"New","phone":null}' % a, 0, 1, t)])))
    cands = load.merge_candidates(stored, acc)
    win = F.max_by(F.struct(*schemas.VALUE_COLUMNS, "_t"), F.struct("_t", "_src", "_p", "_o"))
    out = {r["id"]: r for r in cands.groupBy("id").agg(win.alias("w")).select("id", "w.*").collect()}
    assert out[a]["first_name"] == "New" and out[a]["phone"] is None
    assert out["1f8fad5b-d9cb-469f-a165-70867728950e"]["first_name"] == "Keep"


def test_users_from_responses(spark, sf001):
    want = [r for r in bf.ingest(sf001).values() if r["reason"] is None]
    got = load.users_from_responses(spark, sf001).collect()
    assert len(got) == len(want)
    key = lambda r: tuple("" if r[c] is None else r[c] for c in schemas.VALUE_COLUMNS)
    assert sorted(key(r) for r in got) == sorted(key(r) for r in want)
