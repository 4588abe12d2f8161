import json

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from keyfeed.operators import responses as resp
from keyfeed.plans import ingest

FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
          "username", "dob", "registered_date", "phone", "picture"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_classification_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bf.ingest(folder)
    got = {r["fetch_seq"]: r.asDict() for r in ingest.classified(spark, folder).collect()}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert g["reason"] == w["reason"], (seq, g["reason"], w["reason"])
        if w["reason"] is None:
            for f in FIELDS:
                assert g[f] == w[f], (seq, f, g[f], w[f])
            assert json.loads(g["post_code_json"]) == w["post_code_raw"]


def test_accepted_and_rejected_partition_the_responses(spark, sf001):
    acc = ingest.ingest_responses_to_topic(spark, sf001)
    rej = ingest.ingest_rejects(spark, sf001)
    a = {r[0] for r in acc.select("fetch_seq").collect()}
    r = {x[0] for x in rej.select("fetch_seq").collect()}
    allseq = {x["fetch_seq"] for x in bf.rows(sf001, "api_responses")}
    assert not (a & r)
    assert a | r == allseq
    assert acc.count() == len(a) and rej.count() == len(r)
    assert set(rej.columns) == {"fetch_seq", "run_id", "fetched_at", "status", "reason"}


def test_ids_are_stable_and_distinct(spark, sf001):
    one = dict(ingest.classified(spark, sf001).filter("reason is null").select("fetch_seq", "id").collect())
    two = dict(ingest.classified(spark, sf001).filter("reason is null").select("fetch_seq", "id").collect())
    assert one == two
    assert len(set(one.values())) == len(one)
    assert all(bf.UUID_RE.fullmatch(i) for i in one.values())


def test_derived_id_known_value(spark):
    from keyfeed.functions.ids import derived_uuid
    row = spark.range(1).select(derived_uuid("ns", F.lit(0)).alias("i")).first()
    assert row.i == "43945ccb-513e-471d-8336-2abc6a4acd09"


def _profile(**over):
    p = {"gender": "female", "name": {"first": "Zoë", "last": "Marsh"},
         "location": {"street": {"number": 12, "name": "Mill Lane"}, "city": "Easton",
                      "state": "Northshire", "country": "Examplia", "postcode": 40123},
         "email": "zoe.marsh@example.com", "login": {"username": "zmarsh"},
         "dob": {"date": "1990-02-03T04:05:06.007Z"},
         "registered": {"date": "2015-03-04T05:06:07.089Z"}, "phone": "555-0100",
         "picture": {"medium": "https://example.com/p/12.jpg"}}
    p.update(over)
    return p


def _classify(spark, bodies, statuses=None):
    import datetime as dt
    t0 = dt.datetime(2025, 3, 3, 10, 0, 0)
    rows = [(i, 1, t0 + dt.timedelta(seconds=i), (statuses or {}).get(i, 200), b, 10)
            for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(
        rows, "fetch_seq bigint, run_id bigint, fetched_at timestamp, status int, body string, elapsed_ms int")
    runs = spark.createDataFrame([(1, "p", t0.date(), t0, None, 60, "scheduled", "success")],
                                 "run_id bigint, producer string, logical_date date, started_at timestamp, "
                                 "ended_at timestamp, window_s int, trigger string, state string")
    out = resp.classify_responses(responses, runs)
    return {r["fetch_seq"]: r for r in out.collect()}


def test_edge_cases(spark):
    # Profiles and bodies below are made up for the test.
    good = json.dumps({"results": [_profile()]})
    city_null = _profile()
    city_null["location"] = dict(city_null["location"], city=None)
    zip_text = _profile()
    zip_text["location"] = dict(zip_text["location"], postcode="00123")
    no_dob = _profile()
    del no_dob["dob"]
    null_name = _profile(name=None)
    bodies = [
        good,                                              # 0 accepted
        good,                                              # 1 status 503
        good[:40],                                         # 2 truncated
        json.dumps({"results": []}),                       # 3 empty
        json.dumps({"results": [None]}),                   # 4 null first
        json.dumps({"results": [{}]}),                     # 5 empty first
        json.dumps({"results": [no_dob]}),                 # 6 missing dob.date
        json.dumps({"results": [null_name]}),              # 7 null parent
        json.dumps({"results": [_profile(email=None)]}),   # 8 null leaf kept
        json.dumps({"results": [city_null]}),              # 9 null city
        json.dumps({"results": [zip_text]}),               # 10 text postcode
        json.dumps({"results": [_profile(), _profile(gender="male")]}),  # 11 two results
        good + " trailing",                                # 12 trailing text
        "﻿" + good,                                   # 13 byte-order mark
        "  " + good + "\n",                                # 14 surrounding white space
        '{"results":[' + json.dumps(_profile())[:-1] + ',"gender":"other"}]}',  # 15 repeated name
        None,                                              # 16 null body
        "[1, 2]",                                          # 17 not an object
    ]
    got = _classify(spark, bodies, statuses={1: 503})
    reasons = {i: got[i]["reason"] for i in got}
    assert reasons == {0: None, 1: "http_error", 2: "malformed_body", 3: "empty_results",
                       4: "empty_results", 5: "empty_results", 6: "missing_field",
                       7: "missing_field", 8: None, 9: None, 10: None, 11: None,
                       12: "malformed_body", 13: "malformed_body", 14: None, 15: None,
                       16: "malformed_body", 17: "empty_results"}
    assert got[0]["address"] == "12 Mill Lane, Easton, Northshire, Examplia"
    assert got[0]["post_code"] == "40123" and got[0]["post_code_json"] == "40123"
    assert got[8]["email"] is None
    assert got[9]["address"] == "12 Mill Lane, None, Northshire, Examplia"
    assert got[10]["post_code"] == "00123" and got[10]["post_code_json"] == '"00123"'
    assert got[11]["gender"] == "female"
    assert got[15]["gender"] == "other"
    assert got[0]["id"] != got[14]["id"]


def test_late_responses(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 3, 3, 10, 0, 0)
    body = json.dumps({"results": [_profile()]})
    responses = spark.createDataFrame(
        [(0, 1, t0, 200, body, 1), (1, 1, t0 + dt.timedelta(seconds=60), 200, body, 1),
         (2, 1, t0 - dt.timedelta(microseconds=1), 200, body, 1), (3, 9, t0, 200, body, 1),
         (4, 1, t0 + dt.timedelta(seconds=59, microseconds=999999), 200, body, 1)],
        "fetch_seq bigint, run_id bigint, fetched_at timestamp, status int, body string, elapsed_ms int")
    runs = spark.createDataFrame([(1, "p", t0.date(), t0, None, 60, "scheduled", "success")],
                                 "run_id bigint, producer string, logical_date date, started_at timestamp, "
                                 "ended_at timestamp, window_s int, trigger string, state string")
    got = {r["fetch_seq"]: r["reason"] for r in resp.classify_responses(responses, runs).collect()}
    assert got == {0: None, 1: "late", 2: "late", 3: "late", 4: None}


def test_latest_run_matches_full_ingest(spark, sf001):
    full = {r["fetch_seq"]: r.asDict() for r in ingest.ingest_responses_to_topic(spark, sf001).collect()}
    day = ingest.ingest_latest_run(spark, sf001).collect()
    runs = bf.rows(sf001, "ingest_runs")
    last = max(r["logical_date"] for r in runs if r["trigger"] == "scheduled")
    day_runs = {r["run_id"] for r in runs if r["logical_date"] == last}
    want = {s for s, r in full.items() if r["run_id"] in day_runs}
    assert {r["fetch_seq"] for r in day} == want
    for r in day:
        assert r.asDict() == full[r["fetch_seq"]]
