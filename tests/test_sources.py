import json

from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.operators import responses as resp
from keyfeed.sources import http, kafka, landed


def test_kafka_read_options():
    opts = kafka.read_options("b1:9092,b2:9092", max_offsets_per_trigger=5000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == schemas.DEFAULT_TOPIC
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000"
    assert kafka.write_options("b:9092") == {"kafka.bootstrap.servers": "b:9092",
                                             "topic": schemas.DEFAULT_TOPIC}


def test_starting_offsets_resume_each_partition():
    text = kafka.starting_offsets_json("users_created", {1: 40, 0: 12})
    assert json.loads(text) == {"users_created": {"0": 12, "1": 40}}


def _fake_transport():
    # A made-up profile body standing in for the live API.
    import json as _json

    body = {"results": [{"gender": "female", "name": {"first": "Ann", "last": "Lee"},
                         "location": {"street": {"number": 1, "name": "A St"}, "city": "C",
                                      "state": "S", "country": "K", "postcode": "00012"},
                         "email": "a@x.org", "login": {"username": "ann"},
                         "dob": {"date": "1990-01-01T00:00:00.000Z"},
                         "registered": {"date": "2020-01-01T00:00:00.000Z"},
                         "phone": "1", "picture": {"medium": "p"}}]}
    text = _json.dumps(body)

    def get(url, timeout_s):
        return 200, text
    return get


def test_injected_transport_lands_rows_that_the_ingest_accepts(spark, tiny):
    runs = landed.read_runs(spark, tiny)
    reqs = http.requests_for_runs(runs, per_run=3)
    landed_rows = http.fetch_responses(reqs, "http://profiles.invalid/api", 1.0,
                                       concurrency=2, transport=_fake_transport())
    landed_rows = landed_rows.cache()
    assert landed_rows.count() == 3 * runs.count()
    wide = runs.withColumn("started_at", F.lit("2000-01-01").cast("timestamp")) \
        .withColumn("window_s", F.lit(2_000_000_000))
    out = resp.classify_responses(landed_rows, wide).collect()
    assert {r["reason"] for r in out} == {None}
    assert {r["post_code"] for r in out} == {"00012"}


def test_transport_errors_give_null_status(spark, tiny):
    reqs = http.requests_for_runs(landed.read_runs(spark, tiny), per_run=1)
    rows = http.fetch_responses(reqs, "http://profiles.invalid/api", 0.5).collect()
    assert rows and all(r["status"] is None and r["body"] is None for r in rows)


def test_requests_of_very_large_run_ids_have_numbers_of_their_own(spark):
    runs = spark.createDataFrame([(7,), (10**13,), (2 * 10**13,), (2**63 - 1,)], "run_id long")
    rows = http.requests_for_runs(runs, per_run=2).collect()
    assert len({r.fetch_seq for r in rows}) == 8
    assert [r.fetch_seq for r in rows if r.run_id == 7] == [7_000_000, 7_000_001]
